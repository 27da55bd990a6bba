"""Small made-up documents that hold the odd cases all corpus operators must take."""

import pytest

LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(30_000))
ROWS = [
    (1, "The cat sat on the mat.\nThe dog lay by the door of the old house."), (1, "The cat sat on the mat.\nThe dog lay by the door of the old house."),
    (2, None), (3, ""), (4, " \n\t\n "), (None, "a text without a key"), (5, LONG), (6, LONG), (7, LONG + " end"), (8, "…!"), (9, "été 東京 Ünï")]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with null and repeated keys, null, empty and long texts, and extra columns with clashing names."""
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string")
    return docs.selectExpr("doc_id", "text", "'en' as lang", "1 as row", "2 as `key`", "3 as block", "4 as doc", "5 as n", "6 as `a.b`")
