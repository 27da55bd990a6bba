"""Physical plan shapes: native expressions, pushed filters, partitioned windows."""

from pyspark.sql import functions as F

from pitchlake.operators.matches import pair_matches
from pitchlake.plans import analytics
from pitchlake.plans.silver import build_silver


def plan_text(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_gold_plan_has_no_python_evaluation(spark, small_dir):
    gold = pair_matches(build_silver(spark, small_dir, "fixtures"), build_silver(spark, small_dir, "odds"))
    text = plan_text(gold)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_date_filter_reaches_the_scan(spark, small_dir):
    odds = build_silver(spark, small_dir, "odds").where(F.col("process_date") == F.lit("2022-04-10").cast("date"))
    text = plan_text(odds)
    assert "PushedFilters: [IsNotNull(extract_date), EqualTo(extract_date,2022-04-10)]" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    odds = build_silver(spark, small_dir, "odds")
    assert "captured_at" not in plan_text(odds).split("ReadSchema:")[1].split("\n")[0]


def test_windows_are_partitioned(spark, small_dir):
    text = plan_text(analytics.team_form(spark, small_dir))
    assert "Window" in text and "SinglePartition" not in text
