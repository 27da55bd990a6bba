"""pitchlake: a Spark-native lake for football match data.

Raw fixture API responses, scraped betting odds, saved results-listing pages
and match commentary are turned into date-partitioned silver tables and a gold
table of matches with odds and scores.  Every step is a DataFrame plan, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
