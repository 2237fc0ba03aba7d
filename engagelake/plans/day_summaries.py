"""Active visitors of any range of days from small stored day summaries.

A day's summary holds two sketches: one of its distinct visitors and one of the visitors'
numbers of views on that day. Sketches of several days merge into one of the whole range, so
the events are read once, when their day is summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.functions.timestamps import parse_timestamp, utc_date
from engagelake.sources.tables import VISITOR, page_views
from engagelake.sources.workspace import new_run_dir

DEFAULT_LENGTHS = (7, 30)
# 2^14 registers estimate distinct visitors with a standard error of 0.8%.
VISITOR_SKETCH = 14
# Quantiles are off by less than 0.4% of the ranks.
VIEWS_SKETCH = 800
SUMMARY_SCHEMA = "visitors binary, day_views binary, day date"


def store_day_summaries(views: DataFrame, path: str) -> None:
    """Summarise the days in ``views`` into one folder each, replacing those that are there.

    ``views`` must hold whole days. Rows without a visitor or a readable time are left out.
    """
    daily = (views.select(utc_date(parse_timestamp("at")).alias("day"), VISITOR).where(F.col("day").isNotNull() & F.col(VISITOR).isNotNull())
             .groupBy("day", VISITOR).agg(F.count("*").alias("views")))
    summaries = daily.groupBy("day").agg(F.hll_sketch_agg(VISITOR, VISITOR_SKETCH).alias("visitors"),
                                         F.kll_sketch_agg_bigint("views", VIEWS_SKETCH).alias("day_views"))
    (summaries.select("visitors", "day_views", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def visitors_of_ranges(summaries: DataFrame, lengths: tuple[int, ...] = DEFAULT_LENGTHS) -> DataFrame:
    """For each stored day and length, the visitors of the days up to it and quantiles of their views per active day.

    Each summary is dealt to the ranges that it lies in, at most the longest length a day.
    """
    ends = summaries.select(F.col("day").alias("end"))
    spread = summaries.withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
    spread = spread.withColumn("end", F.explode(F.sequence("day", F.date_add("day", F.col("length") - 1))))
    merged = spread.join(ends, "end", "left_semi").groupBy("end", "length").agg(
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors"), F.kll_merge_agg_bigint("day_views").alias("day_views"))
    return merged.select(F.col("end").alias("day"), "length", "visitors",
                         *(F.kll_sketch_get_quantile_bigint("day_views", F.lit(share)).alias(f"p{round(100 * share)}_day_views") for share in (0.5, 0.95)))


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors of the last 7 and 30 days and how much they used the site, for every day with views."""
    path = f"{new_run_dir(spark, 'day_summaries')}/summaries"
    store_day_summaries(page_views(spark, data_dir), path)
    return visitors_of_ranges(spark.read.schema(SUMMARY_SCHEMA).parquet(path))
