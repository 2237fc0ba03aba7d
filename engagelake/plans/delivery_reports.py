"""Reports on how page views reach the collector: delays, retries and growth between two nights.

The collector logs one receipt per delivery. An event is a ``uuid`` found among both page
views and receipts; page views that repeat a ``uuid`` are copies of one event. Each ``*_SQL``
constant states the same result in DuckDB SQL over the raw tables, for testing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagelake.functions.timestamps import parse_timestamp, utc_date
from engagelake.operators import visitors as V
from engagelake.plans.sql_fragments import utc_time_sql
from engagelake.sources import lake
from engagelake.sources.tables import TOTAL, VISITOR, page_views, read_table
from engagelake.sources.workspace import new_run_dir

DEFAULT_RUN_DATES = (dt.date(2026, 9, 16), dt.date(2026, 10, 1))


def deliveries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row per delivery of a known event: ``uuid``, ``received_at`` and the event's ``columns``.

    Page views are shuffled once, by ``uuid``: copies meet there, and so do an event and its receipts.
    """
    events = page_views(spark, data_dir).select("uuid", *columns).repartition("uuid").distinct()
    return read_table(spark, data_dir, "page_view_receipts").select("uuid", "received_at").join(events, "uuid")


def received_before(day: dt.date | str) -> Column:
    """Whether a delivery came before the start of ``day`` in UTC."""
    return F.col("received_at") < F.lit(f"{day} 00:00:00Z").cast("timestamp")


def whole_seconds(later: Column, earlier: Column) -> Column:
    """Time between two timestamps in whole seconds, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")


def least_covering(column: str, share: float) -> Column:
    """The smallest value of ``column`` that at least ``share`` of the group's rows do not exceed."""
    return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {column})").cast("bigint")


def tracker_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay of events from their own time to their first receipt, per UTC arrival day and platform.

    Events whose time cannot be read are left out; negative delays count as they are.
    """
    first = (read_table(spark, data_dir, "page_view_receipts").groupBy("uuid")
             .agg(F.min("received_at").alias("received_at")))
    events = (page_views(spark, data_dir).select("uuid", "platform", parse_timestamp("at").alias("at"))
              .where(F.col("at").isNotNull()).distinct())
    delays = first.join(events, "uuid").select(
        utc_date("received_at").alias("day"), "platform", whole_seconds(F.col("received_at"), F.col("at")).alias("delay"))
    return (delays.groupBy("day", "platform")
            .agg(F.count("*").alias("events"), least_covering("delay", 0.5).alias("median_delay"),
                 least_covering("delay", 0.95).alias("p95_delay"), F.max("delay").alias("max_delay")))


_AT = utc_time_sql('"at"')
_RECEIPTS_SQL = "SELECT uuid, epoch_us(received_at) AS t FROM page_view_receipts"
TRACKER_DELAY_BY_DAY_SQL = f"""
WITH e AS (SELECT DISTINCT uuid, platform, {_AT} AS a FROM page_views),
f AS (SELECT uuid, min(t) AS t FROM ({_RECEIPTS_SQL}) r GROUP BY uuid),
d AS (SELECT CAST(make_timestamp(t) AS DATE) AS day, platform, CAST(floor((t - epoch_us(a)) / 1000000) AS BIGINT) AS delay
      FROM e JOIN f USING (uuid) WHERE a IS NOT NULL)
SELECT day, platform, count(*) AS events, quantile_disc(delay, 0.5) AS median_delay,
       quantile_disc(delay, 0.95) AS p95_delay, max(delay) AS max_delay
FROM d GROUP BY day, platform
"""


def tracker_retry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events sent again after a delivery, and the time since the delivery before, per platform."""
    previous = F.lag("received_at").over(Window.partitionBy("uuid").orderBy("received_at"))
    retries = (deliveries(spark, data_dir, "platform")
               .withColumn("gap", whole_seconds(F.col("received_at"), previous)).where(F.col("gap").isNotNull()))
    return (retries.withColumn("first", F.row_number().over(Window.partitionBy("uuid").orderBy("received_at")) == 1)
            .groupBy("platform")
            .agg(F.count_if("first").alias("retried_events"), F.count("*").alias("retries"),
                 least_covering("gap", 0.5).alias("median_gap"), F.max("gap").alias("max_gap")))


TRACKER_RETRY_GAPS_SQL = f"""
WITH e AS (SELECT DISTINCT uuid, platform FROM page_views),
d AS (SELECT uuid, platform, t - lag(t) OVER (PARTITION BY uuid ORDER BY t) AS gap FROM ({_RECEIPTS_SQL}) r JOIN e USING (uuid)),
g AS (SELECT uuid, platform, CAST(floor(gap / 1000000) AS BIGINT) AS gap FROM d WHERE gap IS NOT NULL)
SELECT platform, count(DISTINCT uuid) AS retried_events, count(*) AS retries, quantile_disc(gap, 0.5) AS median_gap,
       max(gap) AS max_gap FROM g GROUP BY platform
"""


def _tiers(snapshot: DataFrame, name: str) -> DataFrame:
    """Usage tier of every visitor of a snapshot; one above twice the standard deviation is an outlier."""
    bound = snapshot.agg(2 * F.stddev_samp(TOTAL)).first()[0]
    total = F.col(TOTAL)
    tier = F.when(total <= 6, "Infrequent").when(total <= 20, "Moderated").otherwise("Frequent")
    return snapshot.select(VISITOR, (tier if bound is None else F.when(total > bound, "Outlier").otherwise(tier)).alias(name))


def tier_transitions_between_runs(spark: SparkSession, data_dir: str,
                                  run_dates: tuple[dt.date, dt.date] = DEFAULT_RUN_DATES) -> DataFrame:
    """Visitors per usage tier in the earlier and in the later of two stored snapshots.

    Each snapshot holds the views delivered before its run date. A visitor that one of them
    lacks is ``Absent`` there.
    """
    base, arrived = new_run_dir(spark, "run_snapshots"), deliveries(spark, data_dir, VISITOR)
    for run_date in run_dates:
        lake.write_snapshot(V.visitor_totals(arrived.where(received_before(run_date))), base, "visitor_totals", run_date)
    earlier, later = (_tiers(lake.read_snapshot(spark, base, "visitor_totals", run_date), name)
                      for run_date, name in zip(run_dates, ("from_tier", "to_tier"), strict=True))
    return (earlier.join(later, VISITOR, "full_outer")
            .groupBy(*(F.coalesce(name, F.lit("Absent")).alias(name) for name in ("from_tier", "to_tier")))
            .agg(F.count("*").alias("visitors")))


def _run_tiers_sql(run_date: str) -> str:
    totals = f"""SELECT v, count(*) AS n FROM (SELECT DISTINCT uuid, student_id_client_type AS v FROM page_views) e
        JOIN ({_RECEIPTS_SQL}) r USING (uuid) WHERE v IS NOT NULL AND t < epoch_us(TIMESTAMP '{run_date} 00:00:00') GROUP BY v"""
    return f"""SELECT v, CASE WHEN n > 2 * (SELECT stddev_samp(n) FROM ({totals}) s) THEN 'Outlier' WHEN n <= 6 THEN 'Infrequent'
        WHEN n <= 20 THEN 'Moderated' ELSE 'Frequent' END AS tier FROM ({totals}) x"""


TIER_TRANSITIONS_BETWEEN_RUNS_SQL = f"""
SELECT coalesce(a.tier, 'Absent') AS from_tier, coalesce(b.tier, 'Absent') AS to_tier, count(*) AS visitors
FROM ({_run_tiers_sql('2026-09-16')}) a FULL OUTER JOIN ({_run_tiers_sql('2026-10-01')}) b ON a.v = b.v GROUP BY 1, 2
"""
