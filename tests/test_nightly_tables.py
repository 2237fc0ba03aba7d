"""The matrix kept night by night, and active visitors from day summaries."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from engagelake.functions.timestamps import parse_timestamp, utc_date
from engagelake.plans import day_summaries
from engagelake.plans.nightly_matrix import MatrixSnapshots
from engagelake.sources.tables import CATEGORY, VISITOR, page_views

NIGHTS = [dt.date(2026, 9, day) for day in (1, 2, 3, 4)]


@pytest.fixture()
def snapshots(spark, scratch):
    return MatrixSnapshots(spark, scratch, "matrix_" + scratch.rsplit("-", 1)[1].lower(), buckets=4)


def test_merged_nights_equal_a_recount(spark, data_root, snapshots):
    views = page_views(spark, f"{data_root}/odd").select(VISITOR, CATEGORY, F.pmod(F.xxhash64("uuid"), F.lit(3)).alias("night")).cache()
    deltas = [views.where(F.col("night") == night) for night in range(4)]  # none in the last night
    first, last = {}, {}
    counts = collections.Counter()
    for night, delta in zip([*NIGHTS, NIGHTS[-1]], [*deltas, deltas[-1]]):
        if night != NIGHTS[-1]:
            for row in delta.where(F.col(VISITOR).isNotNull()).collect():
                key = row[VISITOR], row[CATEGORY]
                counts[key] += 1
                first.setdefault(key, night)
                last[key] = night
        snapshots.add(delta, night)
    stored = {(row[0], row[1]): tuple(row[2:]) for row in snapshots.read(NIGHTS[-1]).collect()}
    assert stored == {key: (n, first[key], last[key]) for key, n in counts.items()}
    assert snapshots.run_dates() == NIGHTS
    assert (None in {category for _, category in counts}) and snapshots.read(NIGHTS[0]).count() < len(counts)


def test_repeating_an_earlier_night_uses_the_snapshot_before_it(spark, snapshots):
    made_up = [spark.createDataFrame(rows, f"{VISITOR} string, {CATEGORY} string") for rows in ([("a@web", None)], [("a@web", None), ("a@web", "=")])]
    for _ in range(2):
        for night, delta in zip(NIGHTS, made_up):
            snapshots.add(delta, night)
    assert sorted(map(str, (row.views for row in snapshots.read(NIGHTS[1]).collect()))) == ["1", "2"]


def test_the_stored_snapshot_is_not_shuffled(spark, data_root, snapshots):
    views = page_views(spark, f"{data_root}/odd")
    snapshots.add(views, NIGHTS[0])
    plan = snapshots.merged(views, NIGHTS[1])._jdf.queryExecution().executedPlan().toString()
    join = plan.index("Join")
    stored = plan.index("visitor_matrix_2026_09_01")
    above = [line for line in plan[join:stored].splitlines() if "Exchange" in line]
    assert above == [] and plan.count("Exchange") <= 2


def test_ranges_lie_within_the_stated_errors(spark, data_root, scratch):
    views = page_views(spark, f"{data_root}/sf0.01")
    day_summaries.store_day_summaries(views, f"{scratch}/days")
    days = collections.defaultdict(collections.Counter)
    for row in views.select(utc_date(parse_timestamp("at")).alias("day"), VISITOR).dropna().collect():
        days[row.day][row[VISITOR]] += 1
    summaries = spark.read.schema(day_summaries.SUMMARY_SCHEMA).parquet(f"{scratch}/days")
    rows = day_summaries.visitors_of_ranges(summaries, (1, 7, 30)).collect()
    assert {(row.day, row.length) for row in rows} == {(day, length) for day in days for length in (1, 7, 30)} and len(rows) == 3 * len(days)
    for row in rows:
        inside = [days[day] for day in days if dt.timedelta(0) <= row.day - day < dt.timedelta(row.length)]
        exact = len(set().union(*inside))
        assert abs(row.visitors - exact) <= 0.05 * exact
        values = [n for visitors in inside for n in visitors.values()]
        for share, found in ((0.5, row.p50_day_views), (0.95, row.p95_day_views)):
            assert found in values
            assert sum(v <= found for v in values) >= (share - 0.01) * len(values)
            assert sum(v < found for v in values) <= (share + 0.01) * len(values)


def test_a_day_summarised_again_replaces_itself_alone(spark, scratch):
    schema = f"{VISITOR} string, at string"
    both = spark.createDataFrame([("a", "2026-09-01 10:00:00"), ("b", "2026-09-02 10:00:00"), (None, "2026-09-02 10:00:00"), ("c", "2026-09-03")], schema)
    day_summaries.store_day_summaries(both, f"{scratch}/days")
    day_summaries.store_day_summaries(spark.createDataFrame([("b", "2026-09-02 10:00:00"), ("c", "2026-09-02 11:00:00")], schema), f"{scratch}/days")
    summaries = spark.read.schema(day_summaries.SUMMARY_SCHEMA).parquet(f"{scratch}/days")
    assert sorted((str(row.day), row.visitors) for row in day_summaries.visitors_of_ranges(summaries, (7,)).collect()) == [("2026-09-01", 1), ("2026-09-02", 3)]
