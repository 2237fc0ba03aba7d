"""Usage tiers: nearest-centre assignment, k-means fitting and the silhouette.

Tiers are numbered by ascending centre (0 = lowest use), never by the arbitrary
ids a clustering run produces. Assignment to given centres is a plain column
expression; fitting uses MLlib's distributed k-means and then finishes with Lloyd
steps until every centre is the mean of its members and every member is nearest
to its centre. The silhouette under squared Euclidean distance is computed in
closed form from per-tier counts, sums and sums of squares: one aggregate of k
rows, never a pairwise comparison of points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column that counts the rows behind each distinct point while fitting.
POINT_WEIGHT = "point_weight"
# Names of the three usage tiers, from low to high use.
TIER_LABELS = ("Infrequent", "Moderated", "Frequent")


def tier_label(prediction: Column | str, labels: tuple[str, ...] = TIER_LABELS) -> Column:
    """Label of a tier number (0-based)."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.element_at(F.array(*[F.lit(x) for x in labels]), p + F.lit(1))


def squared_distance(features: list[Column], centre: list[float]) -> Column:
    """Squared Euclidean distance of the feature columns to one centre."""
    terms = [(f.cast("double") - F.lit(float(c))) * (f.cast("double") - F.lit(float(c)))
             for f, c in zip(features, centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest_centre(features: list[Column | str], centres: list[list[float]]) -> Column:
    """Index of the nearest centre by squared Euclidean distance, ties to the lower index."""
    feats = [F.col(f) if isinstance(f, str) else f for f in features]
    if len(centres) == 1:
        return F.lit(0)
    candidates = [F.struct(squared_distance(feats, c).alias("d"), F.lit(i).alias("i"))
                  for i, c in enumerate(centres)]
    return F.least(*candidates)["i"].cast("int")


def assign_tiers(df: DataFrame, features: list[str], centres: list[list[float]],
                 prediction: str = "prediction") -> DataFrame:
    """Add the tier of the nearest of the given ``centres`` (in the given order)."""
    return df.withColumn(prediction, nearest_centre(features, centres))


@dataclass
class TierStats:
    """Per-tier count, feature sums and sum of squared norms."""

    count: int
    sums: list[float]
    squares: float


def tier_stats(df: DataFrame, features: list[str], prediction: str = "prediction",
               weight: Column | None = None) -> dict[int, TierStats]:
    """One aggregate over the assigned rows, each counted ``weight`` times; only k small rows reach the driver."""
    times = F.lit(1) if weight is None else weight
    feats = [F.col(f).cast("double") for f in features]
    norm2 = feats[0] * feats[0]
    for f in feats[1:]:
        norm2 = norm2 + f * f
    rows = (df.groupBy(prediction)
            .agg(F.sum(times).alias("n"), *[F.sum(f * times).alias(f"s{i}") for i, f in enumerate(feats)],
                 F.sum(norm2 * times).alias("q"))
            .collect())
    return {int(r[prediction]): TierStats(int(r["n"]), [float(r[f"s{i}"]) for i in range(len(feats))],
                                          float(r["q"])) for r in rows}


def silhouette_column(features: list[str], stats: dict[int, TierStats],
                      prediction: str = "prediction") -> Column:
    """Per-row silhouette score from tier statistics.

    ``a`` is the mean squared distance to the other members of the row's tier,
    ``b`` the smallest mean squared distance to the members of another non-empty
    tier; the score is ``(b - a) / max(a, b)``, and 0 for a tier of one member.
    """
    feats = [F.col(f).cast("double") for f in features]
    norm2 = feats[0] * feats[0]
    for f in feats[1:]:
        norm2 = norm2 + f * f

    def total_sq(t: TierStats) -> Column:
        dot = F.lit(0.0)
        for f, s in zip(feats, t.sums):
            dot = dot + f * F.lit(s)
        return F.lit(float(t.count)) * norm2 - F.lit(2.0) * dot + F.lit(t.squares)

    pred = F.col(prediction)
    score = F.lit(None).cast("double")
    for j, own in stats.items():
        others = [total_sq(t) / F.lit(float(t.count)) for i, t in stats.items() if i != j and t.count > 0]
        if own.count <= 1 or not others:
            row_score = F.lit(0.0)
        else:
            a = F.greatest(total_sq(own) / F.lit(float(own.count - 1)), F.lit(0.0))
            b = F.greatest(F.least(*others) if len(others) > 1 else others[0], F.lit(0.0))
            m = F.greatest(a, b)
            row_score = F.when(m > 0, (b - a) / m).otherwise(F.lit(0.0))
        score = F.when(pred == F.lit(j), row_score).otherwise(score)
    return score


def silhouette(df: DataFrame, features: list[str], prediction: str = "prediction") -> DataFrame:
    """One row ``(silhouette)``: mean score over rows; NULL with fewer than two tiers."""
    stats = tier_stats(df, features, prediction)
    non_empty = [t for t in stats.values() if t.count > 0]
    if len(non_empty) < 2:
        return df.sparkSession.createDataFrame([(None,)], "silhouette double")
    return df.agg(F.avg(silhouette_column(features, stats, prediction)).alias("silhouette"))


@dataclass
class FittedTiers:
    """Centres ordered by ascending ``order_feature`` coordinate."""

    features: list[str]
    centres: list[list[float]]
    iterations: int


def _sorted(centres: list[list[float]], order_index: int) -> list[list[float]]:
    return sorted(centres, key=lambda c: (c[order_index], c))


def _with_missing(data: DataFrame, features: list[str], centres: list[list[float]], k: int) -> list[list[float]]:
    """The distinct centres, filled up to ``k`` with the points farthest from all of them."""
    centres = [list(c) for c in dict.fromkeys(map(tuple, centres))]
    points = [F.col(f) for f in features]
    while len(centres) < k:
        nearest = F.array_min(F.array(*(squared_distance(points, c) for c in centres)))
        farthest = data.select(*features, nearest.alias("distance")).orderBy(F.desc("distance"), *features).first()
        if not farthest["distance"]:
            break
        centres.append([float(farthest[f]) for f in features])
    return centres


def fit_tiers(df: DataFrame, features: list[str], k: int = 3, seed: int = 1,
              order_feature: str | None = None) -> FittedTiers:
    """Fit ``k`` centres by k-means on unscaled features.

    MLlib's k-means (k-means|| start, ``seed``) gives the first centres; Lloyd steps
    with ties to the lower tier then run until the assignment is stable. Centres
    are kept sorted by ``order_feature`` (default: the last feature), so tier 0 is
    the lowest use. Rows with equal features are grouped first and weighted by their
    number, so that a step reads each distinct point once. With at least ``k`` distinct
    points there are ``k`` centres. The points are persisted while fitting.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    order_index = features.index(order_feature) if order_feature else len(features) - 1
    data = df.groupBy(*features).agg(F.count(F.lit(1)).alias(POINT_WEIGHT)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if data.limit(1).count() == 0:
            return FittedTiers(features, [], 0)
        vectors = VectorAssembler(inputCols=features, outputCol="features_vec").transform(data)
        model = KMeans(k=k, seed=seed, featuresCol="features_vec", weightCol=POINT_WEIGHT).fit(vectors)
        centres = _sorted([[float(v) for v in c] for c in model.clusterCenters()], order_index)
        centres = _sorted(_with_missing(data, features, centres, k), order_index)
        steps, seen = 0, []
        while centres not in seen:
            seen.append(centres)
            steps += 1
            stats = tier_stats(assign_tiers(data, features, centres), features, weight=F.col(POINT_WEIGHT))
            moved = [list(c) for c in centres]
            for i, t in stats.items():
                if t.count > 0:
                    moved[i] = [s / t.count for s in t.sums]
            centres = _sorted(moved, order_index)
        return FittedTiers(features, centres, steps)
    finally:
        data.unpersist()


def tier_sums(df: DataFrame, group_cols: list[str], measure: str, prediction: str = "prediction",
              labels: tuple[str, ...] = TIER_LABELS) -> DataFrame:
    """Sum of ``measure`` per group, one column per tier (0 when none).

    One aggregate with a conditional sum per tier; the column set is fixed, so no
    pivot value discovery is needed.
    """
    pred = F.col(prediction)
    sums = [F.coalesce(F.sum(F.when(pred == F.lit(i), F.col(measure)).otherwise(F.lit(0))), F.lit(0))
            .cast("bigint").alias(lbl) for i, lbl in enumerate(labels)]
    return df.groupBy(*group_cols).agg(*sums)
