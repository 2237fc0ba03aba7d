"""Column-name normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame


def normalized_names(names: list[str]) -> list[str]:
    """Each space becomes ``_``; hyphens and case are kept.

    Raises ``ValueError`` when two results collide, compared without case as
    Spark resolves names (``a b`` next to ``a_b``).
    """
    result = [n.replace(" ", "_") for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(names, result):
        key = new.lower()
        if key in seen:
            raise ValueError(
                f"columns {seen[key]!r} and {original!r} both normalise to {new!r}"
            )
        seen[key] = original
    return result


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalized_names` in one projection."""
    new = normalized_names(df.columns)
    return df if new == df.columns else df.toDF(*new)
