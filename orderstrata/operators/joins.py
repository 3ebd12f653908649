"""Null-safe joins, and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.operators.skew import find_slice_boundaries


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, but with null-safe equality on the join keys."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), F.expr(condition), how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


class HotKeys:
    """Join key values too frequent for a single task, detected by sampling the ``key`` column of ``like``."""

    def __init__(self, like: DataFrame, key: str):
        boundaries = find_slice_boundaries(like, [key], F.lit(0))
        self._salts = (
            boundaries.table.selectExpr(f"{key} AS _key", "_slices AS _salts")
            if boundaries
            else None
        )

    def join(
        self, facts: DataFrame, dimension: DataFrame, key: str, how: str, spread_by: str
    ) -> DataFrame:
        """Perform an inner or left join, salting the fact rows of hot keys with a hash of ``spread_by``.

        Only the dimension rows of hot keys are replicated, once per salt. Adaptive query execution cannot handle
        this skew when the dimension is already partitioned by the join key, e.g. after taking the latest row per key.
        """
        if self._salts is None:
            return facts.join(dimension, key, how)
        salt_counts = self._salts.withColumnRenamed("_key", key)
        salted_facts = null_safe_join(facts, salt_counts, [key], "left").withColumn(
            "_salt", F.expr(f"int(pmod(xxhash64({spread_by}), coalesce(_salts, 1)))")
        )
        replicated_dim = dimension.join(salt_counts, key, "left").withColumn(
            "_salt", F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
        )
        return (
            salted_facts.drop("_salts")
            .join(replicated_dim.drop("_salts"), [key, "_salt"], how)
            .drop("_salt")
        )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    *,
    spread_by: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run ``HotKeys.join``, detecting hot keys from ``facts`` or from a cheaper proxy DataFrame ``like``."""
    return HotKeys(facts if like is None else like, key).join(
        facts, dimension, key, how, spread_by
    )
