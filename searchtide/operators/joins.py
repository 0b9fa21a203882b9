"""Join helpers that preserve parallelism under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

HOT_KEY_ROW_THRESHOLD = 200_000

_MAX_HOT_KEYS = 100
_NUM_SALT_BUCKETS = 1024


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Use a small, narrow ``df`` as a hash join's build side to avoid sorting the other side."""
    return df if is_broadcastable(df) else df.hint("shuffle_hash")


def find_hot_keys(
    key_counts: DataFrame, on: str | Sequence[str], above: int = HOT_KEY_ROW_THRESHOLD
) -> list[int]:
    """Return hashes of the most skewed keys for ``skew_join``, given per-key counts in ``rows``."""
    hot_keys_df = key_counts.filter(col("rows") > above).orderBy(desc("rows"))
    return [
        row[0]
        for row in hot_keys_df.select(xxhash64(*_normalize_join_keys(on))).take(
            _MAX_HOT_KEYS
        )
    ]


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: Sequence[int] = (),
) -> DataFrame:
    """Perform a null-safe equi-join that splits hot keys in ``left`` across multiple tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and no downstream operator relies on the join's partitioning. The common pattern
    of joining rows to their own per-key aggregate violates the first condition, and grouping the
    result by the key violates the second. Wrapping the join key in a struct satisfies both, since
    no other operator is partitioned that way. Spark still broadcasts ``right`` if it is small.

    AQE detects skew by compressed size, so it misses large numbers of identical rows. If ``left``
    may contain those, pass the result of ``find_hot_keys`` as ``hot`` to also salt those keys.
    """
    keys = _normalize_join_keys(on)
    if hot:
        is_hot = xxhash64(*keys).isin(*hot)
        # Salt by partition ID because, unlike a random salt, it is stable across task retries.
        salt = spark_partition_id() % _NUM_SALT_BUCKETS
        salts = sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1))
        left = left.withColumn("_salt", when(is_hot, salt).otherwise(0))
        right = right.withColumn(
            "_salt", explode(when(is_hot, salts).otherwise(lit([0])))
        )
        keys = [*keys, "_salt"]
    join_key = struct(*keys)
    keyed_right = right.withColumn("_join_key", join_key).drop(*keys)
    return left.join(keyed_right, join_key == col("_join_key"), how).drop(
        "_join_key", "_salt"
    )


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
