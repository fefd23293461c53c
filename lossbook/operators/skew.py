"""Joins that keep partitions balanced when join keys are skewed.

Two cases need different strategies:

* A *lookup* returns about as many rows as it reads. Adaptive query execution (AQE) detects and splits
  the skewed shuffle partition; ``lookup_join`` only has to keep the join eligible for that.
* A *fan-out* returns many rows per input row, so input size does not reflect its cost.
  ``salted_join`` explicitly distributes the rows of hot keys across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.session import materialize, materialize_and_measure, task_count

ROWS_PER_SALT = 500
MAX_HOT_KEYS = 10_000
_SALTS_PER_TASK = 4

# The result of ``hot_keys``, or None if there are known to be no hot keys.
HotKeys = DataFrame | None


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a lookup table aggregated by the join key.

    Spark would reuse the aggregate's partitioning for the join, which prevents AQE from splitting
    skewed partitions. Passing the key through a generator forces a separate shuffle of the lookup
    table, unless it is small enough to broadcast.
    """
    return df.join(lookup.withColumn(on[0], F.explode(F.array(on[0]))), list(on), how)


def hot_keys(
    df: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT, weight: str = "1"
) -> DataFrame:
    """Return the hashes of the most frequent ``key`` values and the number of salts for each.

    Rows are weighted by ``weight``. The result has at most ``MAX_HOT_KEYS`` rows of 12 bytes, so
    it is safe to broadcast. Any key beyond that limit accounts for less than 0.01% of the rows
    and is joined without salting.
    """
    max_salts = _SALTS_PER_TASK * task_count(df.sparkSession)
    return (
        df.groupBy(F.xxhash64(key).alias("_hot_key"))
        .agg(F.expr(f"sum({weight}) AS count"))
        .filter(f"count > {rows_per_salt}")
        .orderBy(F.desc("count"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "_hot_key",
            f"int(least(ceil(count / {rows_per_salt}), {max_salts})) AS _salts",
        )
    )


def materialize_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Materialize ``hot_keys`` for reuse across joins. Return None if there are none, so joins skip salting."""
    hot_keys_df, metrics = materialize_and_measure(
        hot_keys(df.filter(f"{key} IS NOT NULL"), key), keys=F.count("*")
    )
    return hot_keys_df if metrics["keys"] else None


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys = None,
    pack: str | None = None,
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys to spread their output across many tasks.

    Hot keys refer to the first join column and can be computed from that side or from any cheaper table
    with similar row counts per key. They affect only load balancing, never the result. Omit
    ``right_hot_keys`` when the number of right rows per key is bounded. If ``right`` has a single
    non-key column, pass its name as ``pack`` to give each left row all matching values as a sorted array.
    """
    join_keys = list(on)
    if left_hot_keys is not None:
        join_keys.append("_left_salt")
        left, right = _salt_join_inputs(
            left, right, on[0], left_hot_keys, join_keys[-1]
        )
    if right_hot_keys is not None:
        join_keys.append("_right_salt")
        right, left = _salt_join_inputs(
            right, left, on[0], right_hot_keys, join_keys[-1]
        )

    # An explicit partition count stops AQE from coalescing partitions based on their small input size.
    num_partitions = task_count(left.sparkSession)
    right = right.repartition(num_partitions, *join_keys)
    if pack:
        right = right.groupBy(*join_keys).agg(
            F.sort_array(F.collect_list(pack)).alias(pack)
        )
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.hint("merge"), join_keys)
        .drop("_left_salt", "_right_salt")
    )


def salted_lookup(
    df: DataFrame, lookup: DataFrame, key: str, hot_keys_df: DataFrame, how: str
) -> DataFrame:
    """Join raw rows to a narrow lookup table, salting hot keys in case it is too large for Spark to broadcast."""
    df, replicated_lookup = _salt_join_inputs(df, lookup, key, hot_keys_df, "_salt")
    return df.join(materialize(replicated_lookup), [key, "_salt"], how).drop("_salt")


def _salt_join_inputs(
    df: DataFrame, other_df: DataFrame, key: str, hot_keys_df: DataFrame, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each row of ``df`` and replicate each row of ``other_df`` across all salts for its key.

    The salt is a hash of the row, so it is deterministic across task retries.
    """
    hot_keys_df = F.broadcast(hot_keys_df)
    is_hot = F.expr(f"xxhash64({key}) = _hot_key")
    salt_expr = f"int(pmod(xxhash64({', '.join(df.columns)}), coalesce(_salts, 1)))"
    all_salts_expr = "explode(sequence(0, coalesce(_salts, 1) - 1))"
    original_columns = "* EXCEPT (_hot_key, _salts)"
    return (
        df.join(hot_keys_df, is_hot, "left").selectExpr(
            original_columns, f"{salt_expr} AS {salt_col}"
        ),
        other_df.join(hot_keys_df, is_hot, "left").selectExpr(
            original_columns, f"{all_salts_expr} AS {salt_col}"
        ),
    )
