"""Joins that look up one row per key or range.

Unbounded inputs never get a broadcast hint: Spark broadcasts them when their runtime size allows, and
shuffles otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asinh,
    broadcast,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wellstrata.functions.expressions import map_values
from wellstrata.session import get_shuffle_partitions

_KEY_BUCKETS = 16_384
_MIN_ROWS_PER_SALT = 1_000
# Caps the broadcast in `prefilter_by_key` at two million integers, regardless of the number of keys.
_HASH_FILTER_SLOTS = 2**21
# Near zero, the bins of `range_join` are 16 values wide.
_EVEN_BINS_UP_TO, _BINS_PER_E_FOLD = 256, 16


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to `lookup_df`, which has one row per key.

    Rows with a hot key are distributed by `row_id` over as many salts as needed, and only the matching
    rows of `lookup_df` are replicated for each salt. AQE skew handling cannot replace this, as it does not apply
    when `lookup_df` comes directly from an aggregation. `how` is `left`, `inner`, `left_semi` or `left_anti`.

    Detecting hot keys takes one extra pass over the key columns of `df`. Pass `keys_from` to read the same
    keys from a cheaper source.
    """
    num_salts = _compute_salts_per_key(df if keys_from is None else keys_from, keys)
    if num_salts is None:
        return df.join(lookup_df, list(keys), how)
    salted = df.withColumn("_salt", pmod(xxhash64(*row_id), num_salts).cast("int"))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_key(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Drop most rows whose `key` is not in the single-column `keys_df`, without shuffling `df`.

    This avoids expensive work on rows that a later join would discard. Only hashes are compared, so the
    false positive rate grows with the size of `keys_df`.
    """

    def hash_slot(column: str) -> Column:
        return pmod(xxhash64(column), _HASH_FILTER_SLOTS)

    slots = keys_df.select(hash_slot(keys_df.columns[0]).alias("_slot")).distinct()
    return df.join(broadcast(slots), hash_slot(key) == col("_slot"), "left_semi")


def range_join(
    df: DataFrame, ranges: DataFrame, value_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join each row to the range whose inclusive `first` and `last` bounds contain the integer `value_column`.

    Ranges with equal `keys` must not overlap. Each range is exploded into the bins it overlaps, which
    turns a nested loop join into an equi-join. Bins widen with their distance from zero,
    so even an open-ended range covers only a few hundred.
    """

    def bin_index(column: str) -> Column:
        return floor(asinh(col(column) / _EVEN_BINS_UP_TO) * _BINS_PER_E_FOLD)

    binned = ranges.withColumn(
        "_bin", explode(sequence(bin_index("first"), bin_index("last")))
    )
    binned = binned.withColumnsRenamed({key: f"_range_{key}" for key in keys})
    conditions = [
        *(col(key) == col(f"_range_{key}") for key in keys),
        bin_index(value_column) == col("_bin"),
        col(value_column).between(col("first"), col("last")),
    ]
    lookup_columns = [
        name for name in ranges.columns if name not in (*keys, "first", "last")
    ]
    return df.join(binned, conditions, "left").select(*df.columns, *lookup_columns)


def _compute_salts_per_key(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salts each key needs, or None if no key is skewed.

    Keys are counted in a fixed number of hash buckets, so the collected result stays small at any key cardinality.
    """
    key_types = [df.schema[key].dataType for key in keys]
    bucket = pmod(
        xxhash64(*(col(key).cast(dtype) for key, dtype in zip(keys, key_types))),
        _KEY_BUCKETS,
    )
    sizes = dict(df.groupBy(bucket).count().collect())
    num_partitions = get_shuffle_partitions(df.sparkSession)
    target_size = max(
        sum(sizes.values()) / min(2 * num_partitions, _KEY_BUCKETS // 4),
        _MIN_ROWS_PER_SALT,
    )
    # Salts are hash-partitioned, so use several per `target_size` rows to limit the impact of collisions.
    salt_counts = {
        index: 4 * math.ceil(size / target_size)
        for index, size in sizes.items()
        if size > target_size
    }
    return map_values(bucket, salt_counts, default=1) if salt_counts else None
