"""A stored table with one current row per key, maintained by micro-batch upserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from wellstrata.functions.expressions import all_of
from wellstrata.operators.dedup import keep_last
from wellstrata.operators.lookup import prefilter_by_key
from wellstrata.sources.schemas import build_schema
from wellstrata.sources.storage import total_size
from wellstrata.sources.stored_table import StoredTable

_BATCH_ID = "batch_id"
_MAX_PARTS = 1_000


class UpsertTable:
    """A merge-on-read table: batches append rows, reads deduplicate by key, and compaction runs periodically.

    The row that sorts last by `precedence` is kept, with ties going to the latest batch. Batch n is committed as
    version 2n and any compaction after it as 2n + 1, so replaying a batch after a restart is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        compact_every: int = 20,
    ) -> None:
        self._stored = StoredTable(
            spark, folder, build_schema({**columns, _BATCH_ID: "bigint"})
        )
        self._keys = list(keys)
        self._precedence = [*precedence, _BATCH_ID]
        self._compact_every = compact_every

    def read(self) -> DataFrame:
        return self._merged(self._stored.read()).drop(_BATCH_ID)

    def read_sifted(self, key: str, keys_df: DataFrame) -> DataFrame:
        """Like `read`, but drop most rows whose `key` is not in `keys_df` before merging; see `prefilter_by_key`."""
        return self._merged(
            prefilter_by_key(self._stored.read(), key, keys_df.select(key))
        ).drop(_BATCH_ID)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have at most one row per key."""
        if not self._stored.append(
            rows.withColumn(_BATCH_ID, lit(batch_id).cast("bigint")), 2 * batch_id
        ):
            # A replayed batch must still be consumed, or a stateful operator upstream never commits its state.
            rows.write.format("noop").mode("append").save()
        if (batch_id + 1) % self._compact_every == 0 and self._is_worth_compacting():
            self._stored.replace(
                self._merged(self._stored.read()).sortWithinPartitions(*self._keys),
                2 * batch_id + 1,
            )

    def revise(
        self,
        rows: DataFrame,
        batch_id: int,
        sections: int = 1,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert a batch and return all current rows of the affected groups for re-aggregation.

        Groups are defined by the first `sections` key columns plus the keys in `within`. The leading keys must have
        bounded cardinality, like calendar periods or hash buckets. Their values are pushed down as literal filters,
        and because each file is sorted by them, the scan skips unrelated data.
        """
        leading_keys = self._keys[:sections]
        observation = Observation()
        distinct_values = (collect_set(name).alias(name) for name in leading_keys)
        self.upsert(
            rows.sortWithinPartitions(*leading_keys).observe(
                observation, *distinct_values
            ),
            batch_id,
        )
        df = self._stored.read().filter(
            all_of(col(name).isin(list(observation.get[name])) for name in leading_keys)
        )
        if within:
            affected_groups = (
                df.filter(col(_BATCH_ID) == batch_id)
                .select(*leading_keys, *within)
                .distinct()
            )
            df = df.join(affected_groups, affected_groups.columns, "left_semi")
        return self._merged(df).drop(_BATCH_ID)

    def _is_worth_compacting(self) -> bool:
        """Check if the table has doubled in size (keeping total compaction cost linear) or has too many parts."""
        base_size, *appended_sizes = (
            total_size(self._stored.spark, part) for part in self._stored.parts()
        )
        return sum(appended_sizes) >= base_size or len(appended_sizes) >= _MAX_PARTS

    def _merged(self, df: DataFrame) -> DataFrame:
        return keep_last(df, self._keys, self._precedence)


class CounterTable(UpsertTable):
    """A table of integer counters: batches append signed deltas, which are summed per key on read."""

    def _merged(self, df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in df.columns
            if name not in (*self._keys, _BATCH_ID)
        )
        return df.groupBy(*self._keys).agg(*sums, F.max(_BATCH_ID).alias(_BATCH_ID))
