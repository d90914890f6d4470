"""Upserts on plain Parquet, in the absence of a table format that supports MERGE."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by
from pyspark.sql.types import StructType

from tillstream.sinks.batches import BATCH_ID, BatchTable
from tillstream.storage import Folder

_TIER = "tier"


class UpsertTable:
    """A merge-on-read table with one current row per key.

    Each batch writes only its changed rows, without reading existing data. Readers merge the versions of each key by
    taking the latest, or by applying ``merges``, which provides an associative aggregate for each column.

    Compaction is tiered: every ``fold_every`` batches are compacted into one segment, the same number of segments
    into a larger one, and so on. Readers therefore open few segments, and a compaction rewrites only the changes
    since its tier was last compacted, never the whole table.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        fold_every: int = 32,
        merges: Sequence[Column] = (),
    ):
        self.folder = folder
        self.schema = schema
        self.keys = keys
        self.fold_every = fold_every
        self._merges = merges or [
            max_by(name, BATCH_ID).alias(name)
            for name in schema.names
            if name not in keys
        ]
        self._tiers: dict[int, BatchTable] = {}
        self._kept_batches = int(
            folder.spark.conf.get("spark.sql.streaming.minBatchesToRetain")
        )

    def _tier(self, tier: int) -> BatchTable:
        """Return a tier's table. Tier 0 holds individual batches; a compacted segment uses the ID of its last batch."""
        return self._tiers.setdefault(
            tier, BatchTable(self.folder / f"{_TIER}={tier}", self.schema)
        )

    def _parts(self, through: int | None = None) -> dict[int, list[int]]:
        """Return the segment IDs, by tier, that together cover every batch exactly once."""
        segments, last_id = {}, -1
        for tier in sorted({0, *self.folder.numbers(_TIER)}, reverse=True):
            segments[tier] = [
                n
                for n in self._tier(tier).batch_ids()
                if n > last_id and (through is None or n <= through)
            ]
            last_id = max(segments[tier], default=last_id)
        return segments

    def _merged(self, segments: dict[int, list[int]]) -> DataFrame:
        versions = reduce(
            DataFrame.unionByName,
            (self._tier(tier).read(ids) for tier, ids in segments.items()),
        )
        return (
            versions.groupBy(*self.keys).agg(*self._merges).select(*self.schema.names)
        )

    def read(self, through: int | None = None) -> DataFrame:
        """Read the current rows, or a snapshot as of batch ``through``, which must be within checkpoint retention."""
        return self._merged(self._parts(through))

    def next_batch_id(self) -> int:
        return max((n for ids in self._parts().values() for n in ids), default=-1) + 1

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have one row per key. Batch IDs must increase; repeating one is a no-op."""
        if batch_id < self.next_batch_id():
            return
        self._tier(0).write(df, batch_id)
        tier = 0
        while len(pending_ids := self._parts()[tier]) >= self.fold_every:
            self._tier(tier + 1).write(self._merged({tier: pending_ids}), batch_id)
            # Temporarily retain superseded segments for in-flight readers and for savepoints of earlier batches.
            if (
                compacted_id := self._tier(tier + 1).latest(
                    before=batch_id - self._kept_batches
                )
            ) is not None:
                self._tier(tier).expire(before=compacted_id + 1)
            tier += 1
