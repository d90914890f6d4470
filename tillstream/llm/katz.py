"""Train an n-gram language model with Katz backoff (Katz, IEEE Trans. ASSP 1987).

The probability of an observed n-gram is its Good-Turing discounted count divided by its context's total count. The
mass freed by discounting is distributed over unseen continuations in proportion to the next lower order, with a
backoff weight that normalizes each context to exactly one. Unigrams back off to a single unknown word. Nothing is pruned.

Each order is stored as a Parquet table with one row per shard, sharded by context. Two small lookups shared with every
task prevent skew. *Frequent* n-grams are resolved locally, without a request to their shard. As contexts of the next
order they are *wide*: their continuations are spread over all shards, and their sums are aggregated across shards.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, posexplode

from tillstream.llm.arrays import rebatch_by_bytes, run_offsets
from tillstream.llm.frames import eager_shuffle_cleanup
from tillstream.llm.parcels import (
    ColumnBatch,
    deliver,
    unpack_batches,
    map_columns,
    pack_rows,
    pack_by_shard,
    unpack,
)
from tillstream.llm.tokens import (
    BOUNDARY_TOKEN,
    NgramLookup,
    ngrams,
    row_hashes,
    build_frequent_vocabulary,
    sum_by_key,
    tokenize,
)
from tillstream.storage import Folder, resolve_work_folder

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# Shared lookup folder and metadata file, saved alongside the model's tables.
_LISTS, _NOTE = "lists", "model.json"

_COUNTS_SCHEMA = "shard long, parcel binary, counts_of_counts array<long>"
_TABLE_SCHEMA = """shard long, grams binary, contexts binary, backoffs array<double>, frequent binary,
    wide_sums array<struct<context: long, total: double, freed: double, lower: double>>"""


class NgramLevel(NamedTuple):
    """Per-order state shared with every task. N-grams map to (count, total), contexts to (total, backoff weight)."""

    order: int
    shards: int
    discounts: np.ndarray
    frequent: NgramLookup
    wide: NgramLookup

    def home(self, grams: np.ndarray) -> np.ndarray:
        """Return the shard that owns each n-gram. It can resolve the context even if the n-gram is unseen."""
        contexts = grams[:, :-1]
        return (
            np.where(
                self.wide.find(contexts) >= 0, row_hashes(grams), row_hashes(contexts)
            )
            % self.shards
        )

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return (
            counts
            * self.discounts[
                np.minimum(counts, MAX_DISCOUNTED_COUNT + 1).astype(np.int64)
            ]
        )

    def load(self, shard_row: pa.RecordBatch | None) -> tuple[NgramLookup, NgramLookup]:
        """Decode a row of this order's table into lookups of its n-grams and narrow (shard-local) contexts."""
        if shard_row is None:
            return (NgramLookup(np.empty((0, 0), np.uint64)),) * 2
        grams = unpack(shard_row["grams"], self.order + 1)
        contexts = unpack(shard_row["contexts"], self.order)
        narrow_contexts = NgramLookup(
            contexts[:, :-1],
            contexts[:, -1],
            shard_row["backoffs"].flatten().to_numpy(),
        )
        totals = narrow_contexts.get(grams[:, :-2])[0] + self.wide.get(grams[:, :-2])[0]
        return NgramLookup(grams[:, :-1], grams[:, -1], totals), narrow_contexts


class KatzModel(NamedTuple):
    """A trained Katz backoff model.

    ``levels`` and ``tables`` are ordered from unigrams up. ``tokens`` and ``vocabulary`` include the end-of-text token.
    """

    frequent_words: np.ndarray
    tokens: int
    vocabulary: int
    levels: list[NgramLevel]
    tables: list[DataFrame]


def train(
    documents: DataFrame,
    order: int = 2,
    path: str | None = None,
    tokens_per_shard: int = 1 << 20,
    max_frequent: int = 1 << 20,
) -> KatzModel:
    """Count all n-grams of ``text`` up to ``order`` and write the tables to the new folder ``path`` or to scratch.

    Null text is treated as empty, and rows are not deduplicated. ``tokens_per_shard`` controls the shard size, and
    ``max_frequent`` bounds the lookups shared with all tasks. Neither affects the probabilities. A later session can
    ``load`` the model from ``path``.
    """
    spark = documents.sparkSession
    folder = resolve_work_folder(spark, path)
    frequent_words = build_frequent_vocabulary(documents)
    with folder.draft() as scratch, eager_shuffle_cleanup(spark):
        corpus = _write_and_reload(
            tokenize(documents.select("text"), frequent_words), scratch / "corpus"
        )
        num_tokens = corpus.agg(F.sum("n_tokens")).first()[0] or 0
        num_shards = max(
            math.ceil(num_tokens / tokens_per_shard),
            4 * spark.sparkContext.defaultParallelism,
        )
        frequency_threshold = max(num_tokens // max_frequent, 4 * MAX_DISCOUNTED_COUNT)

        base_lookup = NgramLookup(np.empty((1, 0), np.uint64), 0, 1)
        levels = [
            NgramLevel(
                0, num_shards, good_turing_discounts([]), base_lookup, base_lookup
            )
        ]
        tables = [None]
        distinct_counts = []
        for n in range(1, order + 1):
            lower_level = levels[-1]
            wide_contexts = np.unique(
                np.vstack(
                    [
                        lower_level.frequent.rows,
                        np.full((1, n - 1), BOUNDARY_TOKEN, np.uint64),
                    ]
                ),
                axis=0,
            )
            level = lower_level._replace(order=n, wide=NgramLookup(wide_contexts))
            with scratch.draft() as counts_folder:
                counts_df = _write_and_reload(
                    _count_ngrams(corpus, level, lower_level, tables[-1]), counts_folder
                )
                histogram_df = (
                    counts_df.select(posexplode("counts_of_counts"))
                    .groupBy("pos")
                    .sum("col")
                )
                counts_of_counts = [
                    num_ngrams for _, num_ngrams in sorted(histogram_df.collect())
                ]
                level = level._replace(
                    discounts=good_turing_discounts(counts_of_counts)
                )
                table = _write_and_reload(
                    _build_ngram_table(
                        counts_df, level, lower_level, frequency_threshold
                    ),
                    folder / f"order-{n}",
                )
            levels.append(_with_shared_lookups(level, table))
            tables.append(table.drop("frequent", "wide_sums"))
            distinct_counts.append(sum(counts_of_counts))
    model = KatzModel(
        frequent_words, num_tokens, distinct_counts[0], levels[1:], tables[1:]
    )
    if path:
        _write_shared_lookups(model, folder)
    return model


def load(spark: SparkSession, path: str) -> KatzModel:
    """Load the model that ``train`` wrote to ``path``. Shared lookups are read into memory; tables are read lazily."""
    folder = Folder(spark, path)
    lookups_folder = folder / _LISTS
    if not lookups_folder.exists():
        raise FileNotFoundError(f"{path} holds no completely trained model")
    metadata = lookups_folder.read_note(_NOTE)
    levels = []
    tables = []
    for n, discounts in enumerate(metadata["discounts"], 1):
        frequent_ngrams, wide_contexts = (
            _read_lookup(lookups_folder / f"{name}-{n}")
            for name in ("frequent", "wide")
        )
        levels.append(
            NgramLevel(
                n,
                metadata["shards"],
                np.array(discounts),
                frequent_ngrams,
                wide_contexts,
            )
        )
        tables.append(
            spark.read.schema(_TABLE_SCHEMA)
            .parquet((folder / f"order-{n}").path)
            .drop("frequent", "wide_sums")
        )
    return KatzModel(
        _read_lookup(lookups_folder / "words").rows[:, 0],
        metadata["tokens"],
        metadata["vocabulary"],
        levels,
        tables,
    )


def good_turing_discounts(counts_of_counts: list[int]) -> np.ndarray:
    """Compute Katz's discount ratio for each count, given the number of n-grams with counts 0, 1, 2 and so on.

    A count is not discounted if the distribution is too irregular to give it a ratio in (0, 1].
    """
    discounts = np.ones(MAX_DISCOUNTED_COUNT + 2)
    if len(counts_of_counts) > MAX_DISCOUNTED_COUNT + 1:
        mass = np.arange(MAX_DISCOUNTED_COUNT + 2) * np.array(
            counts_of_counts[: MAX_DISCOUNTED_COUNT + 2], np.float64
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            cutoff_ratio = mass[-1] / mass[1]
            ratios = (mass[2:] / mass[1:-1] - cutoff_ratio) / (1 - cutoff_ratio)
        discounts[1:-1] = np.where((ratios > 0) & (ratios <= 1), ratios, 1)
    return discounts


def _totals_and_backoffs(
    totals: np.ndarray, freed_counts: np.ndarray, lower_order_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each context's adjusted total count and backoff weight.

    ``lower_order_mass`` is the lower-order probability of the context's observed continuations. If discounting frees
    no counts, the context gets one pseudocount so that no continuation has zero probability.
    """
    pseudocounts = (freed_counts == 0) & (totals > 0)
    totals = totals + pseudocounts
    freed_counts = freed_counts + pseudocounts
    return totals, freed_counts / np.maximum(totals, 1) / (1 - lower_order_mass)


def _write_and_reload(df: DataFrame, folder: Folder) -> DataFrame:
    df.write.parquet(folder.path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def _count_ngrams(
    corpus: DataFrame,
    level: NgramLevel,
    lower_level: NgramLevel,
    lower_table: DataFrame | None,
) -> DataFrame:
    """Count each distinct n-gram, attach its suffix's count and total, and pack the rows into parcels by owning shard.

    Partial counts are merged in the lower-order shard that holds the suffix.
    """
    n = level.order

    def emit_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in rebatch_by_bytes(batches, "tokens"):
            _, grams = ngrams(batch["tokens"], n)
            rows = sum_by_key(np.column_stack([grams, np.ones(len(grams), np.uint64)]))
            has_frequent_suffix = lower_level.frequent.find(rows[:, 1:n]) >= 0
            hash_shards = row_hashes(rows[:, :n]) % level.shards
            yield pack_by_shard(
                rows,
                np.where(
                    has_frequent_suffix, hash_shards, lower_level.home(rows[:, 1:n])
                ),
            )

    def merge_counts(
        _: int, shard_row: pa.RecordBatch | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[ColumnBatch]:
        rows = np.empty((0, n + 1), np.uint64)
        for partial_counts in unpack_batches(batches, n + 1):
            rows = sum_by_key(np.vstack([rows, partial_counts]))
        suffix_stats = np.maximum(
            lower_level.frequent.get(rows[:, 1:n]),
            lower_level.load(shard_row)[0].get(rows[:, 1:n]),
        )
        yield pack_by_shard(
            np.column_stack([rows, suffix_stats.T.astype(np.uint64)]),
            level.home(rows[:, :n]),
        )
        capped_counts = np.minimum(rows[:, n], MAX_DISCOUNTED_COUNT + 2).astype(
            np.int64
        )
        yield {
            "counts_of_counts": [
                np.bincount(capped_counts, minlength=MAX_DISCOUNTED_COUNT + 3)
            ]
        }

    partial_counts_df = map_columns(
        corpus.select("tokens"), emit_partial_counts, "shard long, parcel binary"
    )
    return deliver(partial_counts_df, lower_table, merge_counts, _COUNTS_SCHEMA)


def _build_ngram_table(
    counts_df: DataFrame,
    level: NgramLevel,
    lower_level: NgramLevel,
    frequency_threshold: int,
) -> DataFrame:
    """Build the table for one order, including each shard's contribution to the two shared lookups."""
    n = level.order

    def build_shard(
        shard: int, _: None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[ColumnBatch]:
        rows = np.vstack(list(unpack_batches(batches, n + 3)))
        context_hashes = row_hashes(rows[:, : n - 1])
        sort_order = np.argsort(context_hashes)
        rows = rows.take(sort_order, axis=0)
        run_starts = run_offsets(context_hashes[sort_order])[:-1]
        counts, suffix_counts, suffix_totals = rows[:, n:].T.astype(np.float64)
        terms = [
            counts,
            counts - level.discounted(counts),
            lower_level.discounted(suffix_counts) / suffix_totals,
        ]
        sums = np.add.reduceat(terms, run_starts, axis=1)
        contexts = rows[run_starts, : n - 1]
        wide_indices = level.wide.find(contexts)
        totals, backoffs = _totals_and_backoffs(*sums[:, wide_indices < 0])
        wide_sums = pa.StructArray.from_arrays(
            [wide_indices, *sums], ["context", "total", "freed", "lower"]
        ).filter(wide_indices >= 0)
        yield {
            "shard": [shard],
            "grams": pack_rows(rows[:, : n + 1]),
            "contexts": pack_rows(
                np.column_stack([contexts[wide_indices < 0], totals.astype(np.uint64)])
            ),
            "backoffs": [backoffs],
            "frequent": pack_rows(rows[counts > frequency_threshold, : n + 1]),
            "wide_sums": pa.ListArray.from_arrays([0, len(wide_sums)], wide_sums),
        }

    return deliver(
        counts_df.select("shard", "parcel").dropna(), None, build_shard, _TABLE_SCHEMA
    )


def _with_shared_lookups(level: NgramLevel, table: DataFrame) -> NgramLevel:
    """Collect the wide contexts and frequent n-grams. The count threshold bounds their number by ``max_frequent``."""
    wide_sums = (
        table.select(inline("wide_sums"))
        .groupBy("context")
        .sum("total", "freed", "lower")
        .toArrow()
    )
    sums = np.zeros((3, len(level.wide.rows)))
    sums[:, wide_sums["context"].to_numpy()] = [
        column.to_numpy() for column in wide_sums.columns[1:]
    ]
    wide_contexts = NgramLookup(level.wide.rows, *_totals_and_backoffs(*sums))
    rows = unpack(
        table.select("frequent").toArrow()["frequent"].combine_chunks(), level.order + 1
    )
    return level._replace(
        wide=wide_contexts,
        frequent=NgramLookup(
            rows[:, :-1], rows[:, -1], wide_contexts.get(rows[:, :-2])[0]
        ),
    )


def _write_shared_lookups(model: KatzModel, folder: Folder) -> None:
    """Write the lookups and metadata. They are committed last and atomically, so a failed run cannot be loaded."""
    with folder.draft() as staging:
        _write_lookup(NgramLookup(model.frequent_words[:, None]), staging / "words")
        for level in model.levels:
            _write_lookup(level.frequent, staging / f"frequent-{level.order}")
            _write_lookup(level.wide, staging / f"wide-{level.order}")
        sizes = {
            "tokens": model.tokens,
            "vocabulary": model.vocabulary,
            "shards": model.levels[0].shards,
        }
        staging.write_note(
            _NOTE,
            sizes | {"discounts": [level.discounts.tolist() for level in model.levels]},
        )
        staging.move_to(folder / _LISTS)


def _write_lookup(lookup: NgramLookup, folder: Folder) -> None:
    first, second = lookup.get(lookup.rows)
    codes = {
        f"code_{index}": column.view(np.int64)
        for index, column in enumerate(lookup.rows.T)
    }
    table = pa.table(
        {"place": np.arange(len(first)), "first": first, "second": second, **codes}
    )
    folder.spark.createDataFrame(table).write.parquet(folder.path)


def _read_lookup(folder: Folder) -> NgramLookup:
    table = folder.spark.read.parquet(folder.path).toArrow().sort_by("place")
    _, first, second, *codes = (column.to_numpy() for column in table.columns)
    return NgramLookup(
        np.array(codes, np.int64).reshape(len(codes), len(table)).view(np.uint64).T,
        first,
        second,
    )
