"""Score texts with a Katz model while keeping its tables partitioned.

The backoff recursion takes one shuffle per order. Each token's n-gram is routed to its shard. If the n-gram is found,
the shard responds with its probability; otherwise it responds with the context's backoff weight and forwards the suffix
to the next lower order. Responses are summed per document in fixed point, so scores do not depend on partitioning.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from tillstream.llm.arrays import rebatch_by_bytes, run_offsets
from tillstream.llm.frames import (
    left_join_results,
    unique_column_name,
    checkpoint_to_scratch,
)
from tillstream.llm.katz import KatzModel, NgramLevel
from tillstream.llm.parcels import (
    ColumnBatch,
    deliver,
    unpack_batches,
    map_columns,
    pack_by_shard,
    unpack,
)
from tillstream.llm.tokens import NgramLookup, ngrams, tokenize

# A parcel holds either requests (document, n-gram) or responses (document, measure, value).
_MESSAGE_SCHEMA = "shard long, parcel binary, is_answer boolean"
_MEASURES = _KNOWN, _LOG_COUNT, _LOG_GAIN, _LOG_LOSS = range(4)
_FIXED_POINT_SCALE = 2.0**32
# Responses are aggregated in blocks of this many consecutive documents.
_DOCS_PER_BLOCK = 256
_MIN_LANE_TOKENS = 1 << 24

# Maps (requests, counts, totals, narrow contexts) to responses and follow-up requests.
RequestHandler = Callable[
    [np.ndarray, np.ndarray, np.ndarray, NgramLookup | None], Iterator[ColumnBatch]
]


def score(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text, including the end-of-text token, and ``base_score`` is the
    same under a unigram model with add-one smoothing. Null text is treated as empty and has one token. Ids are ignored,
    so duplicate rows get the same scores. If the model had no training data, every token is unknown and both scores are 0.
    """
    row_id_col = unique_column_name(documents, "number")
    corpus = checkpoint_to_scratch(
        tokenize(documents, model.frequent_words).withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    tokens_df = corpus.select(col(row_id_col).alias("number"), "tokens")
    # Salt the shards so that they do not limit parallelism when the corpus is much larger than the training data.
    num_salts = max(
        (corpus.agg(F.sum("n_tokens")).first()[0] or 0)
        // max(model.tokens, _MIN_LANE_TOKENS),
        1,
    )

    def query_shards(
        messages: DataFrame, order: int, handler: RequestHandler
    ) -> DataFrame:
        shard_handler = _make_shard_handler(model.levels[order - 1], handler)
        return checkpoint_to_scratch(
            deliver(
                messages,
                model.tables[order - 1],
                shard_handler,
                _MESSAGE_SCHEMA,
                num_salts,
            )
        )

    # The highest order needs the most scratch space, so run it first, before any responses are stored.
    responses, messages = [], _build_requests(
        tokens_df, model.levels[-1], _make_backoff_handler(model.levels)
    )
    for order in range(len(model.levels), 0, -1):
        messages = query_shards(
            messages, order, _make_backoff_handler(model.levels[:order])
        )
        responses.append(messages.filter("is_answer"))
        messages = messages.filter("NOT is_answer")
    responses.append(
        query_shards(
            _build_requests(tokens_df, model.levels[0], _score_add_one),
            1,
            _score_add_one,
        )
    )

    schema = "key long, n_known long, base_score double, score double"
    totals_df = deliver(
        reduce(DataFrame.unionByName, responses), None, _aggregate_scores, schema
    )
    base_score = col("base_score") - col("n_tokens") * math.log10(
        model.tokens + model.vocabulary + 1
    )
    scored_df = left_join_results(
        corpus.drop("tokens"), col(row_id_col), totals_df
    ).drop(row_id_col)
    return scored_df.fillna(0, ["n_known", "base_score", "score"]).withColumn(
        "base_score", base_score
    )


def _build_messages(
    rows: np.ndarray, shards: np.ndarray, is_answer: bool
) -> ColumnBatch:
    columns = pack_by_shard(rows, shards)
    return columns | {"is_answer": np.full(len(columns["shard"]), is_answer)}


def _sum_by_document(
    measure: int, requests: np.ndarray, values: np.ndarray
) -> ColumnBatch:
    """Round ``values``, which must be non-negative, and return their per-document sums as responses."""
    run_starts = run_offsets(requests[:, 0])[:-1]
    sums = np.add.reduceat(np.rint(values).astype(np.uint64), run_starts)
    rows = np.column_stack(
        [requests[run_starts, 0], np.full_like(sums, measure), sums]
    )[sums > 0]
    return _build_messages(rows, rows[:, 0] // _DOCS_PER_BLOCK, is_answer=True)


def _aggregate_scores(
    block: int, _: None, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    sums = np.zeros((len(_MEASURES), _DOCS_PER_BLOCK), np.uint64)
    for rows in unpack_batches(batches, 3):
        np.add.at(
            sums.ravel(),
            (rows[:, 1] * _DOCS_PER_BLOCK + rows[:, 0] % _DOCS_PER_BLOCK).view(
                np.int64
            ),
            rows[:, 2],
        )
    yield {
        "key": block * _DOCS_PER_BLOCK + np.arange(_DOCS_PER_BLOCK),
        "n_known": sums[_KNOWN].view(np.int64),
        "base_score": sums[_LOG_COUNT] / _FIXED_POINT_SCALE,
        "score": (sums[_LOG_GAIN] - sums[_LOG_LOSS]).view(np.int64)
        / _FIXED_POINT_SCALE,
    }


def _score_add_one(
    requests: np.ndarray, counts: np.ndarray, *_
) -> Iterator[ColumnBatch]:
    yield _sum_by_document(_KNOWN, requests, np.minimum(counts, 1))
    yield _sum_by_document(
        _LOG_COUNT, requests, np.log10(counts + 1) * _FIXED_POINT_SCALE
    )


def _make_backoff_handler(levels: list[NgramLevel]) -> RequestHandler:
    """Build a handler that runs one step of the backoff recursion for the highest order in ``levels``."""
    *lower_levels, level = levels

    def handle_requests(
        requests: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        narrow_contexts: NgramLookup | None,
    ):
        factors = level.discounted(counts) / np.maximum(totals, 1)
        if len(unseen := requests[counts == 0]):
            context_totals, backoffs = narrow_contexts.get(
                unseen[:, 1:-1]
            ) + level.wide.get(unseen[:, 1:-1])
            factors[counts == 0] = np.where(context_totals > 0, backoffs, 1)
            if lower_levels:
                yield from _dispatch(
                    np.delete(unseen, 1, axis=1),
                    lower_levels[-1],
                    _make_backoff_handler(lower_levels),
                )
        log_factors = np.log10(factors) * _FIXED_POINT_SCALE
        yield _sum_by_document(
            _LOG_GAIN, requests[log_factors > 0], log_factors[log_factors > 0]
        )
        yield _sum_by_document(_LOG_LOSS, requests, np.maximum(-log_factors, 0))

    return handle_requests


def _dispatch(
    requests: np.ndarray, level: NgramLevel, handler: RequestHandler
) -> Iterator[ColumnBatch]:
    """Resolve frequent n-grams locally and route the remaining requests to their shards."""
    counts, totals = level.frequent.get(requests[:, 1:])
    local_indices = np.flatnonzero(counts)
    remote_requests = requests.take(np.flatnonzero(counts == 0), axis=0)
    yield from handler(
        requests.take(local_indices, axis=0),
        counts[local_indices],
        totals[local_indices],
        None,
    )
    yield _build_messages(
        remote_requests, level.home(remote_requests[:, 1:]), is_answer=False
    )


def _build_requests(
    tokens_df: DataFrame, level: NgramLevel, handler: RequestHandler
) -> DataFrame:
    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in rebatch_by_bytes(batches, "tokens"):
            text_indices, grams = ngrams(batch["tokens"], level.order)
            row_ids = batch["number"].to_numpy().view(np.uint64)[text_indices]
            yield from _dispatch(np.column_stack([row_ids, grams]), level, handler)

    return map_columns(tokens_df, emit_requests, _MESSAGE_SCHEMA)


def _make_shard_handler(level: NgramLevel, handler: RequestHandler) -> Callable:
    """Build the ``deliver`` callback that handles one shard's requests.

    Locally resolved responses are shuffled with the requests and passed through, avoiding a second pass over the texts.
    """

    def process_shard(
        _: int, shard_row: pa.RecordBatch | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[ColumnBatch]:
        ngram_lookup, narrow_contexts = level.load(shard_row)
        for batch in rebatch_by_bytes(batches, "parcel"):
            responses = batch.select(["shard", "parcel", "is_answer"]).filter(
                batch["is_answer"]
            )
            yield dict(zip(responses.column_names, responses.columns))
            if len(responses) < len(batch):
                requests = unpack(
                    batch["parcel"].filter(pc.invert(batch["is_answer"])),
                    level.order + 1,
                )
                yield from handler(
                    requests, *ngram_lookup.get(requests[:, 1:]), narrow_contexts
                )

    return process_shard
