import functools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_columns_unchanged,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tillstream.llm import katz, parcels, scoring

END_TOKEN = None
TRAINING_TEXTS = (
    [generate_text(n, n % 120, 3000) for n in range(400)]
    + ["always the same"] * 40
    + EDGE_CASE_TEXTS
)


def reference_tokens(text: str | None) -> list:
    return [*words_of(ascii_lower(text)), END_TOKEN]


def reference_ngrams(text: str | None, order: int) -> list[tuple]:
    padded = [END_TOKEN] * (order - 1) + reference_tokens(text)
    return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]


class ReferenceKatzModel:
    """Pure-Python Katz backoff model, implemented directly from the definition."""

    def __init__(self, texts: list, order: int):
        self.lower = ReferenceKatzModel(texts, order - 1) if order > 1 else None
        counts = Counter(
            ngram for text in texts for ngram in reference_ngrams(text, order)
        )
        self.having = Counter(counts.values())
        self.after = defaultdict(dict)
        for ngram, count in counts.items():
            self.after[ngram[:-1]][ngram[-1]] = count
        self.context = functools.cache(self.context)

    def discount(self, count: int) -> float:
        cutoff_correction = 6 * self.having[6] / self.having[1]
        ratio = (
            (count + 1) * self.having[count + 1] / (count * self.having[count])
            - cutoff_correction
        ) / (1 - cutoff_correction)
        return ratio if count <= 5 and 0 < ratio <= 1 else 1

    def shorter(self, ngram: tuple) -> float:
        return (
            self.lower.probability(ngram[1:])
            if self.lower
            else float(ngram[-1] not in self.after[()])
        )

    def context(self, history: tuple) -> tuple[dict, float]:
        next_word_counts = self.after[history]
        total = sum(next_word_counts.values()) + all(
            self.discount(count) == 1 for count in next_word_counts.values()
        )
        discounted_probs = {
            word: self.discount(count) * count / total
            for word, count in next_word_counts.items()
        }
        return discounted_probs, (1 - sum(discounted_probs.values())) / (
            1 - sum(self.shorter((*history, word)) for word in next_word_counts)
        )

    def probability(self, ngram: tuple) -> float:
        discounted_probs, backoff = self.context(ngram[:-1])
        return discounted_probs.get(ngram[-1]) or backoff * self.shorter(ngram)


@pytest.fixture(scope="module")
def trained(spark):
    return functools.cache(
        lambda order: katz.train(
            create_documents_df(spark, enumerate(TRAINING_TEXTS)), order
        )
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, trained, order):
    texts = [
        *TRAINING_TEXTS[::9],
        *(generate_text(n, 50, 9000).upper() for n in range(1000, 1040)),
        generate_text(5, 40_000),
        *EDGE_CASE_TEXTS,
    ]
    texts += ["always different", "always the other"]
    model = trained(order)
    reference_model = ReferenceKatzModel(TRAINING_TEXTS, order)
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokens(text)
    )
    assert (model.tokens, model.vocabulary) == (counts.total(), len(counts))
    assert model.levels[-1].discounts.min() < 1
    for row in scoring.score(
        create_documents_df(spark, enumerate(texts)), model
    ).collect():
        tokens = reference_tokens(texts[row.doc_id])
        base_score = sum(
            math.log10((counts[token] + 1) / (model.tokens + len(counts) + 1))
            for token in tokens
        )
        score = sum(
            math.log10(reference_model.probability(ngram))
            for ngram in reference_ngrams(texts[row.doc_id], order)
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-9
        )


def test_probabilities_sum_to_one_for_each_stored_context(trained):
    model, probabilities = trained(3), {(): 0.0}
    for level, table in zip(model.levels, model.tables):
        batch = table.toArrow().combine_chunks().to_batches()[0]
        shards = [level.load(batch[i : i + 1]) for i in range(len(batch))]
        observed_mass, lower_order_mass = Counter(), Counter()
        for ngrams, _ in shards:
            counts, totals = ngrams.get(ngrams.rows)
            for ngram, probability in zip(
                map(tuple, ngrams.rows.tolist()), level.discounted(counts) / totals
            ):
                probabilities[ngram] = probability
                observed_mass[ngram[:-1]] += probability
                lower_order_mass[ngram[:-1]] += probabilities[ngram[1:]]
        lookups = [level.wide, *(shard_contexts for _, shard_contexts in shards)]
        backoff = {
            tuple(c): w
            for lookup in lookups
            for c, w in zip(lookup.rows.tolist(), lookup.get(lookup.rows)[1])
        }
        assert (
            max(
                abs(
                    observed_mass[context]
                    + backoff[context] * (1 - lower_order_mass[context])
                    - 1
                )
                for context in observed_mass
            )
            < 1e-12
        )


def test_high_fanout_context_does_not_skew_shards(spark):
    model = katz.train(
        create_documents_df(
            spark,
            [(n, " ".join(f"the w{n}x{k}" for k in range(100))) for n in range(100)],
        )
    )
    shard_sizes = [len(row.grams) for row in model.tables[1].collect()]
    assert len(shard_sizes) > 3 and max(shard_sizes) < 1.5 * sum(shard_sizes) / len(
        shard_sizes
    )


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark, trained):
    df = with_conflicting_columns(
        create_documents_df(spark, [(1, "w1 w2"), (1, "w1 w2"), (None, "W1\tw2")]),
        "number",
        "key",
        "score",
    )
    result = scoring.score(df, trained(2))
    assert result.count() == 3 and result.select("score").distinct().count() == 1
    assert_columns_unchanged(result, "number", "key")


def test_handles_empty_input(spark, trained):
    assert scoring.score(create_documents_df(spark, []), trained(2)).count() == 0
    row = scoring.score(
        create_documents_df(spark, [(1, "a b")]),
        katz.train(create_documents_df(spark, [])),
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)


@pytest.mark.parametrize("texts", [TRAINING_TEXTS, []], ids=["trained", "empty"])
def test_saved_model_scores_identically_in_new_session(spark, tmp_path, texts):
    path = str(tmp_path / "model")
    eval_rows = list(
        enumerate(
            [*TRAINING_TEXTS[::40], generate_text(1000, 200, 9000), *EDGE_CASE_TEXTS]
        )
    )
    model = katz.train(create_documents_df(spark, enumerate(texts)), path=path)
    new_session = spark.newSession()
    expected = scoring.score(create_documents_df(spark, eval_rows), model).collect()
    assert sorted(
        scoring.score(
            create_documents_df(new_session, eval_rows), katz.load(new_session, path)
        ).collect()
    ) == sorted(expected)


def test_load_raises_without_complete_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        katz.load(spark, str(tmp_path))


def test_pack_and_unpack_round_trip_uint64_values():
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 1 << 64, (3000, 3), np.uint64) >> rng.integers(
        0, 64, (3000, 3), np.uint64
    )
    shards = rng.integers(0, 700, 3000, np.uint64)
    packed = parcels.pack_by_shard(rows, shards)
    assert np.array_equal(
        parcels.unpack(packed["parcel"], 3), rows[np.argsort(shards, kind="stable")]
    )
    assert np.array_equal(
        parcels.unpack(packed["parcel"][5:6], 3), rows[shards == packed["shard"][5]]
    )
