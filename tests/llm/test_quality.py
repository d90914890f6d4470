import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df
from tillstream.llm import additive, quality

LABELS_SCHEMA = "doc_id long, label int"


def generate_repetitive_text(seed: int) -> str:
    return " ".join(word for word in generate_text(seed, 12).split() for _ in range(10))


@pytest.fixture(scope="module")
def model(spark):
    # Synthetic texts, deliberately corrupted to serve as low-quality examples.
    low_quality_texts = [
        (
            generate_text(n, 60).upper().replace(" ", "!! ")
            if n % 2
            else generate_repetitive_text(n)
        )
        for n in range(100)
    ]
    texts = (
        [generate_text(n, 30 + n) for n in range(200)]
        + low_quality_texts
        + EDGE_CASE_TEXTS
    )
    labels = [(n, int(n < 200)) for n in range(300)] + [
        (0, 1),
        (300, None),
        (None, 0),
        (999, 0),
    ]
    return quality.train(
        create_documents_df(spark, enumerate(texts)),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def test_computes_expected_features_for_short_text():
    features = dict(
        zip(
            quality.FEATURES,
            quality.text_features(pa.array(["x", "A a a a a\n#1\n#1", "y"]))[:, 1],
        )
    )
    assert features == pytest.approx(
        features
        | {
            "upper_case_share": 1 / 15,
            "digit_share": 2 / 15,
            "symbol_share": 2 / 15,
            "words": 7,
        }
        | {
            "distinct_word_share": 3 / 7,
            "top_word_share": 4 / 7,
            "stutter_share": 4 / 7,
        }
        | {
            "repeated_trigram_share": 1 / 7,
            "distinct_line_share": 2 / 3,
            "mean_word_bytes": 9 / 7,
        }
    )


def test_learning_xor_requires_interaction_term():
    features = np.random.default_rng(0).random((4, 6000))
    labels = (features[1] > 0.5) != (features[3] > 0.5)

    def held_out_accuracy(model: additive.AdditiveModel) -> float:
        return ((model.log_odds(features[:, 4000:]) > 0) == labels[4000:]).mean()

    main_effects_model, interaction_model = (
        additive.fit(features[:, :4000], labels[:4000].astype(float), 40, num_pairs)
        for num_pairs in (0, 1)
    )
    assert interaction_model.terms[-1].features == (1, 3)
    assert (
        held_out_accuracy(main_effects_model) < 0.6
        and held_out_accuracy(interaction_model) > 0.95
    )


def test_scores_unseen_documents_on_full_text(spark, model):
    clean_text = generate_text(1000, 150)
    rows = [
        (1, clean_text),
        (2, generate_repetitive_text(1001)),
        (3, clean_text + " SHOUT!!" * 400_000),
    ]
    scores = dict(
        quality.score(create_documents_df(spark, rows), model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores[1] > 0.9 and scores[2] < 0.3 and scores[3] < 0.3


def test_handles_edge_case_rows(spark, model):
    df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "score",
        "features",
        "label",
    )
    result = quality.score(df, model)
    scores = result.select("text", "score").collect()
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS) == 2 * len(set(scores))
    assert (
        all(0 < score < 1 for _, score in scores)
        and dict(scores)[None] == dict(scores)[""]
    )
    assert_columns_unchanged(result, "features", "label")


def test_handles_empty_input(spark):
    untrained = quality.train(
        create_documents_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert quality.score(create_documents_df(spark, []), untrained).count() == 0
    assert (
        quality.score(create_documents_df(spark, [(1, "text")]), untrained)
        .first()
        .score
        == 0.5
    )
