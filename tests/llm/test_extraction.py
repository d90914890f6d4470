import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    assert_columns_unchanged,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_row_multiset
from tillstream.llm import crf, extraction
from tillstream.llm.blocks import block_features, parse_text_blocks

PAGES_SCHEMA = "page_id long, html string"


def generate_page(
    seed: int, num_paragraphs: int, labelled: bool = False
) -> tuple[str, str]:
    """Return a synthetic HTML page and its expected article text."""
    texts = [
        generate_text(seed * 100 + n, random.Random(seed + n).randint(1, 60))
        for n in range(num_paragraphs + 4)
    ]
    main_attr, other_attr = (
        (' data-content="main"', ' data-content="other"') if labelled else ("", "")
    )
    body = "".join(f"<p>{text}" for text in texts[4:])
    html = f"""<title>t</title><nav><a href="/">home</a></nav><article{main_attr}><h1>{texts[3]}</h1>
        <div class="adSlot"{other_attr}>{texts[0]}</div>{body}</article>
        <div id="comments"><p>{texts[1]}</div><footer>{texts[2]}"""
    return html, " ".join(texts[3:])


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        (n, generate_page(n, 1 + n % 6, labelled=True)[0]) for n in range(60)
    ] + [(None, None), (61, "")]
    return extraction.train(create_documents_df(spark, labelled, PAGES_SCHEMA))


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p> a\n\t<b>b</b>c<br>d </p><p></p>e", ["a bc d", "e"]),
        ("<p>&amp;lt; &eacute;&#x1F600;&#65; AT&T 1 < 2", ["&lt; é😀A AT&T 1 < 2"]),
        (
            '<script>var t="</p>x";</script><style>p{}</style><!-- <p>no --><P title="a>b">yes',
            ["yes"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul></div></b>e", ["a", "b", "c", "d", "e"]),
        ("<b><p>a</b> b</p><svg/><![odd]>c<select><option>no</select>", ["a b", "c"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["space", "references", "hidden", "unclosed", "misnested", "deep"],
)
def test_parses_leaf_text_blocks(html, texts):
    assert [block.text for block in parse_text_blocks(html)] == texts


def test_labels_are_parsed_without_leaking_into_features():
    labelled, unlabelled = (
        parse_text_blocks(generate_page(1, 2, labelled)[0])
        for labelled in (True, False)
    )
    assert [block.element.is_main for block in labelled] == [
        False,
        True,
        False,
        True,
        True,
        False,
        False,
    ]
    assert block_features(labelled) == block_features(unlabelled)


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    model = crf.ChainModel(
        {name: i for i, name in enumerate("abcde")},
        rng.normal(size=5),
        rng.normal(size=(2, 2)),
    )
    chains = [
        [list(rng.choice(list("abcde"), 2)) for _ in range(length)]
        for length in [3, 0, 1, 8, 5, 2, 7, 0]
    ]

    def score_sequence(chain: list, labels: tuple) -> float:
        emission_score = sum(
            model.weights[model.numbers[name]]
            for item in itertools.compress(chain, labels)
            for name in item
        )
        return emission_score + sum(
            model.transitions[pair] for pair in itertools.pairwise(labels)
        )

    for chain, labels in zip(chains, crf.viterbi(model, chains), strict=True):
        assert tuple(labels) == max(
            itertools.product((0, 1), repeat=len(chain)),
            key=lambda candidate: score_sequence(chain, candidate),
        )


def test_crf_learns_label_transitions():
    chains = [[[first], ["same"], ["same"]] for first in ("yes", "no")] * 10
    model = crf.fit(chains, [[True] * 3, [False] * 3] * 10, steps=100, ridge=0.1)
    assert [labels.tolist() for labels in crf.viterbi(model, chains[:2])] == [
        [True] * 3,
        [False] * 3,
    ]


def test_extracts_text_from_unseen_edge_case_and_long_pages(spark, model):
    cases = [generate_page(n, 1 + n % 9) for n in range(100, 140)] + [
        generate_page(7, 4000),
        generate_page(100, 2),
        generate_page(100, 2),
    ]
    cases += [(None, ""), ("", ""), ("<html><script>x</script>", "")]
    df = with_conflicting_columns(
        create_documents_df(spark, [(None, html) for html, _ in cases], PAGES_SCHEMA),
        "text",
        "blocks",
        "features",
    )
    result = extraction.extract(df, model)
    assert to_row_multiset(result, "html", "text") == Counter(cases)
    assert_columns_unchanged(result, "features")


def test_handles_empty_input(spark, model):
    assert (
        extraction.extract(create_documents_df(spark, [], PAGES_SCHEMA), model).count()
        == 0
    )
    untrained = extraction.train(create_documents_df(spark, [], PAGES_SCHEMA))
    assert (
        extraction.extract(
            create_documents_df(spark, [(1, "<p>text")], PAGES_SCHEMA), untrained
        )
        .first()
        .text
        == ""
    )
