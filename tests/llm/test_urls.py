import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    assert_columns_unchanged,
    create_documents_df,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import to_row_multiset
from tillstream.llm import urls
from tillstream.llm.queries import URL_RULES

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def made_up_url(seed: int) -> tuple[str, bool]:
    """Generate a synthetic ``(url, blocked)`` pair. Each kind of blocked URL differs from allowed ones in one way."""
    rng = random.Random(seed)
    host = rng.choice(["news", "library", "cookingclub", "mapsandmore"])
    suffix = rng.choice(["com", "org"])
    path = f"/en/{rng.choice(['about', 'story', 'archive'])}.html"
    kind = rng.randrange(10)
    host = "".join(rng.choices("0123456789xq", k=9)) if kind == 0 else host
    suffix = "zzz" if kind == 1 else suffix
    path = {2: "/a/b/c/d/e.html", 3: "/a.html?a&b&c&d", 4: "/en/about.exec"}.get(
        kind, path
    )
    return f"https://{host}.example.{suffix}{path}", kind < 5


@pytest.fixture(scope="module")
def untrained(spark):
    return urls.train(create_documents_df(spark, [], LABELLED_URLS_SCHEMA))


def test_held_out_accuracy(spark):
    model = urls.train(
        create_documents_df(
            spark,
            [*map(made_up_url, range(1500)), (None, True), ("x", None)],
            LABELLED_URLS_SCHEMA,
        ),
        1000,
    )
    classified_df = urls.classify(
        create_documents_df(
            spark, map(made_up_url, range(2000, 3000)), LABELLED_URLS_SCHEMA
        ),
        model,
    )
    confusion_matrix = to_row_multiset(classified_df, "blocked", "verdict")
    assert confusion_matrix[True, "block"] + confusion_matrix[False, "allow"] >= 990
    assert not uses_python_udf(classified_df)


def test_parses_url_and_applies_longest_matching_rule(spark, untrained):
    cases = [
        (
            "http://A.Example.NET/en/X?q=/de/#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("ftp://net/", "net", "/", "net/", "block"),
        ("http://a.net?x=/", "a.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        (
            "x://example.com/de/\né://b.org/fr/",
            "example.com",
            "/de/\né://b.org/fr/",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        (
            "://É.org/fr/" + "x" * 200_000,
            "É.org",
            "/fr/" + "x" * 200_000,
            "org/fr/",
            "allow",
        ),
        *(
            (url, "", "", None, "allow")
            for url in (None, None, "", "a.net/x", "http://")
        ),
    ]
    urls_df = with_conflicting_columns(
        create_documents_df(spark, [case[:1] for case in cases], "url string"),
        "host",
        "rule",
        "page",
        "query",
    )
    classified_df = urls.classify(urls_df, untrained, URL_RULES)
    assert to_row_multiset(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(cases)
    assert_columns_unchanged(classified_df, "page", "query")


def test_entropy(spark):
    texts = create_documents_df(spark, [("",), ("aaaa",), ("ab😀😀",)], "text string")
    assert dict(texts.select("text", urls._entropy(col("text"))).collect()) == {
        "": 0,
        "aaaa": 0,
        "ab😀😀": 1.5,
    }


def test_empty_input(spark, untrained):
    assert (
        urls.classify(
            create_documents_df(spark, [], LABELLED_URLS_SCHEMA), untrained, URL_RULES
        ).count()
        == 0
    )
