"""Classify URLs before fetching, using explicit rules first and then gradient-boosted trees on lexical features.

Features are column expressions and the trees compile to a single SQL expression, so inference needs no Python UDFs.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    expr,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    transform,
    when,
)

from tillstream.llm import trees
from tillstream.llm.frames import ascii_lower, hash_sample
from tillstream.operators.joins import broadcast_if_small

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Suffix types to compute statistics for, each mapped to a URL part and the regex that extracts the suffix from it.
_SUFFIX_PATTERNS = {
    "domain": ("host", r"\.([^.:]*)(?::\d*)?\z"),
    "extension": ("path", r"\.([^./]*)\z"),
}
# Pseudo-count that smooths each suffix's block rate towards the overall rate.
_PRIOR_URLS = 20
_BINS, _LEARNING_RATE, _MIN_GAIN = 64, 0.3, 2.0


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """``log_odds`` is an SQL expression over the features. ``suffixes`` maps each suffix type to its statistics."""

    log_odds: str
    block_rate: float
    suffixes: dict[str, DataFrame]


def train(
    labelled_df: DataFrame,
    max_examples: int = 50_000,
    n_trees: int = 30,
    depth: int = 3,
) -> UrlModel:
    """Train a model on ``url`` and ``blocked``. Unlabelled rows are ignored; with no labels, the model blocks nothing.

    Suffix statistics use all rows. The trees are fitted on a hash sample of at most ``max_examples`` rows.
    """
    train_df = labelled_df.select("url", col("blocked").cast("double")).dropna(
        subset="blocked"
    )
    block_rate = train_df.agg(avg("blocked")).first()[0] or 0.0
    smoothed_rate = (F.sum("blocked") + _PRIOR_URLS * block_rate) / (
        count("*") + _PRIOR_URLS
    )
    suffix_stats = {
        kind: broadcast_if_small(
            _with_url_parts(train_df)
            .groupBy(kind)
            .agg(smoothed_rate.alias(f"{kind}_rate"), count("*").alias(f"{kind}_urls"))
        )
        for kind in _SUFFIX_PATTERNS
    }
    model = UrlModel("", block_rate, suffix_stats)
    feature_names = list(_feature_columns(model))
    sample = (
        _with_features(hash_sample(train_df, max_examples, "url"), model)
        .select("blocked", *feature_names)
        .toArrow()
    )
    labels, *features = (column.to_numpy() for column in sample.columns)

    edges = trees.bin_edges(np.array(features), _BINS)
    bins = trees.assign_bins(np.array(features), edges)
    prior = trees.prior_log_odds(labels)
    log_odds = np.full(len(labels), prior)
    terms = [f"{prior!r}D"]
    for _ in range(n_trees):
        tree = trees.grow_tree(
            bins, *trees.residuals(labels, log_odds), depth, _MIN_GAIN
        )
        log_odds += _LEARNING_RATE * trees.predict(tree, bins)
        terms.append(_tree_to_sql(tree, feature_names, edges))
    return model._replace(log_odds=" + ".join(terms))


def classify(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, the model's ``block_score``, and ``verdict`` (``allow`` or ``block``).

    The host follows the first ``://`` and is ASCII-lowercased. A null ``url``, or one without ``://``, has an empty
    host and path and is classified by the model. The longest matching rule takes precedence, with ties going to the
    first listed. If no rule matches, ``rule`` is null and the verdict comes from the model.
    """
    matched_rule = lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(reversed(rules), key=lambda rule: len(rule.host + rule.path)):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        rule_struct = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = when(is_match, rule_struct).otherwise(matched_rule)

    features_df = _with_features(pages.select("url", struct("*").alias("page")), model)
    scored_df = features_df.withColumns(
        {"rule": matched_rule, "block_score": 1 / (1 + exp(-expr(model.log_odds)))}
    )
    model_verdict = when(col("block_score") > block_threshold, "block").otherwise(
        "allow"
    )
    page = col("page")
    for name in ("host", "path", "block_score"):
        page = page.withField(name, col(name))
    page = page.withField("rule", col("rule.name")).withField(
        "verdict", coalesce("rule.verdict", model_verdict)
    )
    return scored_df.select(page.alias("page")).select("page.*")


def _with_url_parts(df: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    parsed_df = df.withColumns(
        {"url": url, "host": ascii_lower(host), "path": path, "query": query}
    )
    return parsed_df.withColumns(
        {
            kind: regexp_extract(part, pattern, 1)
            for kind, (part, pattern) in _SUFFIX_PATTERNS.items()
        }
    )


def _with_features(df: DataFrame, model: UrlModel) -> DataFrame:
    enriched_df = _with_url_parts(df)
    for kind, stats_df in model.suffixes.items():
        enriched_df = enriched_df.join(stats_df, kind, "left")
    return enriched_df.withColumns(
        {name: value.cast("double") for name, value in _feature_columns(model).items()}
    )


def _feature_columns(model: UrlModel) -> dict[str, Column]:
    def match_count(part: str, pattern: str) -> Column:
        return regexp_count(part, lit(pattern))

    def match_ratio(part: str, pattern: str) -> Column:
        return match_count(part, pattern) / greatest(length(part), lit(1))

    return {
        **{f"{part}_length": length(part) for part in ("url", "host", "path", "query")},
        "host_depth": match_count("host", r"[^.]+"),
        "path_depth": match_count("path", r"[^/]+"),
        "host_hyphens": match_count("host", "-"),
        "url_digit_ratio": match_ratio("url", "[0-9]"),
        "host_digit_ratio": match_ratio("host", "[0-9]"),
        "url_entropy": _entropy(col("url")),
        "host_entropy": _entropy(col("host")),
        "parameters": match_count("query", "[^&]+"),
        "escapes": match_count("url", "%"),
        **{
            f"{kind}_rate": coalesce(f"{kind}_rate", lit(model.block_rate))
            for kind in _SUFFIX_PATTERNS
        },
        **{
            f"{kind}_urls": coalesce(f"{kind}_urls", lit(0))
            for kind in _SUFFIX_PATTERNS
        },
    }


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of ``text`` in bits per character."""

    def add_entropy_term(acc: Column, p: Column) -> Column:
        return acc - p * log2(p)

    distinct_chars = array_remove(array_distinct(split(text, "")), "")
    probabilities = transform(
        distinct_chars, lambda char: 1 - length(replace(text, char)) / length(text)
    )
    return aggregate(probabilities, lit(0.0), add_entropy_term)


def _tree_to_sql(
    tree: trees.Split | float, feature_names: list[str], edges: list[np.ndarray]
) -> str:
    if not isinstance(tree, trees.Split):
        return f"{_LEARNING_RATE * tree!r}D"
    left, right = (
        _tree_to_sql(branch, feature_names, edges) for branch in (tree.left, tree.right)
    )
    return f"IF({feature_names[tree.feature]} <= {float(edges[tree.feature][tree.last_left])!r}D, {left}, {right})"
