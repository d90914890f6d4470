"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    " padded\ttext \n",
    "ÄÖ É\u00a0é\u2003x \x00 😀 Σ",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a heavily skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return create_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns. Each column's value is its name."""
    return df.withColumns({name: lit(name) for name in names})


def assert_columns_unchanged(result: DataFrame, *names: str) -> None:
    assert len(set(result.columns)) == len(result.columns)
    assert [tuple(row) for row in result.select(*names).distinct().collect()] == [names]


def uses_python_udf(result: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow",
            result._jdf.queryExecution().executedPlan().toString(),
        )
    )


def expected_component_ids(
    ids: Sequence[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the smallest non-null id in each row's connected component, given an adjacency matrix."""
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    for _ in range(len(ids).bit_length()):
        reachable = reachable.astype(np.float32) @ reachable > 0
    return [
        min((ids[i] for i in np.flatnonzero(row) if ids[i] is not None), default=None)
        for row in reachable
    ]
