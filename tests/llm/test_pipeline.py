import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

SCHEMA = "doc_id long, text string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "key",
    "n_words",
    "removed",
    "component_id",
    "draw",
)

PASSAGE = generate_text(9001, 60)
QUESTION = generate_text(9002, 14)
TEXTS = {n: generate_text(n, 100 + n) for n in range(200)}
# Synthetic texts, deliberately corrupted to serve as low-quality examples.
TEXTS |= {n: generate_text(n, 150).upper().replace(" ", "!! ") for n in range(200, 300)}
TEXTS |= {
    300: TEXTS[0],
    301: TEXTS[1].replace(" ", "\t", 1),
    302: f"{generate_text(302, 80)} {PASSAGE}",
    303: f"{PASSAGE} {generate_text(303, 80)}",
    304: f"{generate_text(304, 150)} {QUESTION}",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": create_documents_df(
            spark,
            [(n, text, f"s{n % 2}", len(text)) for n, text in TEXTS.items()],
            SCHEMA,
        ),
        "labels": create_df(
            spark, [(n, int(n < 200)) for n in range(300)], "doc_id long, quality int"
        ),
        "benchmark": create_df(spark, [(1, QUESTION)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_removes_only_expected_content(spark, corpus_dir, tmp_path):
    mixed_rows = corpus_pipeline.run_pipeline(
        spark, corpus_dir, str(tmp_path)
    ).collect()
    results = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        result.dtypes == create_df(spark, [], SCHEMA).dtypes for result in results
    )
    quality_filtered, near_deduped, substring_deduped, decontaminated = (
        dict(result.select("doc_id", "text").collect()) for result in results
    )
    assert quality_filtered == {
        n: text for n, text in TEXTS.items() if not 200 <= n < 300
    }
    assert near_deduped == {
        n: text for n, text in quality_filtered.items() if n not in (300, 301)
    }
    assert substring_deduped == near_deduped | {
        302: generate_text(302, 80),
        303: generate_text(303, 80),
    }
    assert decontaminated == {
        n: text for n, text in substring_deduped.items() if n != 304
    }
    assert all(
        row.text == decontaminated[row.doc_id] and row.n_chars == len(row.text)
        for row in mixed_rows
    )
    assert sum(row.size for row in mixed_rows) == pytest.approx(
        1.5 * len(" ".join(decontaminated.values()).split()), abs=150
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, stage):
    rows = [
        (None, text, None, None)
        for text in [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    ]
    df = with_conflicting_columns(
        create_documents_df(
            spark, rows + [(5, TEXTS[5], "s", 1), *[(6, TEXTS[6], "s", 1)] * 2], SCHEMA
        ),
        *CONFLICTING_COLUMNS,
    )
    result = stage(spark, df, corpus_dir)
    assert result.columns[: len(df.columns)] == df.columns
    assert_columns_unchanged(result.filter("doc_id = 5"), *CONFLICTING_COLUMNS)
    assert stage(spark, df.limit(0), corpus_dir).count() == 0
