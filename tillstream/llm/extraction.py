"""Extract the main text of web pages, using a conditional random field to label blocks as article or boilerplate.

Extraction is a single pass over the pages with no shuffle. The model has a few hundred weights.
"""

from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, arrow_udf

from tillstream.llm import crf
from tillstream.llm.arrays import slice_by_bytes, rebatch_by_bytes
from tillstream.llm.blocks import block_features, parse_text_blocks
from tillstream.llm.frames import hash_sample

_HTML_BATCH_BYTES = 1 << 19


def train(
    labelled_pages: DataFrame,
    max_pages: int = 2000,
    steps: int = 120,
    ridge: float = 0.3,
) -> crf.ChainModel:
    """Fit a model to a hash sample of at most ``max_pages`` pages.

    In the ``html`` column, ``data-content="main"`` marks article content and ``data-content="other"`` marks
    boilerplate. Null pages are ignored, and a model trained on no pages extracts nothing.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "html", _HTML_BATCH_BYTES):
            pages = [parse_text_blocks(html) for html in _decode_html(batch["html"])]
            features = pa.array(
                map(block_features, pages), pa.list_(pa.list_(pa.string()))
            )
            labels = pa.array(
                ([block.element.is_main for block in page] for page in pages),
                pa.list_(pa.bool_()),
            )
            yield pa.record_batch({"features": features, "labels": labels})

    sample = hash_sample(labelled_pages.select("html").dropna(), max_pages, "html")
    examples = sample.mapInArrow(
        featurize, "features array<array<string>>, labels array<boolean>"
    ).toArrow()
    return crf.fit(
        examples["features"].to_pylist(), examples["labels"].to_pylist(), steps, ridge
    )


def extract(pages: DataFrame, model: crf.ChainModel) -> DataFrame:
    """Add ``blocks`` (the article's text blocks in page order) and ``text`` (those blocks joined with spaces).

    Null, empty or malformed ``html`` does not raise an error. Pages with no detected article get an empty ``text``.
    Results are deterministic for the same HTML.
    """

    @arrow_udf("array<string>")
    def extract_blocks_udf(html: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _extract_article_blocks(html[batch_slice], model)
                for batch_slice in slice_by_bytes(html, _HTML_BATCH_BYTES)
            ]
        )

    return pages.withColumn("blocks", extract_blocks_udf("html")).withColumn(
        "text", array_join("blocks", " ")
    )


def _decode_html(html: pa.Array) -> list[str]:
    return [
        (page or b"").decode(errors="replace")
        for page in html.cast(pa.large_binary()).to_pylist()
    ]


def _extract_article_blocks(html: pa.Array, model: crf.ChainModel) -> pa.Array:
    pages = [parse_text_blocks(page) for page in _decode_html(html)]
    labels = crf.viterbi(model, [block_features(page) for page in pages])
    texts = (
        [block.text for block in compress(page, is_main)]
        for page, is_main in zip(pages, labels)
    )
    return pa.array(texts, pa.list_(pa.string()))
