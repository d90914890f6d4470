import random
from string import whitespace

from pyspark.sql.functions import col

from tests.llm import support
from tillstream.llm import frames

# Letters that change length or become ASCII when lowercased, non-ASCII whitespace, and 2- to 4-byte UTF-8 characters.
NON_ASCII_CHARS = "\x80\x85\xa0ÄßİΣ\u212a\u2003\u2028\ufffd😀\U00010400"


def test_tokenization_and_lowercasing_match_python_reference(spark):
    rng = random.Random(0)
    characters = [*map(chr, range(128)), *NON_ASCII_CHARS * 3]
    texts = [
        *support.EDGE_CASE_TEXTS,
        *("".join(rng.choices(characters, k=size)) for size in range(200)),
    ]
    texts += ["É" * 200_000 + "A" * 200_000, "Aé " * 100_000]
    text_col = col("text")
    columns = (
        frames.ascii_lower(text_col),
        frames.split_words(text_col, whitespace),
        frames.word_count(text_col, whitespace),
    )
    actual = (
        support.create_documents_df(spark, enumerate(texts))
        .orderBy("doc_id")
        .select(*columns)
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        (
            (None, None, 0)
            if text is None
            else (support.ascii_lower(text), words, len(words))
        )
        for text, words in zip(texts, map(support.words_of, texts))
    ]
