"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only DataFrame functions.

Each window of a benchmark item is a set of shingles with their offsets. A document containing the window must contain
all of them, so with shingles ordered by frequency a prefix of length one suffices, and only the rarest is used as the
join key (Xiao, Wang, Lin and Yu, WWW 2008). Length and position filters check that the window fits around the shingle
in the candidate document. Remaining candidates are verified by comparing their words with the window's.

Shingle frequencies are computed over the whole corpus. The benchmark side is broadcast when its measured size allows,
so only counts and verified matches are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstream.llm.frames import (
    ascii_lower,
    left_join_results,
    document_key,
    unique_column_name,
    checkpoint_to_scratch,
    word_count,
    split_words,
)
from tillstream.operators.joins import broadcast_if_small

# A word is a run of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Flag documents that contain a window of a ``benchmark`` item (``item_id``, ``text``), ignoring ASCII case.

    A window is ``window_words`` consecutive words of an item; a shorter item is a single window. Adds ``n_words``,
    ``hits`` (zero-based ``start`` and exclusive ``end`` word offsets of each match), ``n_hit`` (words covered by any
    match), ``item_ids`` (sorted and distinct) and ``contaminated``. ``shingle_words`` only affects the candidate count.

    Null and empty texts have no words in either input. Duplicate rows get the same result. An item with a null id
    still counts as contamination but is omitted from ``item_ids``.
    """
    matches_by_document = _find_window_matches(
        documents, benchmark, window_words, shingle_words
    ).groupBy("key")
    hits = matches_by_document.agg(
        sort_array(collect_set(struct("start", "end"))).alias("hits"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    hit_positions = flatten(
        transform("hits", lambda hit: sequence(hit["start"], hit["end"] - 1))
    )
    hits = hits.withColumn("n_hit", size(array_distinct(hit_positions)).cast("long"))

    with_word_counts = documents.withColumn(
        "n_words", word_count(col("text"), _SEPARATORS)
    )
    defaults = {"hits": array(), "item_ids": array(), "n_hit": lit(0)}
    with_hits = left_join_results(with_word_counts, document_key(), hits).withColumns(
        {name: coalesce(name, defaults[name]) for name in defaults}
    )
    return with_hits.withColumn("contaminated", col("n_hit") > 0)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the rest unchanged."""
    key_name = unique_column_name(documents, "key")
    matches = _find_window_matches(documents, benchmark, window_words, shingle_words)
    contaminated_keys = broadcast_if_small(
        matches.select(col("key").alias(key_name)).distinct()
    )
    return (
        documents.withColumn(key_name, document_key())
        .join(contaminated_keys, key_name, "left_anti")
        .drop(key_name)
    )


def _normalized_words() -> Column:
    return split_words(ascii_lower(col("text")), _SEPARATORS).alias("words")


def _shingle_hash(position: Column, width: int) -> Column:
    """Hash ``width`` words starting at ``position``, or the remaining words if there are fewer."""
    return xxhash64(*(get("words", position + offset) for offset in range(width)))


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window as ``words``, with the ids of the items that contain it."""
    items = benchmark.select("item_id", _normalized_words()).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = items.withColumn("start", explode(starts)).withColumn(
        "words", F.slice("words", "start", window_words)
    )
    return windows.groupBy("words").agg(collect_set("item_id").alias("item_ids"))


def _corpus_shingles(
    documents: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Return one row per word position and shingle width, with the surrounding words that a window could cover.

    With whole-stage codegen, ``nearby`` is only computed for rows that match in a broadcast join.
    """
    tokenized = documents.select(document_key().alias("key"), _normalized_words())
    exploded = tokenized.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    hashes = [_shingle_hash(col("position"), width) for width in widths]
    context_start = greatest(col("position") - window_words + 1, lit(0))
    return exploded.withColumn(
        "shingle", hashes[0] if len(hashes) == 1 else explode(array(*hashes))
    ).select(
        "key",
        "position",
        "shingle",
        size("words").alias("length"),
        context_start.alias("nearby_start"),
        F.slice("words", context_start + 1, 2 * window_words - 1).alias("nearby"),
    )


def _select_rarest_shingles(
    windows: DataFrame, corpus: DataFrame, shingle_words: int
) -> DataFrame:
    """Add each window's rarest ``shingle`` and its ``offset``, dropping windows whose shingle is not in the corpus."""
    offsets = sequence(lit(0), greatest(size("words") - shingle_words, lit(0)))
    shingles = windows.withColumn("offset", explode(offsets))
    shingles = shingles.select(
        "words", "offset", _shingle_hash(col("offset"), shingle_words).alias("shingle")
    )
    distinct_shingles = broadcast_if_small(shingles.select("shingle").distinct())
    frequencies = (
        corpus.select("shingle")
        .join(distinct_shingles, "shingle")
        .groupBy("shingle")
        .count()
    )
    with_counts = shingles.join(frequencies, "shingle", "left").fillna({"count": 0})
    rarest = with_counts.groupBy("words").agg(
        F.min(struct("count", "shingle", "offset")).alias("rarest")
    )
    return (
        rarest.filter("rarest.count > 0")
        .select("words", "rarest.shingle", "rarest.offset")
        .join(windows, "words")
    )


def _find_window_matches(
    documents: DataFrame, benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return ``key``, ``start``, ``end`` and ``item_ids`` for every occurrence of a benchmark window."""
    windows = checkpoint_to_scratch(_benchmark_windows(benchmark, window_words))
    widths = windows.agg(collect_set(least(size("words"), lit(shingle_words)))).first()[
        0
    ]
    corpus = _corpus_shingles(
        documents, sorted(widths) or [shingle_words], window_words
    )
    candidates = corpus.join(
        broadcast_if_small(_select_rarest_shingles(windows, corpus, shingle_words)),
        "shingle",
    )

    window_size = size("words")
    start = col("position") - col("offset")
    in_bounds = (col("length") >= window_size) & start.between(
        0, col("length") - window_size
    )
    is_match = when(
        in_bounds,
        F.slice("nearby", start - col("nearby_start") + 1, window_size) == col("words"),
    )
    return candidates.filter(is_match).select(
        "key", start.alias("start"), (start + window_size).alias("end"), "item_ids"
    )
