"""Tokenize batches of text into words on ASCII whitespace. Null texts produce no words."""

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillstream.llm.arrays import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Use the same seed as Spark's xxhash64 so that both produce the same hash for a string.
HASH_SEED = 42


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(HASH_SEED)), np.uint64, len(values)
    )


class Words(NamedTuple):
    """A flattened array of the words in a batch, with the word count of each text."""

    values: pa.Array
    counts: np.ndarray

    def numbers(self) -> np.ndarray:
        """Return a dictionary-encoded ID for each word. IDs are only comparable within this batch."""
        return self.values.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a hash for each word that is stable across batches."""
        encoded = self.values.dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the space-joined words and their byte offsets.

        Words ``i`` to ``j - 1`` are ``text[offsets[i] : offsets[j] - 1]``.
        """
        word_list = pa.LargeListArray.from_arrays(
            [0, len(self.values)], self.values.cast(pa.large_binary())
        )
        text = pc.binary_join(word_list, pa.scalar(b" ", pa.large_binary()))[0].as_py()
        return text, lengths_to_offsets(pc.binary_length(self.values).to_numpy() + 1)


def split_words(texts: pa.Array) -> Words:
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return Words(
        tokens.values.filter(is_word),
        np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]),
    )
