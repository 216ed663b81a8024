"""Executor-side helpers for hashing words and word n-grams to 64-bit integers.

Texts are processed as UTF-8 bytes. Words are delimited by ASCII whitespace, so `WORD_PATTERN` and
`bytes.split` tokenize identically.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one hash per n-gram of `ngram_size` words, ordered by start position."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        hashes += word_hashes[offset : offset + num_ngrams]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, this is several times faster than `np.unique`."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def coverage_mask(starts: np.ndarray, window_size: int, num_words: int) -> np.ndarray:
    """Return a boolean mask of the words covered by any window that begins at one of `starts`."""
    cumulative_starts = np.cumsum(
        np.bincount(starts + window_size, minlength=num_words + window_size)
    )
    return cumulative_starts[window_size:] > cumulative_starts[:num_words]


def apply_text_udf(func: Callable[[bytes], object], return_type: pa.DataType) -> Column:
    """Apply `func` to each full `text` value with an Arrow UDF, treating nulls as empty text."""

    @arrow_udf(from_arrow_type(return_type))
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py() or b"") for text in texts], return_type)

    return text_udf(col("text").cast("binary"))
