"""Substring deduplication: remove passages found in an earlier document, using fixed-block anchors.

Every document is split into blocks of half the minimum match length, so each duplicate passage
contains a whole block of the document it duplicates.

1. The blocks are indexed, and every sliding window of the same size probes the index.
2. Each hit is extended in both directions to the minimum-length windows that contain it.
3. Identical windows are grouped in a shuffle, and all but those of the earliest document are marked
   as duplicates. No document pairs are generated, however many documents share a passage.
4. Overlapping duplicate windows are merged into maximal spans and removed.

The texts are shuffled once, into chunks of a few megabytes, and all steps reuse that shuffle.
Each chunk is deduplicated locally first, so it emits the digest of a common passage only once.
"""

import math
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    length,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from kerbline.llm.words import coverage_mask, hash_ngrams, hash_words
from kerbline.operators.joins import get_shuffle_partitions

# An anchor's fingerprint is its index bucket id plus this many bits. Those bits and a flag are
# shuffled as four bytes. A false positive only costs an extension that matches nothing.
_ANCHOR_BITS = 31
_ROW_BYTES = 32
_MAX_INT64 = np.iinfo(np.int64).max
_PACKET_SCHEMA = "chunk long, bucket long, anchors binary"
# This column order keeps the bytes that vary between rows adjacent, so the rest compresses well.
_EXTENSION_SCHEMA = "low long, high long, place long, doc_id long"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, spans array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 13, chunk_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every passage of at least `min_words` that also occurs in a document with a lower id.

    Returns, for each row, `doc_id`, the remaining `text`, the original `n_words`, and the removed
    `spans` as word positions [`start`, `end`). Words are compared without normalization, ignoring
    the whitespace between them, using 96-bit digests of their bytes. Passages are matched against
    the original input, and repetition within a document never causes a removal by itself.

    A null text stays null and has no words. Rows that share an id are not deduplicated against each
    other, and null ids sort last. Other columns are ignored, and empty input returns no rows. A task
    holds about `chunk_bytes` of text at a time, or one longer document.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    total_bytes = (
        texts.agg(F.sum(coalesce(length("text"), lit(0)) + _ROW_BYTES)).first()[0] or 0
    )
    num_chunks = max(get_shuffle_partitions(docs), math.ceil(total_bytes / chunk_bytes))
    search = _SubstringSearch(min_words, buckets=num_chunks)
    chunks = texts.withColumn(
        "chunk", pmod(xxhash64("doc_id", "text"), lit(num_chunks))
    )
    chunks = chunks.groupBy("chunk")

    probes = chunks.applyInArrow(lambda rows: search.probes(rows), _PACKET_SCHEMA)
    hits = probes.groupBy("bucket").applyInArrow(_probe_index, _PACKET_SCHEMA)
    extensions = chunks.cogroup(hits.groupBy("chunk")).applyInArrow(
        lambda rows, chunk_hits: search.extend(rows, chunk_hits), _EXTENSION_SCHEMA
    )
    duplicates = (
        extensions.withColumn(
            "earliest", F.min("doc_id").over(Window.partitionBy("high", "low"))
        )
        .filter(col("doc_id").isNull() | (col("doc_id") > col("earliest")))
        .groupBy(shiftright("place", 32).alias("chunk"))
        .agg(
            collect_list(col("place").bitwiseAND(0xFFFFFFFF).cast("int")).alias(
                "starts"
            )
        )
    )
    return chunks.cogroup(duplicates.groupBy("chunk")).applyInArrow(
        lambda rows, chunk_duplicates: search.cut(rows, chunk_duplicates),
        _RESULT_SCHEMA,
    )


class _TokenizedChunk:
    """The words of a chunk's documents, concatenated in a deterministic order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["chunk"][0].as_py()
        self.ids = rows["doc_id"]
        self.texts = rows["text"].to_pylist()
        words_per_doc = [(text or b"").split() for text in self.texts]
        self.words = list(chain.from_iterable(words_per_doc))
        self.lengths = np.array([len(words) for words in words_per_doc])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.row_of_word = np.repeat(np.arange(len(words_per_doc)), self.lengths)

    def starts(self, width: int) -> np.ndarray:
        """Return the start positions of all `width`-word windows that lie within one document."""
        end_rows = self.row_of_word[width - 1 :]
        return np.flatnonzero(self.row_of_word[: len(end_rows)] == end_rows)

    def digests(self, starts: np.ndarray, width: int) -> np.ndarray:
        windows = (
            b" ".join(self.words[start : start + width]) for start in starts.tolist()
        )
        return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, windows)), "S16")


@dataclass(frozen=True)
class _SubstringSearch:
    """The deduplication steps that run on each chunk of documents."""

    min_words: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.min_words + 1) // 2

    def anchors(self, chunk: _TokenizedChunk) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and fingerprints of all block-sized sliding windows."""
        starts = chunk.starts(self.block)
        hashes = hash_ngrams(hash_words(chunk.words), self.block)[starts]
        return starts, (hashes % (self.buckets << _ANCHOR_BITS)).astype(np.int64)

    def probes(self, rows: pa.Table) -> pa.Table:
        """Return the chunk's fingerprints, packed into one packet per bucket.

        A fingerprint is flagged if it belongs to a block, and emitted twice if it occurs in multiple
        documents.
        """
        chunk = _TokenizedChunk(rows)
        starts, anchors = self.anchors(chunk)
        row_idx = chunk.row_of_word[starts]
        unique_anchors, first_idx, inverse = np.unique(
            anchors, return_index=True, return_inverse=True
        )
        is_block, is_shared = np.zeros((2, len(unique_anchors)), np.int64)
        is_block[inverse[(starts - chunk.offsets[row_idx]) % self.block == 0]] = 1
        is_shared[inverse[row_idx != row_idx[first_idx][inverse]]] = 1
        entries = np.repeat(unique_anchors << 1 | is_block, 1 + is_shared)
        buckets, packet_starts = np.unique(entries >> 32, return_index=True)
        chunk_ids = np.full(len(buckets), chunk.number)
        return pa.table(
            {
                "chunk": chunk_ids,
                "bucket": buckets,
                "anchors": _pack_entries(entries, packet_starts),
            }
        )

    def extend(self, rows: pa.Table, hits: pa.Table) -> pa.Table:
        """Return the digest, document id and position of each `min_words` window containing a hit.

        A window that also occurs in an earlier document of this chunk is a known duplicate. It gets
        a null `doc_id` and a per-document key instead of the digest.
        """
        chunk = _TokenizedChunk(rows)
        entries, packet_idx = _unpack_entries(hits["anchors"])
        starts, anchors = self.anchors(chunk)
        hit_starts = starts[
            np.isin(
                anchors, hits["bucket"].to_numpy()[packet_idx] << _ANCHOR_BITS | entries
            )
        ]
        max_offset = self.min_words - self.block
        starts = chunk.starts(self.min_words)
        starts = starts[
            coverage_mask(hit_starts, max_offset + 1, len(chunk.words))[
                starts + max_offset
            ]
        ]

        digests = chunk.digests(starts, self.min_words)
        row_idx = chunk.row_of_word[starts]
        ids = chunk.ids.fill_null(_MAX_INT64).to_numpy()[row_idx]
        _, first_idx, inverse = np.unique(
            digests, return_index=True, return_inverse=True
        )
        is_local_duplicate = ids > ids[first_idx][inverse]
        return pa.table(
            {
                "low": pa.array(
                    digests.view(np.int64)[1::2] << 32, mask=is_local_duplicate
                ),
                "high": np.where(
                    is_local_duplicate,
                    chunk.number << 32 | row_idx,
                    digests.view(np.int64)[::2],
                ),
                "place": chunk.number << 32 | starts,
                "doc_id": pa.array(ids, mask=is_local_duplicate),
            }
        )

    def cut(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        chunk = _TokenizedChunk(rows)
        starts = duplicates["starts"].combine_chunks().flatten().to_numpy()
        removal_mask = coverage_mask(starts, self.min_words, len(chunk.words))
        texts, spans = [], []
        for text, doc_mask in zip(
            chunk.texts, np.split(removal_mask, chunk.offsets[1:])
        ):
            span_bounds = np.flatnonzero(
                np.diff(doc_mask, prepend=False, append=False)
            ).tolist()
            remaining_text = _remove_spans(text, span_bounds) if span_bounds else text
            texts.append(
                None if text is None else remaining_text.decode(errors="replace")
            )
            spans.append(list(zip(span_bounds[::2], span_bounds[1::2])))
        span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.table(
            {
                "doc_id": chunk.ids,
                "text": pa.array(texts, pa.string()),
                "n_words": chunk.lengths,
                "spans": pa.array(spans, pa.list_(span_type)),
            }
        )


def _probe_index(packets: pa.Table) -> pa.Table:
    """Return each chunk's fingerprints that match a block and occur in multiple documents."""
    entries, packet_idx = _unpack_entries(packets["anchors"])
    sorted_entries = np.sort(entries)
    # Among equal fingerprints, the flagged ones sort last.
    is_hit = (sorted_entries[1:] >> 1 == sorted_entries[:-1] >> 1) & (
        sorted_entries[1:] & 1 == 1
    )
    hits = np.append(sorted_entries[1:][is_hit] >> 1, np.uint32(1 << _ANCHOR_BITS))
    is_matched = hits[np.searchsorted(hits, entries >> 1)] == entries >> 1
    matched_packet_idx, packet_starts = np.unique(
        packet_idx[is_matched], return_index=True
    )
    matched_packets = packets.select(["chunk", "bucket"]).take(matched_packet_idx)
    return matched_packets.append_column(
        "anchors", _pack_entries(entries[is_matched] >> 1, packet_starts)
    )


def _pack_entries(entries: np.ndarray, packet_starts: np.ndarray) -> pa.Array:
    """Pack the low four bytes of each entry into binary packets, split at `packet_starts`."""
    offsets = 4 * np.append(packet_starts, len(entries)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.astype(np.uint32))]
    return pa.Array.from_buffers(pa.binary(), len(packet_starts), buffers)


def _unpack_entries(packets: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return all entries and the packet index of each."""
    entries = np.frombuffer(b"".join(packets.to_numpy()), np.uint32)
    return entries, np.repeat(
        np.arange(len(packets)), pc.binary_length(packets).to_numpy() // 4
    )


def _remove_spans(text: bytes, span_bounds: list[int]) -> bytes:
    """Remove the words in each (start, end) pair of `span_bounds`, with their trailing whitespace."""
    byte_values = np.frombuffer(text, np.uint8)
    in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    word_starts = np.append(
        np.flatnonzero(np.diff(in_word, prepend=False))[::2], len(text)
    )
    byte_bounds = [0, *word_starts[span_bounds].tolist(), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
    )
