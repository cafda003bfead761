"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document. Each row is a segment, which holds the terms and posting lists of a few
megabytes of text. Building and searching therefore need no shuffle, and even the most frequent term's posting
list is bounded by the segment's word count. Positions are word offsets from the start of the segment.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

import string
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbell.llm import blocks
from fleetbell.llm.corpus import (
    ColumnBatch,
    checkpoint,
    map_batches,
    row_key,
    text_or_empty,
)
from fleetbell.storage import new_scratch_path

SEGMENT_BYTES = 2 << 20
QUERY_BLOCK_BYTES = 4 << 20

_WORD_BYTES = blocks.build_byte_mask(
    [*(string.ascii_lowercase + string.digits).encode(), *range(0x80, 0x100)]
)
_CANDIDATE_BATCH_SIZE = 1 << 19
_SEGMENT_SCHEMA = (
    "doc_ids array<bigint>, row_keys array<string>, n_words array<bigint>, "
    "terms binary, list_sizes binary, postings binary"
)
# Parquet's defaults would buffer a hundred segments before checking their size.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": "false",
}


class PhraseIndex:
    """An index persisted at ``path``. It can be searched repeatedly without reading the source texts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._segments = spark.read.schema(
            f"{_SEGMENT_SCHEMA}, segment bigint"
        ).parquet(path)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PhraseIndex":
        """Index every word of ``docs`` into the new directory ``path``, which defaults to shared scratch storage."""
        path = path or new_scratch_path(docs.sparkSession)
        texts = docs.select("doc_id", row_key().alias("row_key"), "text")
        segments = map_batches(
            texts,
            lambda batches: map(
                _build_index_segment, blocks.iter_text_blocks(batches, segment_bytes)
            ),
            _SEGMENT_SCHEMA,
        )
        segments.withColumn("segment", F.monotonically_increasing_id()).write.options(
            **_LARGE_ROW_PARQUET_OPTIONS
        ).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``(segment, slot, doc_id, row_key, n_words)`` per indexed row, keyed by ``(segment, slot)``."""
        doc_entries = F.posexplode(
            F.arrays_zip("doc_ids", "row_keys", "n_words")
        ).alias("slot", "row")
        indexed_docs = self._segments.select("segment", doc_entries).select(
            "segment", "slot", "row.*"
        )
        return indexed_docs.withColumnsRenamed(
            {"doc_ids": "doc_id", "row_keys": "row_key"}
        )

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return ``(segment, slot, doc_id, item_id, start, end)`` for the word spans that match an item's phrases.

        An item's phrases are its n-grams of ``window`` words; a shorter item is one phrase, and one without words
        has none. A phrase matches where its words appear in order, with at most ``slop`` other words among them.
        Overlapping or adjacent matches of an item are merged into one span, whose ``end`` is exclusive. Items are
        broadcast in blocks, each verified to hold at most ``block_bytes`` of text or a single item.
        """
        spark_context = items.sparkSession.sparkContext
        schema = "segment bigint, slot int, doc_id bigint, item_id string, start bigint, end bigint"
        segments = self._segments.drop("row_keys")
        distinct_items = items.select(
            F.col("item_id").cast("string"), text_or_empty().alias("text")
        ).distinct()
        match_dfs = []
        for block in _iter_item_blocks(distinct_items, block_bytes):
            broadcast_phrases = spark_context.broadcast(
                tuple(_extract_phrases(block.toArrow(), window))
            )
            match_dfs.append(
                checkpoint(
                    map_batches(
                        segments,
                        partial(_search_segments, shared=broadcast_phrases, slop=slop),
                        schema,
                    )
                )
            )
            broadcast_phrases.destroy()
        return reduce(DataFrame.union, match_dfs)


class _Phrases(NamedTuple):
    """Query phrases in columnar form.

    Phrase ``p`` is ``vocabulary[words[starts[p]:starts[p] + sizes[p]]]`` and belongs to item ``item_ids[items[p]]``.
    """

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


class _Postings:
    """One segment's posting lists for the given vocabulary. Terms missing from the segment have empty lists."""

    def __init__(self, segment: pa.StructScalar, vocabulary: pa.Array) -> None:
        segment_terms = pc.split_pattern(pa.array([segment["terms"]]), b" ").flatten()
        list_sizes = np.append(
            np.frombuffer(segment["list_sizes"].as_buffer(), "<i4"), 0
        )
        term_idx = (
            pc.index_in(vocabulary, segment_terms.cast(vocabulary.type))
            .fill_null(-1)
            .to_numpy()
        )
        self.sizes = list_sizes[term_idx]
        self._bounds = blocks.sizes_to_bounds(self.sizes)
        postings = np.frombuffer(segment["postings"].as_buffer(), "<i4")
        self._positions = postings[
            blocks.spread(blocks.sizes_to_bounds(list_sizes)[term_idx], self.sizes)
        ].astype(np.int64)
        self._keys = np.append(
            blocks.bounds_to_group_ids(self._bounds) << 32 | self._positions, 1 << 62
        )

    def of(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of ``term_ids``."""
        return self._positions[
            blocks.spread(self._bounds[term_ids], self.sizes[term_ids])
        ]

    def next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a sentinel past the end of any segment."""
        next_positions = self._keys[
            np.searchsorted(self._keys, (term_ids << 32) + positions)
        ] - (term_ids << 32)
        return np.minimum(next_positions, 1 << 31)


def _tokenize(texts: pa.Array) -> blocks.TokenizedTexts:
    return blocks.split_words(pc.ascii_lower(texts), _WORD_BYTES)


def _build_index_segment(block: pa.RecordBatch) -> ColumnBatch:
    words = _tokenize(block["text"])
    sorted_postings = np.sort(words.ids << 32 | np.arange(len(words.ids)))
    return {
        "doc_ids": blocks.to_list_array(block["doc_id"], [0, len(block)]),
        "row_keys": blocks.to_list_array(block["row_key"], [0, len(block)]),
        "n_words": [np.diff(words.bounds)],
        "terms": [b" ".join(words.vocabulary.to_numpy(zero_copy_only=False))],
        "list_sizes": [np.bincount(words.ids).astype("<i4").tobytes()],
        "postings": [sorted_postings.astype("<i4").tobytes()],
    }


def _iter_item_blocks(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    n_items, total_bytes = items.agg(
        F.count("*"), F.sum(F.octet_length("text") + 1)
    ).first()
    if n_items <= 1 or total_bytes <= max_bytes:
        yield items
        return
    n_buckets = min(total_bytes // max_bytes + 1, n_items)
    checkpointed_items = checkpoint(items)
    for bucket in range(n_buckets):
        in_bucket = (
            F.pmod(F.xxhash64("item_id", "text", F.lit(depth)), F.lit(n_buckets))
            == bucket
        )
        yield from _iter_item_blocks(
            checkpointed_items.filter(in_bucket), max_bytes, depth + 1
        )


def _extract_phrases(items: pa.Table, window: int) -> _Phrases:
    words = _tokenize(items["text"].combine_chunks())
    word_counts = np.diff(words.bounds)
    phrase_counts = np.maximum(word_counts - window + 1, word_counts > 0)
    item_idx = blocks.bounds_to_group_ids(blocks.sizes_to_bounds(phrase_counts))
    starts = blocks.spread(words.bounds[:-1], phrase_counts)
    sizes = np.minimum(word_counts, window)[item_idx]
    return _Phrases(
        words.vocabulary,
        words.ids,
        starts,
        sizes,
        item_idx,
        items["item_id"].combine_chunks(),
    )


def _search_segments(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, slop: int
) -> Iterator[ColumnBatch]:
    phrases = _Phrases(*shared.value)
    for segment in (
        segment for batch in batches for segment in batch.to_struct_array()
    ):
        doc_bounds = blocks.sizes_to_bounds(segment["n_words"].values.to_numpy())
        spans = np.zeros((4, 0), np.int64)
        for phrase_idx, start, end in _find_occurrences(
            _Postings(segment, phrases.vocabulary), phrases, slop
        ):
            slot = np.searchsorted(doc_bounds, start, "right") - 1
            matches = np.stack([phrases.items[phrase_idx], slot, start, end])[
                :, end <= doc_bounds[slot + 1]
            ]
            spans = _merge_spans(np.hstack([spans, matches]))
        item_idx, slot, start, end = spans
        yield {
            "segment": np.full(len(slot), segment["segment"].as_py()),
            "slot": slot,
            "doc_id": segment["doc_ids"].values.take(slot),
            "item_id": phrases.item_ids.take(item_idx),
            "start": start - doc_bounds[slot],
            "end": end - doc_bounds[slot],
        }


def _find_occurrences(
    postings: _Postings, phrases: _Phrases, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of ``(phrase_idx, start, end)`` matches.

    Candidate starts come from the rarest term's postings and are filtered by the remaining terms, rarest first.
    """
    cumulative_missing = blocks.sizes_to_bounds(postings.sizes[phrases.words] == 0)
    candidates = np.flatnonzero(
        cumulative_missing[phrases.starts + phrases.sizes]
        == cumulative_missing[phrases.starts]
    )
    for size in np.unique(phrases.sizes[candidates]):
        phrase_idx = candidates[phrases.sizes[candidates] == size]
        term_ids = phrases.words[phrases.starts[phrase_idx, None] + np.arange(size)]
        offsets = np.argsort(postings.sizes[term_ids], axis=1)
        rarest_terms = term_ids[np.arange(len(phrase_idx)), offsets[:, 0]]
        for batch_slice in blocks.runs(
            postings.sizes[rarest_terms] * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            row = np.repeat(
                np.arange(batch_slice.start, batch_slice.stop),
                postings.sizes[rarest_terms[batch_slice]],
            )
            max_start = postings.of(rarest_terms[batch_slice]) - offsets[row, 0]
            row, start = (
                np.repeat(row, slop + 1),
                (max_start[:, None] - np.arange(slop + 1)).ravel(),
            )
            row, start = row[start >= 0], start[start >= 0]
            for rank in range(1, size):
                offset = offsets[row, rank]
                within_slop = (
                    postings.next(term_ids[row, offset], start + offset)
                    <= start + offset + slop
                )
                row, start = row[within_slop], start[within_slop]
            end = start + size
            if slop:
                end = reduce(
                    lambda position, offset: postings.next(
                        term_ids[row, offset], position
                    )
                    + 1,
                    range(size),
                    start,
                )
                in_order = (end <= start + size + slop) & (
                    postings.next(term_ids[row, 0], start) == start
                )
                row, start, end = row[in_order], start[in_order], end[in_order]
            yield phrase_idx[row], start, end


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans per item and document. The array rows are item, slot, start and end."""
    item_idx, slot, start, end = spans[:, np.lexsort(spans[::-1])]
    # Adding the slot prevents spans from merging across document boundaries.
    group_offset = (item_idx << 33) + slot
    running_max_end = np.maximum.accumulate(group_offset + end)
    first_idx = np.flatnonzero(
        group_offset + start > np.append(-1, running_max_end)[:-1]
    )
    return np.stack(
        [
            item_idx[first_idx],
            slot[first_idx],
            start[first_idx],
            np.maximum.reduceat(end, first_idx),
        ]
    )
