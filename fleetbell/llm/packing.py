"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbell.llm import blocks
from fleetbell.llm.corpus import ColumnBatch, checkpoint, map_batches
from fleetbell.llm.packing_plan import PackingPattern, plan_sequences
from fleetbell.llm.tokens import ID_BYTES, WARM_UP_BYTES, TokenLookup, packed_ids
from fleetbell.operators.joins import get_shuffle_partitions

CAPACITY = 2048
EOS_TOKEN_ID = 0

_BUCKETS_PER_PARTITION = 4
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize a corpus and pack it into training sequences; see :func:`assemble_sequences` for the output schema."""
    return assemble_sequences(
        assign_chunks_to_sequences(
            chunk_documents(docs, tokenizer_path, capacity), capacity
        )
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    eos_token_id: int = EOS_TOKEN_ID,
    warm_up_bytes: int = WARM_UP_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split it into ``(doc_id, piece, start, length, ids)`` chunks.

    Only documents longer than ``capacity`` are split, and only the first chunk can be shorter than that. A null or
    empty text yields one chunk holding ``eos_token_id``. ``ids`` are little-endian unsigned 32-bit integers.
    Duplicate rows and rows with a null id get their own chunks, extra columns are ignored, and empty input returns
    no rows. ``warm_up_bytes`` is passed to :class:`TokenLookup` and affects only performance.
    """
    lookup = TokenLookup(
        docs, tokenizer_path, packed_ids, pa.large_binary(), warm_up_bytes=warm_up_bytes
    )

    def tokenize_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for block in blocks.iter_text_blocks(batches):
            ids_by_pre_token, text_bounds = lookup(block["text"])
            data, pre_token_bounds = blocks.flatten_bytes(ids_by_pre_token)
            doc_ends = pre_token_bounds[text_bounds[1:]] // ID_BYTES
            ids = np.insert(data.view("<u4"), doc_ends, eos_token_id)
            doc_lengths = np.diff(doc_ends, prepend=0) + 1
            chunk_counts = -(-doc_lengths // capacity)
            doc_index = blocks.bounds_to_group_ids(blocks.sizes_to_bounds(chunk_counts))
            chunk_index = blocks.spread(0, chunk_counts)
            stop = (
                doc_lengths[doc_index]
                - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
            )
            length = np.minimum(stop, capacity)
            yield {
                "doc_id": block["doc_id"].take(doc_index),
                "piece": chunk_index,
                "start": stop - length,
                "length": length,
                "ids": blocks.split_bytes(
                    ids.view(np.uint8), blocks.sizes_to_bounds(length)[:-1] * ID_BYTES
                ),
            }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(docs.select("doc_id", "text"), tokenize_and_chunk, schema)


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Bin-pack chunks (rows with ``doc_id``, ``piece`` and ``length``), adding ``sequence_id`` and ``offset``.

    A single plan for the whole corpus is built from the length histogram and broadcast. It has a few patterns per
    distinct length, regardless of the number of chunks. The n-th chunk of a given length takes the n-th slot
    of that length. Chunks of equal length are ordered by content, so the assignment is deterministic.
    """
    chunks = checkpoint(chunks.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slots = _build_slots(chunks.sparkSession, plan_sequences(histogram, capacity))

    slot_index = F.col("rank") - F.col("first_rank")
    assigned_chunks = (
        _rank_within_length(chunks)
        .join(F.broadcast(slots), "length")
        .filter(slot_index.between(0, F.col("pieces") - 1))
    )
    return assigned_chunks.select(
        "row.*",
        (
            F.col("first_sequence")
            + F.call_function("div", slot_index, F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("first_offset") + slot_index % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, doc_ids, offsets)``: each sequence's concatenated token ids and document offsets."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Rank the chunks of each length, returning ``(length, rank, row)``.

    Lengths can be heavily skewed, so rows are numbered within hash buckets and offset by cumulative bucket counts.
    """
    bucket = F.pmod(
        F.xxhash64("doc_id", "piece"),
        F.lit(_BUCKETS_PER_PARTITION * get_shuffle_partitions(chunks)),
    )
    bucketed = chunks.select(
        "length", bucket.alias("bucket"), F.struct("*").alias("row")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", preceding_count.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("row")
    )
    numbered = bucketed.withColumn("number", row_number).join(
        bucket_offsets, ["length", "bucket"]
    )
    return numbered.select(
        "length", (F.col("earlier") + F.col("number") - 1).alias("rank"), "row"
    )


def _build_slots(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build one row per pattern and length, mapping a range of chunk ranks to sequences and offsets."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for lengths, copies in patterns:
        offset = 0
        for length, per_sequence in sorted(lengths.items(), reverse=True):
            slots.append(
                (
                    length,
                    next_rank[length],
                    per_sequence * copies,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += per_sequence * copies
            offset += per_sequence * length
        sequence_id += copies
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
