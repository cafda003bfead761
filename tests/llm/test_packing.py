import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetbell.llm import queries
from fleetbell.llm.packing import pack_documents, assign_chunks_to_sequences
from fleetbell.llm.packing_plan import plan_sequences
from fleetbell.llm.tokens import get_default_tokenizer_path
from tests.llm.support import (
    to_multiset,
    make_edge_case_documents,
    generate_random_text,
    table,
)


def expected_pieces(docs, capacity):
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        stops = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, chunk_index, start, np.array(ids[start:stop], "<u4")


def get_validated_sequence_lengths(assignments):
    """Assert that the chunks in each sequence are contiguous and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        to_multiset(assignments, "sequence_id", "offset", "length").elements()
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 4) | st.integers(1, 10**12)))
def test_plan_assigns_each_chunk_once_within_capacity(histogram):
    assigned_counts = Counter()
    for lengths, copies in plan_sequences(histogram, 40):
        assert copies > 0 and 0 < sum(lengths.elements()) <= 40
        assigned_counts.update(
            {length: count * copies for length, count in lengths.items()}
        )
    assert assigned_counts == histogram


def test_exact_fit_matching_outperforms_best_fit_decreasing():
    # Best-fit decreasing would pack 5 and 4 together and need three sequences.
    assert (
        sum(pattern.copies for pattern in plan_sequences({5: 1, 4: 2, 3: 1, 2: 2}, 10))
        == 2
    )


def test_plan_for_large_corpus_is_compact_and_near_optimal():
    rng = random.Random(1)
    lengths = Counter(
        int(rng.lognormvariate(6.3, 1)) % 2048 + 1 for _ in range(100_000)
    )
    histogram = {
        length: count * 10**6 + rng.randrange(10**6)
        for length, count in lengths.items()
    }
    patterns = plan_sequences(histogram, 2048)
    assert len(patterns) < 3 * 2048
    assert (
        sum(p.copies for p in patterns)
        < 1.005 * sum(n * count for n, count in histogram.items()) / 2048
    )


def test_chunks_and_packs_edge_case_rows(odd_docs):
    manifest = queries.build_packing_manifest(odd_docs).toArrow()
    expected = (
        (*chunk_key, len(ids), zlib.crc32(ids))
        for *chunk_key, ids in expected_pieces(make_edge_case_documents(), 2048)
    )
    assert to_multiset(
        manifest, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter(expected)
    assert max(get_validated_sequence_lengths(manifest)) == 2048


def test_packed_sequences_round_trip_all_chunks(spark):
    docs = [(doc_id, generate_random_text(doc_id, doc_id)) for doc_id in range(60)]
    actual = Counter()
    for row in pack_documents(table(spark, docs), capacity=64).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual.update(zip(row.doc_ids, map(bytes, chunks)))
    assert actual == Counter(
        (doc_id, bytes(ids)) for doc_id, _, _, ids in expected_pieces(docs, 64)
    )


def test_equal_length_chunk_assignment_is_independent_of_partitioning(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 7, id % 16 + 1) AS length"
    )
    assignments = assign_chunks_to_sequences(chunks_df, 16).toArrow()
    assert to_multiset(assignments) == to_multiset(
        assign_chunks_to_sequences(chunks_df.repartition(5), 16)
    )
    assert (
        len(assignments) == 3000
        and max(get_validated_sequence_lengths(assignments)) == 16
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="no length between"):
        assign_chunks_to_sequences(
            table(spark, [(1, 0, 17)], "doc_id bigint, piece int, length bigint"), 16
        )


def test_packs_sample_corpus_with_little_unused_capacity(spark, sample_dir):
    sequence_lengths = get_validated_sequence_lengths(
        queries.packed_pieces(spark, sample_dir)
    )
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 2048 + 1
    )


def test_empty_table_returns_no_sequences(no_docs):
    assert pack_documents(no_docs).collect() == []
