import random
import re
from collections import Counter

import pytest

from fleetbell.llm import queries
from fleetbell.llm.decontamination import drop_contaminated, find_contamination
from fleetbell.llm.phrase_index import PhraseIndex
from fleetbell.llm.sql import get_query_sql
from tests.llm.support import (
    to_multiset,
    lowercase_ascii,
    make_edge_case_documents,
    generate_random_text,
    query_duckdb,
    table,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def find_phrase_matches(words, phrase, slop):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        remaining_words = iter(
            enumerate(words[start : start + len(phrase) + slop], start + 1)
        )
        end_positions = [
            next((end for end, word in remaining_words if word == term), None)
            for term in phrase
        ]
        if None not in end_positions:
            yield range(start, end_positions[-1])


def brute_force_contamination(docs, items, ngram_size, slop=0):
    for doc_id, text in docs:
        words = terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item_terms in (
            (item_id, terms(text)) for item_id, text in items if terms(text)
        ):
            for start in range(max(len(item_terms) - ngram_size + 1, 1)):
                for span in find_phrase_matches(
                    words, item_terms[start : start + ngram_size], slop
                ):
                    matched_positions.update(span)
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(map(str, matched_item_ids - {None}))
        )


def found(index, benchmark_df, *args):
    report = find_contamination(index, benchmark_df, *args).collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in report
    )


@pytest.fixture(scope="module")
def tiny_language(spark):
    """Build documents, benchmark items and an index from a tiny vocabulary, so matches, overlaps and near misses are common."""
    rng = random.Random(3)

    def generate_texts(count, lengths):
        vocabulary = ["a", "B", "b,", "c-d", "é", "É", "7", "e", "f"]
        return [
            (text_id, " ".join(rng.choices(vocabulary, k=rng.choice(lengths))))
            for text_id in range(count)
        ]

    docs = generate_texts(150, range(40))
    return (
        docs,
        generate_texts(25, (0, 3, 4, 5, 9)),
        PhraseIndex.build(table(spark, docs), segment_bytes=500),
    )


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_search_matches_brute_force(spark, tiny_language, slop):
    docs, items, index = tiny_language
    assert found(index, table(spark, items, BENCHMARK_SCHEMA), 5, slop) == Counter(
        brute_force_contamination(docs, items, 5, slop)
    )


def test_benchmark_too_large_to_broadcast_is_searched_in_blocks(spark, tiny_language):
    _, items, index = tiny_language
    benchmark_df = table(spark, items, BENCHMARK_SCHEMA)
    assert to_multiset(index.search(benchmark_df, 5, block_bytes=150)) == to_multiset(
        index.search(benchmark_df, 5)
    )


def test_phrase_matches_do_not_cross_document_boundaries(spark, tmp_path):
    docs_df = table(
        spark,
        [(1, "x one two"), (2, "three x"), (3, "x One, two; THREE one two three x")],
    ).coalesce(1)
    PhraseIndex.build(docs_df, str(tmp_path / "index"))
    matches_df = PhraseIndex(spark, str(tmp_path / "index")).search(
        table(spark, [(9, "one two three")], BENCHMARK_SCHEMA), 10
    )
    assert to_multiset(matches_df, "doc_id", "item_id", "start", "end") == Counter(
        [(3, "9", 1, 7)]
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark, odd_docs):
    long_doc_suffix = " ".join(generate_random_text(8, 220_000).split()[-12:])
    items = [
        (10, long_doc_suffix),
        (9, long_doc_suffix),
        (9, long_doc_suffix),
        (None, generate_random_text(6, 11)),
        (1, None),
        (2, "?!"),
        (3, "WORD"),
    ]
    benchmark_df = with_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA))
    expected = list(brute_force_contamination(make_edge_case_documents(), items, 10))
    assert found(PhraseIndex.build(odd_docs), benchmark_df) == Counter(expected)
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.columns == odd_docs.columns
    assert to_multiset(clean_df, "doc_id", "text") == Counter(
        doc for doc, row in zip(make_edge_case_documents(), expected) if not row[2]
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(sample_dir, get_query_sql("benchmark_overlap"))
    assert to_multiset(queries.benchmark_overlap(spark, sample_dir)) == to_multiset(
        expected
    )
    assert set(expected["contaminated"].to_pylist()) == {False, True}


def test_empty_tables(spark, no_docs):
    assert not found(
        PhraseIndex.build(no_docs), table(spark, [(1, "a b")], BENCHMARK_SCHEMA)
    )
    assert found(
        PhraseIndex.build(table(spark, [(1, "a b")])),
        table(spark, [], BENCHMARK_SCHEMA),
    ) == Counter([(1, 2, 0, ())])
    assert found(
        PhraseIndex.build(table(spark, [(1, "")])),
        table(spark, [(1, "a")], BENCHMARK_SCHEMA),
    ) == {(1, 0, 0, ()): 1}
