import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetbell.llm import blocks, ppm, queries
from fleetbell.llm.corpus import in_fold, read_corpus_table
from fleetbell.llm.language import identify_languages, train_language_identifier
from tests.llm.support import (
    to_multiset,
    make_edge_case_documents,
    generate_random_text,
    table,
)

LABELLED_DOC_SCHEMA = "doc_id bigint, text string, lang string"


def extract_byte_contexts(text, order):
    padded = b"\xff" * order + text.encode()
    return [
        (padded[pos - order : pos], padded[pos]) for pos in range(order, len(padded))
    ]


def reference_ppm_bits(train_texts, text, order):
    """Compute the PPM code length of the text in bits, byte by byte, using escapes and symbol exclusion."""
    counts, bits = defaultdict(Counter), 0
    for context, byte in (
        pair
        for train_text in train_texts
        for pair in extract_byte_contexts(train_text, order)
    ):
        for backoff in range(order + 1):
            counts[context[backoff:]][byte] += 1
    for context, byte in extract_byte_contexts(text, order):
        excluded = set()
        for byte_counts in filter(
            None, (counts[context[backoff:]] for backoff in range(order + 1))
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / (byte_counts[byte] or len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 4])
def test_ppm_code_lengths_match_reference_and_probabilities_sum_to_one(order):
    train_texts = [generate_random_text(1, 200), "", "a", "abracadabra é"]
    tree = ppm.build_tree(
        *np.unique(
            blocks.encode_byte_ngrams(pa.array(train_texts), order)[0],
            return_counts=True,
        ),
        order,
    )
    for text in [generate_random_text(2, 50), "abracadabra", "z日é a"]:
        ngrams, _ = blocks.encode_byte_ngrams(pa.array([text]), order)
        assert ppm.compute_code_lengths(tree, ngrams).sum() == pytest.approx(
            reference_ppm_bits(train_texts, text, order)
        )
        assert np.exp2(
            -ppm.compute_code_lengths(tree, ngrams[-1] & ~0xFF | np.arange(256))
        ).sum() == pytest.approx(1)


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_corpus_table(spark, sample_dir, "documents")
    mislabelled_df = docs.withColumn(
        "lang", F.when(in_fold(4, 2), "leak").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = (
        queries.predicted_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.97
    assert all(0 < row.score <= 1 for row in predictions)


def test_handles_edge_case_rows_and_tied_languages(spark, odd_docs):
    rows = [
        (1, generate_random_text(1, 99), "b"),
        (None, generate_random_text(1, 99), "a"),
        (2, None, "c"),
        (3, "", "d"),
        (4, "text", None),
    ] * 2
    model = train_language_identifier(table(spark, rows, LABELLED_DOC_SCHEMA))
    expected = (
        ("a", 0.5) if any(map(str.isalpha, text or "")) else ("und", 0)
        for _, text in make_edge_case_documents()
    )
    assert to_multiset(
        identify_languages(odd_docs, model), "lang_pred", "score"
    ) == Counter(expected)
    assert (
        identify_languages(table(spark, [(1, "12 + 😀")]), model).first().lang_pred
        == "und"
    )


def test_max_bytes_limits_model_size(spark):
    docs = table(
        spark,
        [(n, generate_random_text(n, 20), "ab"[n % 2]) for n in range(200)],
        LABELLED_DOC_SCHEMA,
    )
    trees = train_language_identifier(docs, max_bytes=1000).trees
    assert trees.keys() == {"a", "b"} and all(
        len(tree[-1][0]) <= 500 for tree in trees.values()
    )


@pytest.mark.parametrize("words", [80, 3000])
def test_learns_languages_with_only_long_texts_within_max_bytes(spark, words):
    alphabets = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "é日𐌰"]
    rows = [
        (n, generate_random_text(f"{alphabet}{n}", words, alphabet), alphabet)
        for alphabet in alphabets
        for n in range(9)
    ]
    model = train_language_identifier(
        table(spark, rows, LABELLED_DOC_SCHEMA), max_bytes=500 * len(alphabets)
    )
    assert model.trees.keys() == set(alphabets)
    assert all(len(tree[-1][0]) <= 500 for tree in model.trees.values())
    held_out_df = table(
        spark,
        [
            (n, generate_random_text(n, 30, alphabet))
            for n, alphabet in enumerate(alphabets)
        ],
    )
    assert [
        row.lang_pred
        for row in sorted(identify_languages(held_out_df, model).collect())
    ] == alphabets


def test_minimum_byte_budget_covers_all_languages_and_lower_budget_raises(spark):
    docs = table(
        spark,
        [
            (n, generate_random_text(n, 20, f"{chr(0x10400 + n)}aé"), str(n))
            for n in range(40)
        ],
        LABELLED_DOC_SCHEMA,
    )
    trees = train_language_identifier(docs, max_bytes=160).trees
    assert len(trees) == 40 and all(len(tree[-1][0]) <= 4 for tree in trees.values())
    with pytest.raises(ValueError, match="40 languages"):
        train_language_identifier(docs, max_bytes=159)


def test_handles_empty_tables(spark, no_docs):
    model = train_language_identifier(table(spark, [], LABELLED_DOC_SCHEMA))
    assert to_multiset(
        identify_languages(table(spark, [(1, "words")]), model), "lang_pred", "score"
    ) == Counter([("und", 0)])
    assert identify_languages(no_docs, model).collect() == []
