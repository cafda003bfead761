import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetbell.llm import queries
from fleetbell.llm.corpus import read_corpus_table
from fleetbell.llm.language_model import score_documents
from tests.llm.support import (
    lowercase_ascii,
    make_edge_case_documents,
    generate_random_text,
    table,
    split_words,
)


def extract_bit_contexts(text, depth):
    """Yield ``(earlier bits in the byte, preceding bytes, bit)`` for each bit of the text and its end marker."""
    padded = b"\xff" * depth + lowercase_ascii(text).encode() + b"\xff"
    for pos in range(depth, len(padded)):
        bits = f"{padded[pos]:08b}"
        yield from (
            (bits[:bit_index], padded[pos - depth : pos][::-1], bits[bit_index])
            for bit_index in range(8)
        )


def weighted_probability(events):
    """Compute the context tree weighting (CTW) probability recursively, using exact fractions.

    ``events`` holds ``(context, bit)`` pairs, with the most recent byte first in each context.
    """
    kt_estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted_probability, children.values()))) / 2
        if children
        else kt_estimate
    )


def reference_ctw_score(train_texts, text, depth):
    """Compute the log10 probability of the text under a CTW model.

    Each bit's probability is the ratio of its tree's weighted probability with and without that bit appended.
    """
    trees = defaultdict(list)
    for bit_prefix, *event in (
        entry
        for train_text in train_texts
        for entry in extract_bit_contexts(train_text, depth)
    ):
        trees[bit_prefix].append(event)
    return sum(
        math.log10(
            weighted_probability([*trees[bit_prefix], event])
            / weighted_probability(trees[bit_prefix])
        )
        for bit_prefix, *event in extract_bit_contexts(text, depth)
    )


def reference_unigram_rows(docs, is_training):
    tokenized_docs = [[*split_words(lowercase_ascii(text)), None] for _, text in docs]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(docs, tokenized_docs)
        if is_training(doc_id)
        for token in tokens
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    for tokens in tokenized_docs:
        score = math.fsum(
            math.log10((counts[token] + 0.5) / denominator) for token in tokens
        )
        yield len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), score


def assert_unigram_rows(scored_df, expected):
    actual = scored_df.select(
        "n_tokens", "n_known", "train_tokens", "base_score"
    ).collect()
    np.testing.assert_allclose(sorted(actual), sorted(expected), rtol=1e-9)


@pytest.mark.parametrize(("depth", "broadcast_entries"), [(2, 1000), (4, 12)])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, depth, broadcast_entries
):
    texts = [
        "Abab abab abac",
        None,
        generate_random_text(1, 8, "abc"),
        "é a",
        "abab ABAB",
        "",
        "zé\0 cab",
    ]
    scored_df = score_documents(
        table(spark, enumerate(texts)), F.col("doc_id") < 4, depth, broadcast_entries
    )
    expected = [reference_ctw_score(texts[:4], text, depth) for text in texts]
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(expected)
    assert_unigram_rows(
        scored_df,
        reference_unigram_rows(list(enumerate(texts)), lambda doc_id: doc_id < 4),
    )


def test_handles_edge_case_rows(odd_docs):
    scored_df = score_documents(
        odd_docs, F.col("doc_id") >= 5, broadcast_entries=5000
    ).cache()
    assert_unigram_rows(
        scored_df,
        reference_unigram_rows(
            make_edge_case_documents(), lambda doc_id: (doc_id or 0) >= 5
        ),
    )
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())
    scored_df.unpersist()


def test_scores_sample_corpus(spark, sample_dir):
    docs = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report = queries.language_model_scores(spark, sample_dir)
    held_out = {
        row.doc_id: row.bits_per_byte for row in report.filter("held_out").collect()
    }
    assert_unigram_rows(
        report, reference_unigram_rows(docs, lambda doc_id: doc_id not in held_out)
    )
    assert (
        0.15 < len(held_out) / len(docs) < 0.25
        and np.median(list(held_out.values())) < 3
    )


def test_untrained_model_scores_eight_bits_per_byte(spark, no_docs):
    (row,) = score_documents(table(spark, [(1, "a b")]), F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert (row.base_score, row.bits_per_byte) == pytest.approx((0, 8))
    assert score_documents(no_docs, F.lit(True)).collect() == []
