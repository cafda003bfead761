import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fleetbell.llm import queries
from fleetbell.llm.corpus import in_fold, read_corpus_table
from fleetbell.llm.decision_list import (
    Condition,
    first_matching_rule,
    evaluate_rule,
    learn_rules,
)
from fleetbell.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tests.llm.support import (
    to_multiset,
    make_edge_case_documents,
    generate_random_text,
    table,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = table(
        spark,
        [(None, 0), (5, None), (5, 1), (5, 1), (6, 0), (6, 1), (99, 0)],
        LABEL_SCHEMA,
    )
    assert learn_quality_rules(odd_docs, labels) == []
    expected = [reference_quality_metrics(*doc) for doc in make_edge_case_documents()]
    assert to_multiset(
        evaluate_quality(odd_docs, []), *BASE_COLUMNS, "kept"
    ) == Counter((*row, not row[-1]) for row in expected)
    filtered_df = drop_low_quality(odd_docs, [])
    assert filtered_df.columns == odd_docs.columns
    assert to_multiset(filtered_df, "doc_id", "kept") == Counter(
        (row[0], "extra") for row in expected if not row[-1]
    )


def test_base_rules_at_threshold_boundaries(spark):
    repeated_prefix = f"{generate_random_text(1, 15)} {generate_random_text(1, 15)} "
    docs = list(
        enumerate(
            [
                generate_random_text(0, 49),
                generate_random_text(0, 50),
                repeated_prefix + generate_random_text(2, 30),
                repeated_prefix + generate_random_text(2, 29),
                "a b",
                "c a b c",
            ]
        )
    )
    evaluated_df = evaluate_quality(table(spark, docs).coalesce(1), [])
    assert to_multiset(evaluated_df, *BASE_COLUMNS) == Counter(
        reference_quality_metrics(*doc) for doc in docs
    )
    assert to_multiset(evaluated_df.where("kept"), "doc_id") == Counter([(1,), (2,)])


def test_learns_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (features.a > 0.7) & (features.b <= 0.4) | (features.c > 0.9)
    rules = learn_rules(
        features[:3000], (true_labels ^ (rng.random(6000) < 0.03))[:3000]
    )
    predicted = np.any([evaluate_rule(rule, features[3000:]) for rule in rules], axis=0)
    assert (predicted == true_labels[3000:]).mean() > 0.99
    assert len(rules) <= 4


def test_returns_name_of_first_matching_rule(spark):
    rules = [
        (Condition("x", True, 1.5), Condition("x", False, 2.5)),
        (Condition("x", True, 0.5),),
    ]
    matches = (
        spark.range(4).select(first_matching_rule(rules, {"x": F.col("id")})).collect()
    )
    assert [name for (name,) in matches] == [
        None,
        "x > 0.5",
        "x > 1.5 AND x <= 2.5",
        "x > 0.5",
    ]


def test_learned_rules_generalise_to_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        docs, learn_quality_rules(docs, labels.where(~in_fold(3, 0)))
    )
    confusion_matrix = to_multiset(
        evaluated_df.where("NOT base_failed").join(
            labels.where(in_fold(3, 0)), "doc_id"
        ),
        "quality",
        "kept",
    )
    assert (
        confusion_matrix[0, False] >= 4 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 0
    )
    assert confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]


def test_sample_corpus_metrics_match_reference(spark, sample_dir):
    docs = to_multiset(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert to_multiset(
        queries.quality_verdicts(spark, sample_dir), *BASE_COLUMNS
    ) == Counter(reference_quality_metrics(*d) for d in docs.elements())


def test_handles_empty_tables(spark, no_docs):
    assert (
        evaluate_quality(
            no_docs, learn_quality_rules(no_docs, table(spark, [], LABEL_SCHEMA))
        ).collect()
        == []
    )
