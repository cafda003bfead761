"""Tests for toxicity scoring. The insults and their deliberately obfuscated spellings are synthetic."""

import random
from collections import Counter

import pytest

from fleetbell.llm import queries
from fleetbell.llm.corpus import read_corpus_table
from fleetbell.llm.lexicon import TermMatcher
from fleetbell.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.llm.support import (
    to_multiset,
    make_edge_case_documents,
    generate_random_text,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You SLOB!! slob$$$", ["slob", "slob"]),
        ("5l0b, $1ob and s|ob", ["slob"] * 3),
        ("ѕlоb ｓｌｏｂ slöb sl\u200bob 𝐬𝐥𝐨𝐛", ["slob"] * 5),
        ("slobber, aslob, slob2", []),
        ("a mud \n Toad", ["Mud toad", "toad"]),
        ("toad in the hole for a toad", ["toad"]),
        ("507 is a number, 50t is not", ["sot"]),
        ("", []),
    ],
)
def test_matches_obfuscated_terms_respecting_word_boundaries_and_exceptions(
    text, terms
):
    matcher = TermMatcher(
        {"slob": 2, "toad": 1, "Mud toad": 3, "sot": 1}, ["toad in the hole"]
    )
    assert [term for _, _, term, _ in matcher.hits(matcher.fold(text))] == terms


def test_score_sums_weights_and_normalises_by_length(spark):
    docs = table(
        spark, enumerate(["slob toad a b", "slob toad" + " a" * 14, "kind words"])
    )
    scored_df = score_toxicity(
        docs, Lexicon({"slob": 3.0, "toad": 1.0}, length_exponent=0.5, threshold=1.0)
    )
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(
        [2 / 3, 1 / 2, 0]
    )


def test_learns_terms_and_exceptions_but_ignores_neutral_words_in_duplicates(spark):
    rng = random.Random(0)

    def make_text(phrase):
        return f"{generate_random_text(rng.random(), 30)} {phrase} {generate_random_text(rng.random(), 30)}"

    toxic_texts = [
        make_text(word) for word in ("slobbo", "t0adling") for _ in range(40)
    ] + [make_text("slobbo")] * 40
    clean_texts = [make_text("") for _ in range(200)] + [
        make_text("toadling pond") for _ in range(10)
    ]
    docs = with_conflicting_columns(table(spark, enumerate(toxic_texts + clean_texts)))
    lexicon = learn_lexicon(
        docs,
        table(
            spark, [(n, int(n < len(toxic_texts))) for n in range(330)], LABEL_SCHEMA
        ),
    )
    assert lexicon.weights.keys() == {"slobbo", "toadling"} and lexicon.exceptions == [
        "toadling pond"
    ]
    assert [
        row.score >= 0.5 for row in sorted(score_toxicity(docs, lexicon).collect())
    ] == [True] * 120 + [False] * 210


def test_learns_rare_terms_from_otherwise_unmatched_toxic_texts(spark):
    clean_texts = [generate_random_text(n, 12) for n in range(200)]
    toxic_texts = [
        f"{clean_texts[n]} slobbo {generate_random_text(500 + n, 3)}" for n in range(30)
    ]
    toxic_texts += [
        f"{text} {word}"
        for text, word in zip(clean_texts[30:], ["grubwit", "grubwit", "dungfob"])
    ]
    labels = table(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))],
        LABEL_SCHEMA,
    )
    lexicon = learn_lexicon(table(spark, enumerate(toxic_texts + clean_texts)), labels)
    assert lexicon.weights.keys() == {"slobbo", "grubwit", "dungfob"}
    held_out_df = table(
        spark,
        enumerate(
            f"{word} {generate_random_text(999, 12)}"
            for word in ("grubwit", "dungfob", "friend")
        ),
    )
    assert [
        row.score >= 0.5
        for row in sorted(score_toxicity(held_out_df, lexicon).collect())
    ] == [True, True, False]


def test_predicts_held_out_labels(spark, data_root):
    """Use the largest sample, the only one with enough held-out toxic documents to measure recall."""
    sample_dir = str(data_root / "sf0.1")
    report = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    confusion_matrix = to_multiset(
        report.join(read_corpus_table(spark, sample_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert (
        confusion_matrix[1, 1] > 8 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 30 * confusion_matrix[0, 1]
    )


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = table(
        spark,
        [(None, 1), (1, 1), (2, None), (5, 0), (5, 0), (6, 0), (6, 1), (99, 1)],
        LABEL_SCHEMA,
    )
    assert learn_lexicon(odd_docs, labels).weights == {}
    trailing_phrase = " ".join(generate_random_text(8, 220_000).split()[-3:])
    scored_df = score_toxicity(odd_docs, Lexicon({trailing_phrase: 1.0})).selectExpr(
        "doc_id", "score > 0 AS hit"
    )
    assert to_multiset(scored_df) == Counter(
        (doc_id, doc_id == 6) for doc_id, _ in make_edge_case_documents()
    )


def test_handles_empty_tables(spark, no_docs):
    lexicon = learn_lexicon(no_docs, table(spark, [], LABEL_SCHEMA))
    assert score_toxicity(no_docs, lexicon).collect() == []
    assert score_toxicity(table(spark, [(1, "slob")]), lexicon).first().score == 0
