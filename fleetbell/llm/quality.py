"""Document quality filtering with two fixed rules and a decision list learned from labelled documents."""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbell.llm import blocks
from fleetbell.llm.corpus import (
    ColumnBatch,
    sample_labelled_documents,
    with_text_metrics,
)
from fleetbell.llm.decision_list import Conjunction, first_matching_rule, learn_rules

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_TRAINING_ROWS = 20_000

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_marks",
)

_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in STATISTICS)
_NON_NEWLINE = ~blocks.build_byte_mask(b"\n")
_BYTE_MASKS_BY_STATISTIC = {
    # Exclude UTF-8 continuation bytes so that each character of a word is counted once.
    "word_chars": blocks.NON_WHITESPACE & ~blocks.build_byte_mask(range(0x80, 0xC0)),
    "n_symbols": blocks.build_byte_mask(b"#*$%&|<>"),
    "n_capitals": blocks.build_byte_mask(string.ascii_uppercase.encode()),
    "n_digits": blocks.build_byte_mask(string.digits.encode()),
    "n_marks": blocks.build_byte_mask(string.punctuation.encode()),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> list[Conjunction]:
    """Learn rules that reject documents labelled ``quality`` 0, from at most ``max_rows`` labelled documents.

    Documents that already fail the fixed rules are excluded. Null and tied labels are ignored, and no rules are
    returned if there are no usable labels.
    """
    sample = sample_labelled_documents(
        docs, labels.select("doc_id", (1 - F.col("quality")).alias("label")), max_rows
    )

    def build_examples(df: DataFrame, statistics: Column) -> DataFrame:
        features = (
            feature.alias(name) for name, feature in _build_features(statistics).items()
        )
        return df.where(~_fails_fixed_rules(statistics)).select(
            "doc_id", "label", *features
        )

    examples = with_text_metrics(
        sample, _compute_statistics, _STATISTICS_SCHEMA, build_examples
    )
    # An id can have several texts, so deduplicate by doc_id to keep the sample within max_rows.
    deduplicated_examples = examples.groupBy("doc_id").agg(
        F.min(F.struct("*")).alias("example")
    )
    training_data = (
        deduplicated_examples.select(F.xxhash64("doc_id").alias("order"), "example.*")
        .toArrow()
        .sort_by("order")
        .to_pandas()
    )
    return learn_rules(
        training_data.drop(columns=["order", "doc_id", "label"]), training_data["label"]
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Conjunction]) -> DataFrame:
    """Add the ``STATISTICS``, ``base_failed``, the description of the first matching learned ``rule``, and ``kept``.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words inside any repeated trigram. ``base_failed`` means fewer than ``MIN_WORDS``
    words, or more than ``MAX_REPEATED_PERCENT`` of them repeated, so a null or empty text fails.
    Texts are measured without truncation, and duplicate rows get the same result. Other columns may be null and
    are preserved unless an added column has the same name. Empty input returns no rows.
    """

    def add_quality_columns(df: DataFrame, statistics: Column) -> DataFrame:
        return df.withColumns(
            {name: statistics[name] for name in STATISTICS}
            | _build_verdict_columns(statistics, rules)
        )

    return with_text_metrics(
        docs, _compute_statistics, _STATISTICS_SCHEMA, add_quality_columns
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Conjunction]) -> DataFrame:
    """Return the rows of ``docs`` that :func:`evaluate_quality` marks as ``kept``, unchanged."""
    return with_text_metrics(
        docs,
        _compute_statistics,
        _STATISTICS_SCHEMA,
        lambda df, statistics: df.where(
            _build_verdict_columns(statistics, rules)["kept"]
        ),
    )


def _build_verdict_columns(
    statistics: Column, rules: Sequence[Conjunction]
) -> dict[str, Column]:
    base_failed = _fails_fixed_rules(statistics)
    matched_rule = first_matching_rule(rules, _build_features(statistics))
    return {
        "base_failed": base_failed,
        "rule": matched_rule,
        "kept": ~base_failed & F.isnull(matched_rule),
    }


def _fails_fixed_rules(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _build_features(statistics: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))

    return {
        "words": statistics["n_words"].cast("double"),
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_marks", "word_chars"),
    }


def _compute_statistics(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
    for block in blocks.iter_text_blocks([batch]):
        data, bounds = blocks.flatten_bytes(block["text"])
        counts = {
            name: blocks.sum_by_group(blocks.translate_bytes(data, mask), bounds)
            for name, mask in _BYTE_MASKS_BY_STATISTIC.items()
        }
        yield counts | _compute_word_statistics(
            block["text"]
        ) | _compute_line_statistics(block["text"])


def _compute_word_statistics(texts: pa.Array) -> ColumnBatch:
    words = blocks.split_words(texts)
    text_idx = blocks.bounds_to_group_ids(words.bounds)
    vocab_size = max(len(words.vocabulary), 1)
    # Assign per-text unigram, bigram and trigram ids, each derived from the n-gram's prefix and its last word.
    unigram_ids, distinct_keys = blocks.factorize(text_idx * vocab_size + words.ids)
    bigram_ids, _ = blocks.factorize(unigram_ids[:-1] * vocab_size + words.ids[1:])
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    trigram_ids, _ = blocks.factorize(
        bigram_ids[starts] * vocab_size + words.ids[starts + 2]
    )
    is_repeated = np.zeros(len(text_idx), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return {
        "n_words": np.diff(words.bounds),
        "n_distinct_words": np.bincount(
            distinct_keys // vocab_size, minlength=len(texts)
        ),
        "n_repeat_words": blocks.sum_by_group(is_repeated, words.bounds),
    }


def _compute_line_statistics(texts: pa.Array) -> ColumnBatch:
    lines = blocks.split_words(texts, _NON_NEWLINE)
    data, bounds = blocks.flatten_bytes(lines.vocabulary)
    is_non_blank = (
        blocks.sum_by_group(blocks.translate_bytes(data, blocks.NON_WHITESPACE), bounds)
        > 0
    )[lines.ids]
    vocab_size = max(len(lines.vocabulary), 1)
    distinct_keys = np.unique(
        (blocks.bounds_to_group_ids(lines.bounds) * vocab_size + lines.ids)[
            is_non_blank
        ]
    )
    n_lines = blocks.sum_by_group(is_non_blank, lines.bounds)
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct_keys // vocab_size, minlength=len(texts)),
    }
