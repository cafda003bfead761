"""Evaluate keywords against human labels and suggest new keywords."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbell.functions.keywords import contains_any, normalize_keywords
from fleetbell.functions.text import ascii_lower
from fleetbell.operators.joins import lookup_join, bloom_prefilter
from fleetbell.operators.messages import filter_inbound, deduplicate_messages
from fleetbell.sources.schemas import MESSAGE_KEY
from fleetbell.storage import materialize

# A suggested keyword must have at least four letters and meet the minimum message count and outage precision.
_WORD_PATTERN = "[a-z]{4,}"
_MIN_MESSAGES = 3
_MIN_OUTAGE_PERCENT = 90
_SUGGESTION_SCHEMA = pa.schema(
    {
        "round_no": "int32",
        "word": "string",
        "newly_covered": "int64",
        "still_uncovered": "int64",
    }
)


def join_labels(messages: DataFrame, labels: DataFrame) -> DataFrame:
    """Join deduplicated inbound messages to their labels, keeping those where ``is_outage`` is 0 or 1."""
    valid_labels = labels.filter("is_outage IN (0, 1)")
    return deduplicate_messages(
        bloom_prefilter(filter_inbound(messages), valid_labels, MESSAGE_KEY)
    ).join(valid_labels, MESSAGE_KEY)


def score_flags(
    labeled_messages: DataFrame, flags: Mapping[str, Column], name_col: str
) -> DataFrame:
    """Compute true positives, false positives, false negatives, precision and recall per flag in one pass."""
    is_outage = F.col("is_outage") == 1
    with_flags = labeled_messages.withColumn(
        "flags", F.array(*(F.coalesce(flag, F.lit(False)) for flag in flags.values()))
    )

    def build_confusion_counts(index: int, name: str) -> Column:
        flag = F.get("flags", index)
        return F.struct(
            F.lit(name).alias(name_col),
            F.count_if(flag & is_outage).alias("true_hits"),
            F.count_if(flag & ~is_outage).alias("false_hits"),
            F.count_if(~flag & is_outage).alias("misses"),
        )

    totals = with_flags.agg(
        F.array(
            *(build_confusion_counts(index, name) for index, name in enumerate(flags))
        ).alias("ways")
    )
    return totals.select(F.inline("ways")).withColumns(
        {
            "hit_precision": F.expr("try_divide(true_hits, true_hits + false_hits)"),
            "hit_recall": F.expr("try_divide(true_hits, true_hits + misses)"),
        }
    )


def score_keywords(labeled_messages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Apply :func:`score_flags` to each keyword individually and to the combined set ('any')."""
    flags = {
        keyword: contains_any("text", [keyword])
        for keyword in normalize_keywords(keywords)
    }
    return score_flags(
        labeled_messages, {**flags, "any": contains_any("text", keywords)}, "keyword"
    )


def suggest_keywords(
    labeled_messages: DataFrame, keywords: Sequence[str], max_words: int
) -> DataFrame:
    """Suggest keywords by greedy set cover: repeatedly pick the high-precision word in the most uncovered outages.

    False negatives are first reduced to their sets of candidate words, and identical sets are merged into one
    weighted row. Each iteration runs one aggregation over that table and collects only the best word.
    """
    words = F.array_distinct(
        F.regexp_extract_all(ascii_lower("text"), F.lit(_WORD_PATTERN), 0)
    )
    is_false_negative = (F.col("is_outage") == 1) & ~contains_any("text", keywords)
    with_text = labeled_messages.filter("text IS NOT NULL")
    tokenized = materialize(
        with_text.select(
            *MESSAGE_KEY,
            "is_outage",
            is_false_negative.alias("missed"),
            words.alias("words"),
        )
    )
    occurrences = tokenized.withColumn("word", F.explode("words"))
    candidate_words = (
        occurrences.groupBy("word")
        .agg(F.count("*").alias("messages"), F.sum("is_outage").alias("outages"))
        .filter(
            f"messages >= {_MIN_MESSAGES} AND outages * 100 >= messages * {_MIN_OUTAGE_PERCENT}"
        )
    )
    candidate_occurrences = lookup_join(
        occurrences.filter("missed"), candidate_words, ["word"], "left_semi"
    )
    word_sets = candidate_occurrences.groupBy(*MESSAGE_KEY).agg(
        F.sort_array(F.collect_list("word")).alias("words")
    )
    uncovered = materialize(word_sets.groupBy("words").count())

    uncovered_count = tokenized.filter("missed").count()
    suggestions = []
    while len(suggestions) < max_words:
        gains = (
            uncovered.withColumn("word", F.explode("words"))
            .groupBy("word")
            .agg(F.sum("count").alias("gain"))
        )
        best = gains.orderBy(F.desc("gain"), "word").first()
        if best is None:
            break
        uncovered_count -= best.gain
        suggestions.append(
            dict(
                zip(
                    _SUGGESTION_SCHEMA.names,
                    (len(suggestions) + 1, best.word, best.gain, uncovered_count),
                )
            )
        )
        uncovered = uncovered.filter(~F.array_contains("words", best.word))
    return labeled_messages.sparkSession.createDataFrame(
        pa.Table.from_pylist(suggestions, _SUGGESTION_SCHEMA)
    )
