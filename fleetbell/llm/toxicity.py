"""Toxicity scoring with a weighted lexicon, either learned from labelled documents or written by hand."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbell.llm import blocks
from fleetbell.llm.corpus import (
    ColumnBatch,
    checkpoint,
    sample_labelled_documents,
    with_text_metrics,
)
from fleetbell.llm.lexicon import STAND_INS, STOOD_FOR, TextNormalizer, TermMatcher

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 20_000

# Critical value of the likelihood-ratio statistic (G-test) at p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.1
_MIN_WEIGHT = 0.5
_MIN_EXCEPTION_OCCURRENCES = 3
_MAX_EXCEPTION_TOXICITY = 0.1
_LENGTH_EXPONENTS = (0.125, 0.25, 0.5, 1.0)
_MATCHES_SCHEMA = "n_words bigint, hits array<struct<term string, weight double, phrases array<string>>>"


class Lexicon(NamedTuple):
    """Weighted terms. A text's *density* is its hit weight over ``n_words ** length_exponent``; toxic at ``threshold``."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    length_exponent: float = 0.25
    threshold: float = 0.25


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the distinct matched ``toxic_terms`` and a ``score`` that equals 0.5 at the lexicon's threshold.

    The score is ``density / (density + threshold)``. Texts without matches, including null and empty ones, score 0.
    Texts are never truncated, and duplicate rows are all scored. Other columns may be null and are preserved unless
    an output column has the same name. Empty input returns no rows.
    """

    def add_score_columns(df: DataFrame, matches: Column) -> DataFrame:
        density = _sum_hit_weights(matches) / F.pow(
            F.greatest(matches["n_words"], F.lit(1)), lexicon.length_exponent
        )
        terms = F.array_sort(F.array_distinct(matches["hits"]["term"]))
        return df.withColumns(
            {"score": density / (density + lexicon.threshold), "toxic_terms": terms}
        )

    return with_text_metrics(
        docs,
        lambda batch: _match_batch(batch, lexicon),
        _MATCHES_SCHEMA,
        add_score_columns,
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Train a lexicon on at most ``max_rows`` documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Fit an L2-regularized logistic regression on up to ``max_terms`` words that are significantly more frequent in
    toxic documents. Words that only co-occur with a toxic term share a small weight and are dropped.
    Toxic documents with none of the remaining terms are assumed to contain rarer toxic words. Their words that occur
    in no clean document fill the rest of ``max_terms``, and the model is refitted without the minimum weight cutoff.
    Phrases in which a term is almost always benign become exceptions. Finally, the length exponent and threshold
    are tuned to minimize classification errors. Null and tied labels are ignored, and the lexicon is empty unless
    both classes are present.
    """
    sample = sample_labelled_documents(
        docs, labels.select("doc_id", F.col("toxic").alias("label")), max_rows
    )
    deduplicated = sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    sample = checkpoint(
        with_text_metrics(deduplicated, _normalize_batch, "text string")
    )
    words = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+"), 0)
    terms = F.transform(
        F.array_distinct(words), lambda word: F.translate(word, STAND_INS, STOOD_FOR)
    )
    doc_terms = checkpoint(
        sample.select("label", F.array_distinct(terms).alias("terms"))
    )

    initial_weights = _fit_term_weights(
        doc_terms, _select_candidate_terms(doc_terms, max_terms)
    )
    weights = {
        term: weight
        for term, weight in initial_weights.items()
        if weight >= _MIN_WEIGHT
    }
    if rare_terms := _select_rare_candidate_terms(
        doc_terms, list(weights), max_terms - len(weights)
    ):
        weights = _fit_term_weights(doc_terms, [*weights, *rare_terms])
    lexicon = Lexicon(weights)
    if not lexicon.weights:
        return lexicon
    return _calibrate_lexicon(
        lexicon._replace(
            exceptions=_learn_exception_phrases(sample, lexicon, max_terms)
        ),
        sample,
    )


def _normalize_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
    normalizer = TextNormalizer()
    return (
        {"text": list(map(normalizer, block["text"].to_pylist()))}
        for block in blocks.iter_text_blocks([batch])
    )


def _match_batch(batch: pa.RecordBatch, lexicon: Lexicon) -> Iterator[ColumnBatch]:
    matcher = TermMatcher(lexicon.weights, lexicon.exceptions)

    def find_hits(text: str) -> list[dict]:
        return [
            {
                "term": term,
                "weight": weight,
                "phrases": _get_context_phrases(text, start, end),
            }
            for start, end, term, weight in matcher.hits(text)
        ]

    for block in blocks.iter_text_blocks([batch]):
        normalized = list(map(matcher.fold, block["text"].to_pylist()))
        yield {
            "n_words": [text.count(" ") + bool(text) for text in normalized],
            "hits": list(map(find_hits, normalized)),
        }


def _get_context_phrases(text: str, start: int, end: int) -> list[str]:
    """Return up to two phrases: the match with its preceding word, and the match with its following word."""
    phrases = []
    if text[start - 1 : start] == " ":
        phrases.append(text[text.rfind(" ", 0, start - 1) + 1 : end])
    if text[end : end + 1] == " ":
        phrase_end = text.find(" ", end + 1)
        phrases.append(
            text[start : phrase_end if phrase_end > 0 else len(text)].rstrip(".,;:!?")
        )
    return [phrase for phrase in phrases if " " in phrase.strip()]


def _sum_hit_weights(matches: Column) -> Column:
    return F.aggregate(
        matches["hits"]["weight"], F.lit(0.0), lambda total, weight: total + weight
    )


def _count_documents_by_label(df: DataFrame, values: Column) -> DataFrame:
    """Return ``(value, toxic, clean)`` document frequencies. ``values`` must be distinct within each document."""
    grouped = df.select("label", F.explode(values).alias("value")).groupBy("value")
    return grouped.agg(
        F.count_if("label").alias("toxic"), F.count_if(~F.col("label")).alias("clean")
    )


def _select_candidate_terms(doc_terms: DataFrame, max_terms: int) -> list[str]:
    n_toxic_docs, n_docs = doc_terms.agg(F.count_if("label"), F.count("*")).first()
    if not 0 < n_toxic_docs < n_docs:
        return []
    base_rate = n_toxic_docs / n_docs
    toxic = F.col("toxic")
    clean = F.col("clean")

    def g_statistic(n_toxic: Column, n_clean: Column) -> Column:
        cells = ((n_toxic, base_rate), (n_clean, 1 - base_rate))
        return sum(
            F.when(n > 0, 2 * n * F.log(n / ((n_toxic + n_clean) * prior))).otherwise(0)
            for n, prior in cells
        )

    statistic = g_statistic(toxic, clean) + g_statistic(
        n_toxic_docs - toxic, n_docs - n_toxic_docs - clean
    )
    significant_terms = _count_documents_by_label(doc_terms, F.col("terms")).filter(
        (toxic > base_rate * (toxic + clean)) & (statistic >= _SIGNIFICANCE_THRESHOLD)
    )
    return [
        row["value"]
        for row in significant_terms.orderBy(statistic.desc(), "value").take(max_terms)
    ]


def _select_rare_candidate_terms(
    doc_terms: DataFrame, selected_terms: list[str], max_terms: int
) -> list[str]:
    """Return words found in toxic documents with no ``selected_terms`` but in no clean document, most frequent first."""
    is_covered = F.col("label") & F.exists(
        "terms", lambda term: term.isin(selected_terms)
    )
    toxic_only_terms = _count_documents_by_label(
        doc_terms.filter(~is_covered), F.col("terms")
    ).filter("clean = 0")
    return [
        row["value"]
        for row in toxic_only_terms.orderBy(F.desc("toxic"), "value").take(max_terms)
    ]


def _fit_term_weights(doc_terms: DataFrame, candidates: list[str]) -> dict[str, float]:
    if not candidates:
        return {}
    vectorizer = CountVectorizerModel.from_vocabulary(
        candidates, "terms", "features", binary=True
    )
    training_df = vectorizer.transform(doc_terms).select(
        "features", F.col("label").cast("double")
    )
    # This L2 penalty is equivalent to a standard normal prior on each weight.
    regression = LogisticRegression(
        regParam=1 / doc_terms.count(), standardization=False, maxIter=50, tol=1e-4
    )
    weights = regression.fit(training_df).coefficients.toArray().round(2).tolist()
    return {term: weight for term, weight in zip(candidates, weights) if weight > 0}


def _learn_exception_phrases(
    sample: DataFrame, lexicon: Lexicon, max_phrases: int
) -> list[str]:
    matched = with_text_metrics(
        sample, lambda batch: _match_batch(batch, lexicon), _MATCHES_SCHEMA
    )
    phrase_counts = _count_documents_by_label(
        matched, F.array_distinct(F.flatten("hits.phrases"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    benign_phrases = phrase_counts.filter(
        (clean >= _MIN_EXCEPTION_OCCURRENCES)
        & (toxic <= _MAX_EXCEPTION_TOXICITY * (toxic + clean))
    )
    return [
        row["value"]
        for row in benign_phrases.orderBy(clean.desc(), "value").take(max_phrases)
    ]


def _calibrate_lexicon(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    def summarize_matches(df: DataFrame, matches: Column) -> DataFrame:
        return df.select(
            "label", _sum_hit_weights(matches).alias("evidence"), matches["n_words"]
        ).filter("evidence > 0")

    table = with_text_metrics(
        sample,
        lambda batch: _match_batch(batch, lexicon),
        _MATCHES_SCHEMA,
        summarize_matches,
    ).toArrow()
    is_toxic, total_weights, n_words = (column.to_numpy() for column in table.columns)
    if not len(is_toxic):
        return lexicon
    candidates = []
    for exponent in _LENGTH_EXPONENTS:
        densities, density_indices = np.unique(
            total_weights / n_words**exponent, return_inverse=True
        )
        # Change in error count for a threshold just below each density, relative to flagging every matched document.
        errors = np.append(
            0, np.bincount(density_indices, np.where(is_toxic, 1, -1)).cumsum()[:-1]
        )
        best_index = errors.argmin()
        candidates.append(
            (
                errors[best_index],
                exponent,
                float(np.append(0, densities)[best_index : best_index + 2].mean()),
            )
        )
    _, exponent, threshold = min(candidates)
    return lexicon._replace(length_exponent=exponent, threshold=threshold)
