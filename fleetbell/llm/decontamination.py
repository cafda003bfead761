"""Detect and remove documents that overlap with benchmark items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbell.llm.corpus import keeping_only_its_result, apply_annotations
from fleetbell.llm.phrase_index import PhraseIndex

WINDOW_WORDS = 10


def find_contamination(
    index: PhraseIndex, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``(doc_id, row_key, n_words, n_hit, item_ids, matches)`` for every indexed document.

    ``matches`` lists the ``(start, end, item_id)`` spans from :meth:`PhraseIndex.search`, and ``n_hit`` counts the
    words covered by any span. ``item_ids`` holds the distinct ids as sorted strings. Items with a null id count
    towards ``n_hit`` but are omitted from ``item_ids``.

    A null text has no words or matches, and an empty benchmark matches nothing. Texts are never truncated.
    Duplicate documents are each reported, duplicate items count once, extra columns are ignored, and an empty
    index returns no rows.
    """
    spans = F.array_sort(F.collect_set(F.struct("start", "end", "item_id")))
    matches_by_doc = (
        index.search(benchmark, window, slop)
        .groupBy("segment", "slot")
        .agg(spans.alias("matches"))
    )
    matches = F.coalesce("matches", F.array())
    return (
        index.documents()
        .join(matches_by_doc, ["segment", "slot"], "left")
        .select(
            "doc_id",
            "row_key",
            "n_words",
            _count_covered_words(matches).alias("n_hit"),
            F.array_sort(F.array_distinct(F.array_compact(matches["item_id"]))).alias(
                "item_ids"
            ),
            matches.alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` that match a word window from any benchmark item."""
    contaminated_keys = _find_contaminated_keys(docs, benchmark, window, slop)
    return apply_annotations(
        docs, contaminated_keys, lambda df, annotation: df.filter(F.isnull(annotation))
    )


@keeping_only_its_result
def _find_contaminated_keys(
    docs: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    report = find_contamination(PhraseIndex.build(docs), benchmark, window, slop)
    return report.filter("n_hit > 0").select("row_key").distinct()


def _count_covered_words(sorted_matches: Column) -> Column:
    def merge_span(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc["reach"], match["end"])
        n_words = acc["words"] + max_end - F.greatest(acc["reach"], match["start"])
        return F.struct(n_words.alias("words"), max_end.alias("reach"))

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        sorted_matches, F.struct(zero.alias("words"), zero.alias("reach")), merge_span
    )["words"]
