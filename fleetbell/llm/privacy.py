"""Detection and redaction of personal data (PII): identifiers by pattern, and other terms by disclosure risk.

The identifiers are the protected entities. Following Sánchez and Batet, "C-sanitized: a privacy model for
document redaction and sanitization" (2016), a term *discloses* the fraction ``PMI(entity, term) / IC(entity)`` of
an entity's information, estimated from document frequencies and co-occurrence counts. A name that only ever
co-occurs with one address discloses all of it, while a common word discloses nothing.

This module uses only built-in Spark functions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbell.functions.columns import bind_once
from fleetbell.llm.corpus import (
    checkpoint,
    keeping_only_its_result,
    row_key,
    text_or_empty,
    apply_annotations,
)
from fleetbell.llm.spans import (
    SPAN_ARRAY_SCHEMA,
    between,
    sort_spans,
    find_spans,
    replace_spans,
    shift_spans,
    span,
)
from fleetbell.operators.joins import lookup_join, sparse_lookup_join, bloom_prefilter

# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic backtracking and
# regex stack overflows on very long runs of letters or digits.
IDENTIFIER_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# A card or phone match that includes adjacent digits fails validation. These patterns find the number inside it.
_EMBEDDED_IDENTIFIER_PATTERNS = {
    "card": r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
    "phone": r"^\+[0-9](?:[ ().-]*+[0-9]){9,14}?(?= )",
}

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# The digit sum of twice each digit, for the Luhn check.
_LUHN_DOUBLED_DIGITS = "0246813579"


class DisclosurePolicy(NamedTuple):
    """Thresholds and scope for flagging terms that disclose an identifier.

    A term co-occurs with an identifier if a document contains both, at any distance. The pair counts only once
    it appears in ``min_contexts`` differently worded texts: a single mention, however often it is duplicated,
    cannot distinguish a name from a rare word that co-occurs by chance. Fewer texts suffice if the pair appears
    in that many distinct contexts, where a context is the ``context_terms`` terms on either side of the identifier.

    Disclosing terms are flagged in documents that contain an identifier or, with ``everywhere``, in all documents.
    The latter also redacts names a reader could look up elsewhere, at the cost of modifying otherwise clean texts.
    """

    generalise_at: float = 0.8
    remove_at: float = 0.95
    context_terms: int = 8
    min_contexts: int = 3
    everywhere: bool = False


DEFAULT_POLICY = DisclosurePolicy()


def find_personal_data(
    docs: DataFrame, policy: DisclosurePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every document, with ``(start, end, kind, value)`` spans sorted by start.

    The kinds are those of :func:`find_identifier_spans`, which are matched independently and may overlap, plus
    'hint' and 'giveaway' for terms that reach ``generalise_at`` and ``remove_at``. Every occurrence of such a term
    is flagged in the documents that ``policy`` covers. Other documents, and null or empty ones, have no spans.

    Texts are searched without truncation, and spans with the same start are sorted by kind. Duplicate rows and
    null ids are reported like any others, other columns are ignored, and empty input returns no rows.
    """
    annotated_docs = sparse_lookup_join(
        docs.select("doc_id", row_key().alias("row_key")),
        _find_sensitive_spans(docs, policy),
        ["row_key"],
    )
    return annotated_docs.select(
        "doc_id", F.coalesce("spans", F.array().cast(SPAN_ARRAY_SCHEMA)).alias("spans")
    )


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DEFAULT_POLICY,
    length_column: str | None = None,
) -> DataFrame:
    """Redact the spans found by :func:`find_personal_data` from ``text``, leaving everything else unchanged.

    An identifier is generalised to its kind, such as ``[EMAIL]``, and a 'hint' span to ``[NAME]``, ``[NUMBER]`` or
    ``[TERM]``. A 'giveaway' span is removed. For modified texts, ``length_column`` is set to the new length.
    """

    def redact(df: DataFrame, annotation: Column) -> DataFrame:
        redacted_text = replace_spans(
            F.col("text"), annotation["spans"], _generalise_span
        )
        df = df.withColumn(
            "text", F.when(F.isnull(annotation), F.col("text")).otherwise(redacted_text)
        )
        if length_column is None:
            return df
        return df.withColumn(
            length_column,
            F.when(F.isnull(annotation), F.col(length_column)).otherwise(
                F.length("text")
            ),
        )

    return apply_annotations(docs, _find_sensitive_spans(docs, policy), redact)


def find_identifier_spans(text: Column) -> Column:
    """Return the spans that match ``IDENTIFIER_PATTERNS`` and pass validation for their kind.

    A valid card or phone number embedded in an invalid match, as with two adjacent numbers, has kind 'number'.
    """

    def extract_digits(value: Column) -> Column:
        return F.regexp_replace(value, "[^0-9]", "")

    validators = {
        "email": lambda value: F.lit(True),
        "ip": lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
        ),
        "card": lambda value: bind_once(
            extract_digits(value),
            lambda number: (F.length(number) <= 19) & _passes_luhn(number),
        ),
        "phone": lambda value: F.length(extract_digits(value)).between(10, 15),
    }

    def find_spans_of_kind(kind: str) -> Column:
        def is_valid(match: Column) -> Column:
            return validators[kind](match["value"])

        def extract_valid_spans(match: Column) -> Column:
            embedded_spans = F.filter(
                find_spans(
                    match["value"], _EMBEDDED_IDENTIFIER_PATTERNS[kind], "number"
                ),
                is_valid,
            )
            return F.when(is_valid(match), F.array(match)).otherwise(
                shift_spans(embedded_spans, match["start"])
            )

        search_text = (
            F.when(text.contains("@"), text).otherwise("") if kind == "email" else text
        )
        matches = find_spans(search_text, IDENTIFIER_PATTERNS[kind], kind)
        return (
            F.flatten(F.transform(matches, extract_valid_spans))
            if kind in _EMBEDDED_IDENTIFIER_PATTERNS
            else F.filter(matches, is_valid)
        )

    return sort_spans(F.concat(*map(find_spans_of_kind, IDENTIFIER_PATTERNS)))


def _extract_entity_mentions(
    pii_docs: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return ``(row_key, copies, wording, entity, context)`` for each identifier mention.

    ``wording`` is a hash of the text's non-identifier terms.
    """

    def build_mentions(gap_terms: Column) -> Column:
        def build_mention(wording_hash: Column, found: Column, index: Column) -> Column:
            sides = (F.reverse(F.get(gap_terms, index)), F.get(gap_terms, index + 1))
            context = F.concat(
                *(F.slice(side, 1, policy.context_terms) for side in sides)
            )
            return F.struct(
                wording_hash.alias("wording"),
                _normalize_identifier(found).alias("entity"),
                context.alias("context"),
            )

        return bind_once(
            F.xxhash64(gap_terms),
            lambda wording_hash: F.transform(
                "spans", lambda match, index: build_mention(wording_hash, match, index)
            ),
        )

    gap_terms = F.transform(between(F.col("text"), F.col("spans")), _extract_terms)
    return checkpoint(
        pii_docs.select(
            "row_key", "copies", F.inline(bind_once(gap_terms, build_mentions))
        )
    )


def _filter_recurring_entities(
    mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Keep the ``mentions`` of entities that can reach ``min_contexts``, adding ``with_entity`` and ``cohort``.

    Entities that appear in exactly the same documents form a cohort. They share all co-occurrence counts, so a
    long list of addresses does not have to be joined to its terms once per address.
    """
    entity_docs = mentions.select(
        "entity", "row_key", "copies", F.xxhash64("context").alias("context")
    ).distinct()
    entity_docs = entity_docs.groupBy("entity", "row_key", "copies").count()
    entities = entity_docs.groupBy("entity").agg(
        F.sum("count").alias("seen"),
        F.sum("copies").alias("with_entity"),
        F.bit_xor(F.xxhash64("row_key")).alias("cohort"),
    )
    entities = entities.filter(F.col("seen") >= policy.min_contexts).drop("seen")
    return checkpoint(lookup_join(mentions, entities, ["entity"], "inner"))


def _find_rare_terms(
    docs: DataFrame, pii_docs: DataFrame, mentions: DataFrame, is_rare: Column
) -> DataFrame:
    """Return ``(row_key, term, with_term)`` for the terms that may satisfy ``is_rare`` in documents with ``mentions``.

    Disclosure decreases as document frequency grows. Terms that are already too frequent within ``pii_docs``, the
    documents containing identifiers, are therefore pruned before counting over the full corpus.
    """
    exploded_term = F.explode(F.array_distinct(_extract_terms(text_or_empty()))).alias(
        "term"
    )
    max_entity_frequency = F.max("with_entity").alias("with_entity")
    docs_with_mentions = pii_docs.join(
        mentions.groupBy("row_key").agg(max_entity_frequency), "row_key"
    )
    doc_terms = docs_with_mentions.select("row_key", "with_entity", exploded_term)
    candidates = checkpoint(doc_terms.groupBy("term").agg(max_entity_frequency))
    for source_docs in (pii_docs, docs.select("text", F.lit(1).alias("copies"))):
        terms = bloom_prefilter(
            source_docs.select("copies", exploded_term), candidates, ["term"]
        )
        doc_frequencies = terms.groupBy("term").agg(F.sum("copies").alias("with_term"))
        candidate_counts = lookup_join(
            candidates.drop("with_term"), doc_frequencies, ["term"], "inner"
        )
        candidates = checkpoint(candidate_counts.filter(is_rare))
    doc_terms = bloom_prefilter(doc_terms.drop("with_entity"), candidates, ["term"])
    return lookup_join(doc_terms, candidates.drop("with_entity"), ["term"], "inner")


def _count_co_occurrences(
    mentions: DataFrame, terms: DataFrame, is_rare: Column, policy: DisclosurePolicy
) -> DataFrame:
    """Return ``(term, with_term, with_entity, with_both)`` for pairs seen in enough distinct texts or contexts."""
    doc_cohorts = mentions.drop("entity", "context").distinct()
    co_occurrences = lookup_join(terms, doc_cohorts, ["row_key"], "inner").filter(
        is_rare
    )
    pairs = co_occurrences.groupBy("cohort", "term", "with_term", "with_entity").agg(
        F.sum("copies").alias("with_both"), F.count_distinct("wording").alias("texts")
    )
    by_context_term = mentions.withColumn(
        "term", F.explode(F.array_distinct("context"))
    ).groupBy("cohort", "entity", "term")
    context_counts = by_context_term.agg(
        F.count_distinct(F.xxhash64("context")).alias("contexts")
    )
    recurring_pairs = context_counts.filter(
        F.col("contexts") >= policy.min_contexts
    ).groupBy("cohort", "term")
    pairs = lookup_join(
        pairs,
        recurring_pairs.agg(F.max("contexts").alias("contexts")),
        ["cohort", "term"],
    )
    supported_pairs = pairs.filter(
        F.greatest("texts", "contexts") >= policy.min_contexts
    )
    return supported_pairs.select("term", "with_term", "with_entity", "with_both")


def _find_disclosing_terms(
    docs: DataFrame, pii_docs: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return ``(term, disclosure)`` for terms that reach ``generalise_at`` for any identifier, across all ``docs``.

    A term is pruned before pairing only if it would miss the threshold even when present in every document that
    contains the entity. An entity that appears in all documents has no information content to disclose.
    """
    n_docs = docs.count()
    information_content = F.log(F.lit(n_docs) / F.col("with_entity"))

    def compute_disclosure(joint_count_column: str) -> Column:
        return F.try_divide(
            information_content + F.log(F.col(joint_count_column) / F.col("with_term")),
            information_content,
        )

    is_rare = compute_disclosure("with_entity") >= policy.generalise_at
    mentions = _filter_recurring_entities(
        _extract_entity_mentions(pii_docs, policy), policy
    ).filter(F.col("with_entity") < n_docs)
    pairs = _count_co_occurrences(
        mentions, _find_rare_terms(docs, pii_docs, mentions, is_rare), is_rare, policy
    )
    term_scores = pairs.groupBy("term").agg(
        F.max(compute_disclosure("with_both")).alias("disclosure")
    )
    return checkpoint(term_scores.filter(F.col("disclosure") >= policy.generalise_at))


@keeping_only_its_result
def _find_sensitive_spans(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return ``(row_key, spans)`` for documents with at least one sensitive span."""
    # A generator evaluates the search once; with a row filter, Spark would evaluate it again in the projection.
    identifier_spans = F.explode(
        F.filter(
            F.array(find_identifier_spans(text_or_empty())),
            lambda spans: F.size(spans) > 0,
        )
    )
    pii_docs = docs.select("doc_id", "text", identifier_spans.alias("spans")).groupBy(
        row_key().alias("row_key")
    )
    pii_docs = checkpoint(
        pii_docs.agg(
            *(F.first(name).alias(name) for name in ("text", "spans")),
            F.count("*").alias("copies")
        )
    )

    disclosing_terms = _find_disclosing_terms(docs, pii_docs, policy)
    term_spans = pii_docs.select(
        "row_key", F.inline(_non_identifier_term_spans(F.col("text"), F.col("spans")))
    )
    spans = sort_spans(
        F.concat("spans", F.coalesce("terms", F.array().cast(SPAN_ARRAY_SCHEMA)))
    ).alias("spans")
    pii_doc_spans = pii_docs.join(
        _find_disclosing_term_spans(term_spans, disclosing_terms, policy),
        "row_key",
        "left",
    ).select("row_key", spans)
    if not policy.everywhere:
        return pii_doc_spans
    keyed_docs = docs.select(row_key().alias("row_key"), "text")
    all_term_spans = keyed_docs.select(
        "row_key", F.inline(find_spans(text_or_empty(), _TERM_PATTERN, "term"))
    )
    other_doc_spans = _find_disclosing_term_spans(
        all_term_spans, disclosing_terms, policy
    ).join(pii_docs, "row_key", "left_anti")
    return pii_doc_spans.union(
        other_doc_spans.select("row_key", sort_spans(F.col("terms")))
    )


def _find_disclosing_term_spans(
    term_spans: DataFrame, disclosing_terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return ``(row_key, terms)`` with the ``term_spans`` that match ``disclosing_terms``, deduplicated per key."""
    term_spans = bloom_prefilter(
        term_spans.withColumn("term", F.lower("value")), disclosing_terms, ["term"]
    )
    kind = F.when(F.col("disclosure") >= policy.remove_at, "giveaway").otherwise("hint")
    matches_by_doc = lookup_join(
        term_spans, disclosing_terms, ["term"], "inner"
    ).groupBy("row_key")
    return matches_by_doc.agg(
        F.collect_set(span(F.col("start"), F.col("end"), kind, F.col("value"))).alias(
            "terms"
        )
    )


def _extract_terms(text: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0), lambda term: F.lower(term)
    )


def _non_identifier_term_spans(text: Column, identifiers: Column) -> Column:
    """Return the spans of the terms outside all identifiers."""

    def find_gap_spans(gap: Column, gap_end: Column) -> Column:
        return shift_spans(
            find_spans(gap, _TERM_PATTERN, "term"), gap_end - F.length(gap)
        )

    gap_ends = F.array_append(identifiers["start"], F.length(text))
    return F.flatten(F.zip_with(between(text, identifiers), gap_ends, find_gap_spans))


def _normalize_identifier(identifier: Column) -> Column:
    """Return an identifier's canonical form: digits only for card and phone numbers, lower case otherwise."""
    is_number = identifier["kind"].isin("card", "phone", "number")
    value = identifier["value"]
    return F.when(is_number, F.regexp_replace(value, "[^0-9]", "")).otherwise(
        F.lower(value)
    )


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(
                index % 2 == 1, F.translate(digit, "0123456789", _LUHN_DOUBLED_DIGITS)
            )
            .otherwise(digit)
            .cast("int")
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), to_luhn_value),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _generalise_span(found: Column) -> Column:
    return (
        F.when(found["kind"] == "giveaway", "")
        .when(
            found["kind"] != "hint",
            F.concat(F.lit("["), F.upper(found["kind"]), F.lit("]")),
        )
        .when(found["value"].rlike(r"^\p{N}"), "[NUMBER]")
        .when(found["value"].rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[TERM]")
    )
