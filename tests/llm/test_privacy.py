"""Tests for PII detection and redaction. All names, addresses, phone numbers and card numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

from fleetbell.llm import queries
from fleetbell.llm.corpus import read_corpus_table
from fleetbell.llm.privacy import DisclosurePolicy, find_personal_data, sanitise
from tests.llm.support import (
    to_multiset,
    get_physical_plan,
    generate_random_text,
    table,
    with_conflicting_columns,
)


def digits(value):
    return [int(character) for character in value if character in "0123456789"]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(digits(value)))
    )
    return 14 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def found(docs):
    return {
        row.doc_id: [(s.kind, s.start, s.end) for s in row.spans]
        for row in find_personal_data(docs).collect()
    }


def test_identifiers_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [*"a.@-_+ (😀é\n07", "a@b.c", "256", "0255", "1.2.3.4"]
    fragments += ["4111", "4111 1111 1111 1111", "+1 (202) 555", "01-00"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(4000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.99999999999999999999",
        "1.2.3.000000000000000000004",
        "9 4111111111111111",
    ]
    spans = found(table(spark, enumerate(texts)))
    identifiers = [
        [span for span in spans[doc_id] if span[0] in REFERENCE_PII_PATTERNS]
        for doc_id in range(len(texts))
    ]
    assert identifiers == list(map(brute_force, texts))


def test_handles_long_repetitive_text_and_many_spans(spark):
    prefixes = [
        "x" * 300_000,
        "1" * 300_000,
        "1 " * 100_000 + "x",
        "+1" + " " * 100_000,
        "a." * 50_000,
    ]
    texts = [f"{prefix} ann@mail.example" for prefix in prefixes] + [
        "é 10.0.0.1 " * 20_000
    ]
    spans = found(table(spark, enumerate(texts)))
    assert [spans[doc_id] for doc_id in range(5)] == [
        [("email", len(prefix) + 1, len(prefix) + 17)] for prefix in prefixes
    ]
    assert [span for span in spans[5] if span[0] == "ip"] == brute_force(texts[5])


def test_generalises_or_suppresses_terms_by_disclosure_risk(spark, written_plans):
    pii_texts = [
        f"the {generate_random_text(n, 3)} Quillfeather of Zorbury QF@mail.example wrote"
        for n in range(6)
    ]
    duplicates = ["the Hapaxford note by hx@mail.example"] * 5
    background_texts = [
        f"the {generate_random_text(n, 5)} of {'Zorbury' * (n < 102)} wrote"
        for n in range(100, 300)
    ]
    docs = table(spark, enumerate(pii_texts + duplicates + background_texts))
    sanitised_df = sanitise(docs)
    assert [text for _, text in sorted(sanitised_df.collect())] == [
        *(
            f"the {generate_random_text(n, 3)}  of [NAME] [EMAIL] wrote"
            for n in range(6)
        ),
        *["the Hapaxford note by [EMAIL]"] * 5,
        *background_texts,
    ]
    assert [kind for kind, _, _ in found(docs)[0]] == ["giveaway", "hint", "email"]
    assert not re.search(
        "Python|Arrow|Pandas",
        "".join([*written_plans, get_physical_plan(sanitised_df)]),
    )


def test_detects_name_at_any_distance_from_identifier(spark):
    footer = generate_random_text("closing", 20)
    pii_texts = [
        f"Quillfeather {generate_random_text(n, 40)} {footer} QF@mail.example"
        for n in range(4)
    ]
    near_duplicates = [
        f"Hapaxford{punctuation} {footer} hx@mail.example" for punctuation in ",,:!"
    ]
    background_texts = [
        f"{generate_random_text(n, 5)} {footer}" for n in range(100, 300)
    ]
    sanitised_df = sanitise(
        table(spark, enumerate(pii_texts + near_duplicates + background_texts))
    )
    assert [text for _, text in sorted(sanitised_df.collect())] == [
        *(f" {generate_random_text(n, 40)} {footer} [EMAIL]" for n in range(4)),
        *(text.replace("hx@mail.example", "[EMAIL]") for text in near_duplicates),
        *background_texts,
    ]


def test_counts_distant_and_nearby_cooccurrences_equally(spark):
    pii_texts = [
        f"Quillfeather {generate_random_text(n, 2 if n < 3 else 30)} QF@mail.example 10.0.0.1"
        for n in range(12)
    ]
    rows = [
        *enumerate(pii_texts + [generate_random_text(n, 5) for n in range(100, 300)]),
        *[(11, pii_texts[11])] * 3,
    ]
    spans = found(table(spark, rows))
    assert [[kind for kind, _, _ in spans[n]] for n in range(12)] == [
        ["giveaway", "email", "ip"]
    ] * 12


def test_flags_only_terms_recurring_near_identifier_in_single_document(spark):
    email_thread = " ".join(
        f"{generate_random_text(n, 20)} Quillfeather QF@mail.example" for n in range(3)
    )
    spans = found(
        table(
            spark,
            enumerate(
                [email_thread, *(generate_random_text(n, 5) for n in range(100, 300))]
            ),
        )
    )
    assert [kind for kind, _, _ in spans[0]] == ["giveaway", "email"] * 3


def test_everywhere_policy_redacts_terms_in_documents_without_identifiers(
    spark, written_plans
):
    pii_texts = [
        f"the {generate_random_text(n, 3)} of Zorbury QF@mail.example wrote"
        for n in range(6)
    ]
    background_texts = [
        f"the {generate_random_text(n, 5)} of wrote" for n in range(100, 300)
    ]
    rows = [
        *enumerate([*pii_texts, *background_texts, None, ""]),
        *[(None, "é😀 Zorbury wrote of zorbury")] * 2,
    ]
    sanitised_df = sanitise(
        with_conflicting_columns(table(spark, rows)), DisclosurePolicy(everywhere=True)
    )
    redacted_texts = [
        f"the {generate_random_text(n, 3)} of [NAME] [EMAIL] wrote" for n in range(6)
    ]
    assert to_multiset(sanitised_df, "doc_id", "text") == Counter(
        [
            *enumerate([*redacted_texts, *background_texts, None, ""]),
            *[(None, "é😀 [NAME] wrote of [TERM]")] * 2,
        ]
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        "".join([*written_plans, get_physical_plan(sanitised_df)]),
    )


def test_redacts_overlapping_identifiers_and_handles_null_or_duplicate_ids(spark):
    pii_text = "😀 call +3782 822463 10005, or 1.2.3.4@a.example."
    clean_text = "nothing here"
    rows = [
        (1, pii_text, -1),
        (1, pii_text, -1),
        (1, clean_text, -1),
        (None, "10.0.0.1", None),
        (None, None, None),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string, n_chars bigint")
    )
    sanitised_df = sanitise(docs, length_column="n_chars")
    assert sanitised_df.dtypes == docs.dtypes
    assert to_multiset(sanitised_df, "doc_id", "text", "n_chars") == Counter(
        [
            *[(1, "😀 call [PHONE][CARD], or [EMAIL][IP].", 37)] * 2,
            rows[2],
            (None, "[IP]", 4),
            rows[4],
        ]
    )


def test_redacts_adjacent_numeric_identifiers(spark):
    cases = {
        "é 10.0.0.25 4111111111111111 x": "é [IP] [NUMBER] x",
        "+1 (202) 555-0100 4111111111111111": "[NUMBER] [NUMBER]",
        "+1 (202) 555-0100 10.20.30.40": "[NUMBER] [IP]",
        "4111 1111 1111 1111 12 2031": "[NUMBER] 12 2031",
        "order 7 4111111111111112 2031": "order 7 4111111111111112 2031",
    }
    assert [
        text for _, text in sorted(sanitise(table(spark, enumerate(cases))).collect())
    ] == list(cases.values())


def test_edge_case_rows_without_pii_are_unchanged(odd_docs):
    assert to_multiset(sanitise(odd_docs)) == to_multiset(odd_docs)


def test_sample_corpus_report_matches_reference(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = brute_force(text)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_PATTERNS
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(
                ",".join(":".join(map(str, s)) for s in spans).encode()
            ).hexdigest(),
        )

    docs = to_multiset(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    report = queries.personal_data_spans(spark, sample_dir)
    assert to_multiset(report.drop("spans")) == Counter(
        build_expected_row(*doc) for doc in docs.elements()
    )


def test_empty_table_returns_no_spans(no_docs):
    assert found(no_docs) == {}
