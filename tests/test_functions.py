"""Test column expressions against fixed cases and Python reference implementations. Phone numbers are synthetic."""

import itertools
import json
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetbell.functions import keywords, rendering, sections, text, times
from fleetbell.interval import Interval
from tests.support import DAY, at, date_ns


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that evaluates an expression on each input row, preserving row order."""

    def evaluate_expression(expression, schema, rows):
        df = spark.createDataFrame(
            [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )
        return df.select(expression.alias("value")).toArrow()["value"].to_pylist()

    return evaluate_expression


@pytest.fixture(scope="module")
def check(evaluate):
    """Return a helper that asserts an expression maps each input in ``cases`` to its expected value."""

    def assert_cases(expression, schema, cases):
        assert dict(zip(cases, evaluate(expression, schema, cases))) == cases

    return assert_cases


def test_decode_timestamp_truncates_toward_zero_without_float_rounding(check):
    cases = {
        728_351_999_999_999_999: datetime(2024, 1, 30, 23, 59, 59, tzinfo=UTC),
        -999_999_999: datetime(2001, 1, 1, tzinfo=UTC),
        None: None,
    }
    check(times.decode_timestamp("ns"), "ns bigint", cases)


def test_local_time_ignores_session_timezone(check):
    cases = {
        (at(0), "Asia/Kolkata"): "2024-01-31 05:30:00",
        (datetime(2024, 7, 1, tzinfo=UTC), "America/Denver"): "2024-06-30 18:00:00",
        # This time falls in a DST gap in the test session's time zone.
        (
            datetime(2024, 3, 10, 2, 30, 0, 999_999, tzinfo=UTC),
            "UTC",
        ): "2024-03-10 02:30:00",
        (at(0), "EST"): "2024-01-30 19:00:00",
        (at(0), "GMT-0"): "2024-01-31 00:00:00",
        (at(0), "Nowhere/Unset"): "2024-01-31 09:00:00",
        (at(0), "+01:00"): "2024-01-31 09:00:00",
        (at(0), None): "2024-01-31 09:00:00",
    }
    check(
        times.local_time("moment", times.timezone_or_default("zone", "Asia/Tokyo")),
        "moment timestamp, zone string",
        cases,
    )


def test_poll_and_date_boundaries_use_utc(check):
    check(
        times.next_poll("moment", 1_800),
        "moment timestamp",
        {at(-0.000001): at(0), at(0): at(1_800)},
    )
    before_1970 = datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC)
    check(
        times.to_utc_date("moment"),
        "moment timestamp",
        {at(0): date(2024, 1, 31), before_1970: date(1969, 12, 31)},
    )


def test_cutoffs_clamp_to_month_end_and_min_bigint(check):
    march_31 = at(60 * DAY + 7.9)
    cases = {
        (march_31, 1, "month"): date_ns(29 * DAY + 7),
        (march_31, 60, "day"): date_ns(7),
        (march_31, 2**31 - 1, "year"): -(2**63),
        (march_31, 2**31 - 1, "day"): -(2**63),
        (march_31, 1, "week"): None,
        (march_31, None, "month"): None,
    }
    check(
        times.row_cutoff_ns("moment", "value", "unit"),
        "moment timestamp, value int, unit string",
        cases,
    )
    check(
        times.cutoff_ns("moment", Interval(1, "month")),
        "moment timestamp",
        {march_31: date_ns(29 * DAY + 7)},
    )


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        times.timestamp_literal(datetime(2024, 1, 31))


def test_interval_parse_normalizes_user_input():
    assert Interval.parse(" 3 DAYS\n") == Interval(3, "day")
    assert [str(Interval.parse(raw)) for raw in ("1 hours", "2 hour")] == [
        "1 hour",
        "2 hours",
    ]


@pytest.mark.parametrize(
    "typed", ["1 week", "7days", "-2 days", "yesterday", "", "٣ days", "1 ſecond"]
)
def test_interval_parse_rejects_invalid_input(typed):
    with pytest.raises(ValueError, match="not an interval"):
        Interval.parse(typed)


KEYWORD_CASES = {
    ("supply", "WATER SUPPLY"): True,
    ("interrupted", "uninterrupted"): True,
    ("interrupted", "İnterrupted"): False,
    ("k", "\N{KELVIN SIGN}"): False,
    ("é", "É"): False,
    ("50%", "50 off"): True,
    ("a\\b", "a\\b"): True,
    ("a\\", "xa\\"): True,
    ("a.c", "abc"): False,
    ("a_c", "a😀c"): True,
    ("a_c", "a\nc"): True,
    ("a_c", "ac"): False,
    ("a%c", "a\r\n c"): True,
    ("a%a", "a"): False,
    ("", "x"): True,
}


def test_literal_and_column_keywords_match_consistently(check, evaluate):
    check(
        keywords.contains_keyword(text.ascii_lower("t"), text.ascii_lower("k")),
        "k string, t string",
        KEYWORD_CASES,
    )
    literal_matches = F.array(
        *(
            keywords.contains_any(F.lit(sample), ["zzz", keyword])
            for keyword, sample in KEYWORD_CASES
        )
    )
    assert evaluate(literal_matches, "unused int", [0]) == [
        list(KEYWORD_CASES.values())
    ]


def test_wildcards_match_brute_force_reference(check):
    def starts_with(sample, keyword):
        if not keyword:
            return True
        if keyword[0] == "%":
            return any(
                starts_with(sample[offset:], keyword[1:])
                for offset in range(len(sample) + 1)
            )
        return (
            bool(sample)
            and keyword[0] in ("_", sample[0])
            and starts_with(sample[1:], keyword[1:])
        )

    def generate_strings(alphabet):
        return [
            "".join(chars)
            for length in range(5)
            for chars in itertools.product(alphabet, repeat=length)
        ]

    cases = {
        (k, t): starts_with(t, f"%{k}")
        for k in generate_strings("ab%_")
        for t in generate_strings("ab")
    }
    check(keywords.contains_keyword("t", "k"), "k string, t string", cases)


def test_wildcards_avoid_catastrophic_backtracking(check):
    check(
        keywords.contains_keyword("t", "k"),
        "k string, t string",
        {("a%a%a%a%a%a%a%a%z", "a" * 100_000): False},
    )


@pytest.mark.parametrize("given_keywords", [[], "outage"])
def test_contains_any_requires_non_empty_keyword_list(given_keywords):
    with pytest.raises(ValueError, match="keywords"):
        keywords.contains_any("text", given_keywords)


def test_comma_separated_keywords_are_split_and_trimmed(check):
    check(
        keywords.build_keyword_patterns("csv"),
        "csv string",
        {"a,": ["%a%", "%%"], "\tA b ,a b\n": ["%a b%"], None: None},
    )
    assert keywords.split_keywords("\tA b , c,") == ["A b", "c", ""]


def test_senders_are_formatted_for_display(check):
    cases = {
        "+15551230001": "555-123-0001",
        "5551230001": "555-123-0001",
        "1234567890": "123-456-7890",
        "+94771230002": "94771230002",
        "POWERBOARD": "POW-ERB-OARD",
        "++123+": "123",
        "123456789é": "23456789é",
        "5551230001\n": "5551230001\n",
        None: "",
    }
    check(rendering.format_sender("sender"), "sender string", cases)


def test_timeframe_label_uses_singular_unit_for_one(check):
    cases = {
        (1, "hours"): "1 hour",
        (2, "hours"): "2 hours",
        (1, "HOURS"): "1 HOURS",
        (1, None): None,
    }
    check(rendering.timeframe_label("value", "unit"), "value int, unit string", cases)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.text(), min_size=30, max_size=60))
def test_payloads_are_valid_json_for_any_text(evaluate, samples):
    payloads = evaluate(rendering.build_json_payload("t"), "t string", samples)
    assert [json.loads(payload) for payload in payloads] == [
        {"text": sample or ""} for sample in samples
    ]


def test_watch_term_matches_case_sensitive_substring(check):
    check(
        sections.contains_watch_term("s", "php"),
        "s string",
        {"phpunit 1 -> 2": True, "PHP 1 -> 2": False},
    )


def header(count):
    return f"==> Upgrading {count} outdated packages:"


def test_section_ends_at_header_item_count(check):
    item = "a 1 -> 2"
    cases = {
        (header(2), item, item, "note", item): [1, 2, 3],
        ("Warning", header(1), item, item): [2, 3],
        (header(2), item, "note", item, item): [1, 2, 3, 4],
        (header(3), item, "note", "", ""): [1, 2, 3],
        (header(0), item): [1],
        (header(0), header(1), item, item): [1, 2, 3],
        (header(3), item, header(1), item, item): [1, 2, 3, 4],
        (header(1), item, header(1), item): [1, 2],
        (header(1) + " ->", item, item): [1, 2],
        (header("9" * 20), item, item): [1, 2, 3],
        (header("0" * 30 + "1"), item, item): [1, 2],
        ("x\r" + header(1), item): [],
        ("",): [],
    }
    outputs = {
        "\n".join(lines): expected_line_numbers
        for lines, expected_line_numbers in cases.items()
    }
    check(
        sections.extract_counted_section("output")["line_no"], "output string", outputs
    )


def test_split_line_blocks_preserves_line_numbers(evaluate):
    blocks = text.split_line_blocks("t", lambda line: line.startswith("#"))
    assert evaluate(
        blocks, "t string", ["torn\n#a\n1\r\n\n#b\n#c\n2\n\n", "none", None]
    ) == [
        [
            {"line_no": 2, "head": "#a", "body": ["1\r", ""], "next_head": "#b"},
            {"line_no": 5, "head": "#b", "body": [], "next_head": "#c"},
            {"line_no": 6, "head": "#c", "body": ["2"], "next_head": None},
        ],
        [],
        None,
    ]


def test_versions_are_compared_numerically_without_overflow(check):
    cases = {
        ("1.9", "2.0"): "major",
        ("1.9", "1.10"): "minor",
        ("1.2", "1.2.0_1"): "patch",
        ("1.02", "v1.2.0b"): "other",
        ("3.0, 1.1", "1.2"): "minor",
        ("1.10.0", "1.9.5"): "downgrade",
        ("9" * 30, "1" + "0" * 30): "major",
        ("head", "latest"): "other",
    }
    check(
        sections.classify_version_change("old", "new"), "old string, new string", cases
    )
