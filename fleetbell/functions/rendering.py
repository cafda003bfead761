"""Formatting for user-facing text: senders, alerts, digests, summary lines and JSON payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetbell.functions.columns import ColumnOrName, to_column

# Templates for alerts, digests, search report headings and entries, and poll summary lines.
ALERT_TEMPLATE = "*Date:* `%s`\n\n*From:* `%s`\n\n```%s```"
DIGEST_TEMPLATE = "%s\n```\n%s\n```"
REPORT_SEPARATOR = "-" * 40
REPORT_HEADING_TEMPLATE = (
    "Found %s message(s) matching the criteria:\nKeywords: %s\nTime Interval: %s\n"
    + REPORT_SEPARATOR
)
REPORT_ENTRY_TEMPLATE = "Date: %s\nFrom: %s\nMessage: %s\n" + REPORT_SEPARATOR
MATCHES_FOUND_TEMPLATE = "Found %s message(s) matching keywords in the last %s"
NO_MATCHES_TEMPLATE = (
    "No new messages containing any of the keywords found in the last %s"
)


def resolve_sender(handle: ColumnOrName, chat_identifier: ColumnOrName) -> Column:
    """Return the handle as is, even if empty, falling back to the chat identifier if it is null."""
    return F.coalesce(handle, chat_identifier)


def format_sender(sender: ColumnOrName) -> Column:
    """A sender as alerts show it: '+15551230001' becomes '555-123-0001', and null becomes empty.

    Any ten ASCII characters are hyphenated, digits or not. Other scripts are left whole.
    """
    stripped = F.btrim(_null_to_empty(sender), F.lit("+"))
    has_country_code = (F.octet_length(stripped) == 11) & stripped.startswith("1")
    national_number = F.when(has_country_code, F.substr(stripped, F.lit(2))).otherwise(
        stripped
    )
    return F.regexp_replace(
        national_number, r"\A(\p{ASCII}{3})(\p{ASCII}{3})(\p{ASCII}{4})\z", "$1-$2-$3"
    )


def timeframe_label(value: ColumnOrName, unit: ColumnOrName) -> Column:
    """Format a rule's value and unit, e.g. '1 hour' or '2 hours'. Return null if either is null."""
    display_unit = F.when(to_column(value) == 1, F.rtrim(unit, F.lit("s"))).otherwise(
        to_column(unit)
    )
    return F.concat(to_column(value).cast("string"), F.lit(" "), display_unit)


def keywords_label(keywords: ColumnOrName) -> Column:
    """Join a rule's non-null keywords with commas."""
    return _null_to_empty(F.array_join(keywords, ", "))


def format_alert(
    date: ColumnOrName, sender: ColumnOrName, text: ColumnOrName
) -> Column:
    """Format an alert body. Markup in the message is not escaped."""
    return F.format_string(
        ALERT_TEMPLATE,
        _null_to_empty(date),
        _null_to_empty(sender),
        _null_to_empty(text),
    )


def format_digest(
    section: ColumnOrName, has_watch_term: ColumnOrName, title: str, note: str
) -> Column:
    """Format a digest body: the title, the section in a code fence and, if ``has_watch_term``, the note."""
    return F.concat_ws(
        "\n",
        F.format_string(DIGEST_TEMPLATE, F.lit(title), section),
        F.when(to_column(has_watch_term), note),
    )


def prepend_machine_heading(
    store_id: ColumnOrName, host_name: ColumnOrName, body: ColumnOrName
) -> Column:
    """Prefix ``body`` with a line containing the machine's id and, if available, its host name."""
    return F.concat(
        F.concat_ws(" ", F.lit("*Machine:*"), store_id, host_name), F.lit("\n"), body
    )


def format_report_heading(
    match_count: ColumnOrName, keywords: ColumnOrName, interval: ColumnOrName
) -> Column:
    """Format the heading of a search report."""
    return F.format_string(REPORT_HEADING_TEMPLATE, match_count, keywords, interval)


def format_report_entry(
    date: ColumnOrName, sender: ColumnOrName, text: ColumnOrName
) -> Column:
    """Format a single result in a search report."""
    return F.format_string(
        REPORT_ENTRY_TEMPLATE,
        _null_to_empty(date),
        _null_to_empty(sender),
        _null_to_empty(text),
    )


def format_summary_line(match_count: ColumnOrName, timeframe: str | Column) -> Column:
    """Format the summary line reporting how many messages a poll matched."""
    matches_line = F.format_string(
        MATCHES_FOUND_TEMPLATE, match_count, F.lit(timeframe)
    )
    return F.when(to_column(match_count) > 0, matches_line).otherwise(
        F.format_string(NO_MATCHES_TEMPLATE, F.lit(timeframe))
    )


def build_json_payload(text: ColumnOrName) -> Column:
    """Build a ``{"text": ...}`` JSON payload. Null becomes an empty string, since ``to_json`` would drop the key."""
    return F.to_json(F.struct(_null_to_empty(text).alias("text")))


def _null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))
