"""Extract the utility, place and announced times from free-text outage notices."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbell.functions.announcements import (
    resolve_end_time,
    resolve_start_time,
    extract_times,
)
from fleetbell.functions.columns import bind_once, regexp_extract_or_null
from fleetbell.functions.times import (
    decode_timestamp,
    from_local_time,
    seconds_between,
    to_local_time,
)
from fleetbell.interval import SECONDS_PER_UNIT
from fleetbell.operators.messages import filter_inbound, deduplicate_messages
from fleetbell.sources.schemas import MESSAGE_KEY

# Keywords used to classify an outage's utility and stage; the first matching entry takes precedence.
UTILITY_KEYWORDS = {
    "water": ["water", "tap", "taps", "mains", "pressure"],
    "electricity": ["electricity", "power", "feeder", "lights"],
    "gas": ["gas"],
    "network": [
        "broadband",
        "internet",
        "network",
        "réseau",
        "router",
        "line",
        "online",
        "offline",
        "service",
    ],
    "unnamed": ["outage"],
}
STAGE_KEYWORDS = {
    "restored": ["restored", "back online", "rétabli"],
    "planned": [
        "planned",
        "scheduled",
        "maintenance",
        "night work",
        "is set for",
        "will",
        "may be",
    ],
    "ongoing": ["still", "stays", "remains", "goes on", "takes longer"],
    "started": [
        "interrupted",
        "outage",
        "cut",
        "coupé",
        "lost",
        "down",
        "shut",
        "no water",
        "no power",
    ],
}

# A place is a sequence of capitalised words after a preposition or, failing that, at the start of the text
# before a colon or 'is still'. In upper-case notices, only these stopwords mark where it ends.
_PLACE_STOPWORD_PATTERN = (
    "a|an|the|is|are|was|were|will|may|has|have|at|on|from|since|until|after|between|stays|remains|takes|depuis"
    "|today|tonight|tomorrow"
)
_PLACE_WORD_PATTERN = (
    rf"(?=\p{{Lu}})(?!(?i:{_PLACE_STOPWORD_PATTERN})(?!\p{{L}}))[\p{{L}}'-]{{2,}}+"
)
_PLACE_PATTERN = rf"({_PLACE_WORD_PATTERN}(?: {_PLACE_WORD_PATTERN})*+)"
_INLINE_PLACE_PATTERN = (
    rf" (?i:in|(?<!hope |expect )to|across|for|reached|[àÀ]) {_PLACE_PATTERN}"
)
_LEADING_PLACE_PATTERN = rf"\A{_PLACE_PATTERN}(?i:: | is still )"

# Matches the utility's reference number for an outage.
_TICKET_PATTERN = (
    r"(?i)\b(?:ref|ticket|job|fault|update|notice|dossier) #?([0-9]{3,})\b"
)

# A delay above this threshold is more likely an incorrect timestamp than a late delivery.
_MAX_PLAUSIBLE_DELAY_SECONDS = 7 * SECONDS_PER_UNIT["day"]


def extract_notice_details(messages: DataFrame, zone: str) -> DataFrame:
    """Extract each notice's ``utility``, ``stage``, ``place``, ``starts_at``, ``ends_at``, ``ticket`` and ``sent_at``.

    A notice is an inbound message, with or without an alert keyword, that mentions a utility or an outage, a
    stage, and at least one of a place, a ticket or a time. Missing fields are null. Local times are
    interpreted in ``zone``, and the time in a restoration notice is treated as the end of the outage.
    """
    message_timestamp = decode_timestamp("date_ns")
    is_plausible = seconds_between(message_timestamp, "received_at").between(
        0, _MAX_PLAUSIBLE_DELAY_SECONDS
    )
    parsed_times = F.col("written")
    sent_local = F.col("sent")
    is_restored = F.col("stage") == "restored"
    notices = (
        _find_notices(messages)
        .withColumn(
            "sent_at",
            F.when(is_plausible, message_timestamp).otherwise(F.col("received_at")),
        )
        .withColumn("sent", to_local_time("sent_at", zone))
        .withColumn(
            "start",
            resolve_start_time(parsed_times, sent_local, F.col("stage") == "planned"),
        )
        .withColumn("end", resolve_end_time(parsed_times, sent_local, F.col("start")))
    )
    return notices.select(
        *MESSAGE_KEY,
        "utility",
        "stage",
        "place",
        from_local_time(F.when(~is_restored, F.col("start")), zone).alias("starts_at"),
        from_local_time(
            F.coalesce(F.when(is_restored, F.col("start")), "end"), zone
        ).alias("ends_at"),
        "ticket",
        "sent_at",
    )


def _find_notices(messages: DataFrame) -> DataFrame:
    # Prefilter with a substring search to discard most messages before evaluating any regex.
    stage_keywords = [
        keyword for keywords in STAGE_KEYWORDS.values() for keyword in keywords
    ]
    candidates = deduplicate_messages(
        filter_inbound(messages).filter(
            bind_once(
                F.lower("text"), lambda text: _contains_any_phrase(text, stage_keywords)
            )
        )
    )
    normalized_text = F.array_join(F.split(F.lower("text"), r"\P{L}+"), " ")
    place = F.initcap(
        F.coalesce(
            regexp_extract_or_null("text", _INLINE_PLACE_PATTERN),
            regexp_extract_or_null("text", _LEADING_PLACE_PATTERN),
        )
    )
    first_detail = F.expr(
        "coalesce(place, ticket, string(written.start_minute), string(written.end_minute))"
    )
    return (
        candidates.withColumn(
            "words", F.concat(F.lit(" "), normalized_text, F.lit(" "))
        )
        .withColumn(
            "utility", _explode_non_null(_first_matching_label(UTILITY_KEYWORDS))
        )
        .withColumn("stage", _explode_non_null(_first_matching_label(STAGE_KEYWORDS)))
        .withColumns(
            {
                "place": place,
                "ticket": regexp_extract_or_null("text", _TICKET_PATTERN),
                "written": extract_times("text"),
            }
        )
        .withColumn("stated", _explode_non_null(first_detail))
    )


def _explode_non_null(value: Column) -> Column:
    """Return ``value``, dropping rows where it is null. Unlike a filter, this evaluates the expression only once."""
    return F.explode(F.array_compact(F.array(value)))


def _contains_any_phrase(text: Column, phrases: list[str]) -> Column:
    return F.exists(F.lit(phrases), lambda phrase: F.contains(text, phrase))


def _first_matching_label(keywords_by_label: Mapping[str, Sequence[str]]) -> Column:
    """Return the first label with a whole-word keyword match in the ``words`` column."""
    words = F.col("words")
    return F.coalesce(
        *(
            F.when(
                _contains_any_phrase(
                    words, [f" {keyword} " for keyword in keywords_by_label[label]]
                ),
                label,
            )
            for label in keywords_by_label
        )
    )
