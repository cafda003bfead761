"""Parse the announced start and end times from the dates and times mentioned in a notice."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetbell.functions.columns import ColumnOrName, bind_once, regexp_extract_or_null

# Supported date formats: '2024-01-31', '31/01', '31 Jan', '31st January', 'January 31', 'today' or 'tomorrow'.
_MONTHS = "january february march april may june july august september october november december".split()
_MONTH_PATTERN = (
    "(?:" + "|".join(f"{name[:3]}(?:{name[3:]})?" for name in _MONTHS) + ")"
)
_DAY_OF_MONTH_PATTERN = "[0-9]{1,2}(?:st|nd|rd|th)?"
_DATE_PATTERN = (
    rf"(?:[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}}/[0-9]{{1,2}}(?:/[0-9]{{4}})?|{_DAY_OF_MONTH_PATTERN} {_MONTH_PATTERN}"
    rf"|{_MONTH_PATTERN} {_DAY_OF_MONTH_PATTERN}(?!:[0-9])|today|tonight|tomorrow|yesterday)\b"
)
# Supported time formats: '14:00', '2:00 PM' or '2pm'.
_TIME_PATTERN = r"(?<![0-9:])(?:(?:1[0-2]|0?[1-9])(?::[0-5][0-9])? ?[ap]\.?m\b|(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?![0-9]))"
# These prefixes mark an end time or the time of the next notice. Any other time is treated as a start time.
_END_PREFIX_PATTERN = r"(?:\b(?:until(?: about)?|till|by|to|and(?= [0-9])|estimate|reopen at) |(?<=[0-9m]) ?- ?)"
_NEXT_NOTICE_PREFIX_PATTERN = r"\bnext (?:update|word) (?:at )?"
_DATETIME_MENTION_PATTERN = rf"(?i)(?:{_END_PREFIX_PATTERN}|{_NEXT_NOTICE_PREFIX_PATTERN}|\b)(?:{_DATE_PATTERN},? (?:at )?)?{_TIME_PATTERN}(?: (?:on )?{_DATE_PATTERN})?|(?<= |\A){_DATE_PATTERN}"

_MINUTES_PER_DAY = 24 * 60
_PARSE_STATE_SCHEMA = "struct<day string, start_day string, start_minute int, end_day string, end_minute int>"


def extract_times(text: ColumnOrName) -> Column:
    """Extract the first start and last end time, each as a minute of day plus the last date seen at that point."""

    def merge_mention(state: Column, mention: Column) -> Column:
        day = F.coalesce(
            regexp_extract_or_null(mention, rf"(?<![0-9:])({_DATE_PATTERN})"),
            state["day"],
        )
        minute = _parse_minute_of_day(
            regexp_extract_or_null(mention, f"({_TIME_PATTERN})")
        )
        state_with_day = state.withField("day", day)
        return (
            F.when(mention.rlike(rf"\A{_NEXT_NOTICE_PREFIX_PATTERN}"), state)
            .when(
                mention.rlike(rf"\A(?:{_END_PREFIX_PATTERN}| ?-)"),
                state_with_day.withField("end_day", day).withField(
                    "end_minute", minute
                ),
            )
            .when(
                state["start_minute"].isNull(),
                state_with_day.withField("start_day", day).withField(
                    "start_minute", minute
                ),
            )
            .otherwise(state_with_day)
        )

    initial_state = F.expr("struct(NULL, NULL, NULL, NULL, NULL)").cast(
        _PARSE_STATE_SCHEMA
    )
    return F.aggregate(
        F.regexp_extract_all(F.lower(text), F.lit(_DATETIME_MENTION_PATTERN), 0),
        initial_state,
        merge_mention,
    )


def resolve_start_time(
    extracted_times: Column, sent_at: Column, is_planned: Column
) -> Column:
    """Resolve the start from :func:`extract_times` to a local timestamp, relative to ``sent_at``.

    If no date is given, planned work uses the next occurrence of that time and anything else uses the previous
    one. A one-hour grace period allows for delayed notices and clock skew.
    """
    day = F.coalesce(
        extracted_times["start_day"], F.when(is_planned, extracted_times["day"])
    )
    lookback_hours = F.when(is_planned, 1).otherwise(23)
    earliest = F.coalesce(
        _parse_day_start(day, sent_at),
        F.timestamp_add("HOUR", -lookback_hours, sent_at),
    )
    return _next_time_of_day(earliest, extracted_times["start_minute"])


def resolve_end_time(extracted_times: Column, sent_at: Column, start: Column) -> Column:
    """Resolve the end from :func:`extract_times` to its first occurrence at or after both its date and ``start``."""
    earliest = F.coalesce(start, F.timestamp_add("HOUR", F.lit(-1), sent_at))
    return _next_time_of_day(
        F.greatest(earliest, _parse_day_start(extracted_times["end_day"], sent_at)),
        extracted_times["end_minute"],
    )


def _parse_minute_of_day(time_text: Column) -> Column:
    hour = regexp_extract_or_null(time_text, "([0-9]+)").cast("int")
    hour = (
        F.when(time_text.contains("a"), hour % 12)
        .when(time_text.contains("p"), hour % 12 + 12)
        .otherwise(hour)
    )
    return hour * 60 + F.coalesce(
        regexp_extract_or_null(time_text, ":([0-9]+)").cast("int"), F.lit(0)
    )


def _parse_day_start(day: Column, sent_at: Column) -> Column:
    """Parse a date as midnight. With no year, use its first occurrence starting six months before ``sent_at``."""
    month_from_name = F.array_position(
        F.lit([name[:3] for name in _MONTHS]),
        F.left(regexp_extract_or_null(day, f"({_MONTH_PATTERN})"), F.lit(3)),
    )
    month = F.coalesce(
        regexp_extract_or_null(day, "/([0-9]+)").cast("bigint"), month_from_name
    )
    earliest = F.add_months(sent_at, -6)
    dash = F.lit("-")
    year = F.coalesce(
        regexp_extract_or_null(day, r"/([0-9]{4})\z").cast("int"), F.year(earliest)
    )
    base_year_date, next_year_date = (
        F.concat(
            year + offset, dash, month, dash, regexp_extract_or_null(day, "([0-9]+)")
        ).try_cast("date")
        for offset in (0, 1)
    )
    day_offset = (
        F.when(day.isin("today", "tonight"), 0)
        .when(day == "tomorrow", 1)
        .when(day == "yesterday", -1)
    )
    date = (
        F.when(day.isNull(), F.lit(None))
        .when(day_offset.isNotNull(), F.date_add(sent_at, day_offset))
        .when(day.contains("-"), day.try_cast("date"))
        .when(base_year_date >= earliest, base_year_date)
        .otherwise(next_year_date)
    )
    return date.cast("timestamp_ntz")


def _next_time_of_day(earliest: Column, minute_of_day: Column) -> Column:
    """Return the first local timestamp at ``minute_of_day``, at or after ``earliest`` truncated to the minute."""

    def next_occurrence(timestamp: Column) -> Column:
        start_minute = F.hour(timestamp) * 60 + F.minute(timestamp)
        midnight = timestamp.cast("date").cast("timestamp_ntz")
        return F.timestamp_add(
            "MINUTE",
            start_minute
            + F.pmod(minute_of_day - start_minute, F.lit(_MINUTES_PER_DAY)),
            midnight,
        )

    return F.when(minute_of_day.isNotNull(), bind_once(earliest, next_occurrence))
