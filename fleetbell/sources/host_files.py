"""Parsers for text files collected from hosts: ledgers (one id per line), poll logs and update logs.

Each file is stored as a single row and parsed within that row, so none of these parsers requires a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbell.functions.columns import bind_once, regexp_extract_or_null
from fleetbell.functions.text import split_line_blocks
from fleetbell.operators.lines import explode_lines

_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Alert job log format: the line prefix, the UTC offset of its timestamps, and the messages to parse.
POLL_LINE_PATTERN = rf"\A\[({_TIMESTAMP_PATTERN}) IST\] "
POLL_MESSAGE_START = len("[yyyy-MM-dd HH:mm:ss IST] ") + 1
POLL_LOG_OFFSET = "+05:30"
POLL_STARTED = "Script started execution"
POLL_COMPLETED = "Script execution completed."
POLL_ERROR = "ERROR: "
POLL_TEXT_PREFIX = "Text: "
POLL_SENT = "Sent notification"
POLL_FOUND_PATTERN = r"\A(?:Found ([0-9]+) message\(s\)|No new messages)"

# Update job log format: a log line, the step start message, and the step failure message.
UPDATE_LINE_PATTERN = rf"(?s)\A({_TIMESTAMP_PATTERN}) - (.*)"
STEP_STARTED_PATTERN = r"(?s)\AStarting (.+)"
STEP_FAILED_PATTERN = r"(?s)\AError: (.+) failed with exit code ([0-9]{1,3})\z"


def find_empty_files(files: DataFrame, kind: str) -> DataFrame:
    """Return the files of the given kind whose content is null or empty."""
    return (
        _filter_by_kind(files, kind)
        .filter("file_text IS NULL OR file_text = ''")
        .drop("file_text")
    )


def ledger_lines(files: DataFrame) -> DataFrame:
    """Return the non-blank ledger lines with their parsed ``message_id``, which is null for malformed lines."""
    lines = explode_lines(
        _filter_by_kind(files, "ledger"), "file_text", "file_id", "store_id"
    )
    trimmed = F.btrim("line", F.lit(" \t\r"))
    message_id = F.when(trimmed.rlike(r"\A[0-9]+\z"), trimmed.try_cast("bigint"))
    return lines.filter(trimmed != "").withColumn("message_id", message_id)


def logged_polls(files: DataFrame) -> DataFrame:
    """Parse the alert job logs into one row per poll, with ``status`` 'completed', 'error' or 'cut_off'.

    Logged message text can span multiple lines, so only lines with a valid timestamp are treated as log entries.
    """
    blocks = split_line_blocks(
        "file_text",
        lambda line: line.endswith(POLL_STARTED)
        & (_parse_poll_message(line) == POLL_STARTED),
    )
    polls = _filter_by_kind(files, "poll_log").select(
        "file_id", "store_id", F.inline(blocks)
    )
    with_messages = polls.withColumn(
        "said", F.array_compact(F.transform("body", _parse_poll_message))
    )
    parsed = with_messages.withColumns(
        {
            "failure": F.get(
                F.filter("said", lambda message: message.startswith(POLL_ERROR)), 0
            ),
            "result": F.get(
                F.filter("said", lambda message: message.rlike(POLL_FOUND_PATTERN)), 0
            ),
        }
    )
    status = F.when(F.isnotnull("failure"), "error").when(
        F.array_contains("said", POLL_COMPLETED), "completed"
    )
    found_count = F.coalesce(
        regexp_extract_or_null("result", POLL_FOUND_PATTERN), F.lit("0")
    ).try_cast("bigint")
    return parsed.select(
        "file_id",
        "line_no",
        "store_id",
        _parse_poll_timestamp("head").alias("polled_at"),
        status.otherwise("cut_off").alias("status"),
        F.substr("failure", F.lit(len(POLL_ERROR) + 1)).alias("error"),
        F.when(F.isnotnull("result"), found_count).alias("found"),
        F.size(F.filter("said", lambda message: message.startswith(POLL_SENT)))
        .cast("bigint")
        .alias("sent"),
    )


def parse_logged_alerts(files: DataFrame) -> DataFrame:
    """Return ``(store_id, logged_at, text)`` for each message text that the alert job logged as sent."""

    def filter_sent_entries(entries: Column) -> Column:
        def is_sent(entry: Column, index: Column) -> Column:
            next_message = _parse_poll_message(F.get(entries, index + 1)["head"])
            return _parse_poll_message(entry["head"]).startswith(
                POLL_TEXT_PREFIX
            ) & next_message.startswith(POLL_SENT)

        return F.filter(entries, is_sent)

    log_entries = split_line_blocks(
        "file_text", lambda line: F.isnotnull(_parse_poll_message(line))
    )
    non_empty_entries = F.filter(
        log_entries, lambda entry: _parse_poll_message(entry["head"]) != ""
    )
    alerts = _filter_by_kind(files, "poll_log").select(
        "store_id", F.inline(bind_once(non_empty_entries, filter_sent_entries))
    )
    text = F.concat_ws(
        "\n",
        F.substr("head", F.lit(POLL_MESSAGE_START + len(POLL_TEXT_PREFIX))),
        "body",
    )
    return alerts.select(
        "store_id", _parse_poll_timestamp("head").alias("logged_at"), text.alias("text")
    )


def logged_steps(files: DataFrame) -> DataFrame:
    """Parse the update job logs into one row per step. Killed steps have a null end time and exit code.

    ``closed`` is true if a later timestamped line ends the output. ``torn_line`` flags a possibly truncated last line.
    """
    blocks = split_line_blocks(
        "file_text", lambda line: line.rlike(UPDATE_LINE_PATTERN)
    )
    ends_mid_line = (~F.col("file_text").endswith("\n")).alias("ends_in_line")
    entries = _filter_by_kind(files, "update_log").select(
        "file_id", "store_id", ends_mid_line, blocks.alias("blocks")
    )
    entries = entries.select("file_id", "store_id", "ends_in_line", F.inline("blocks"))
    steps = entries.withColumns(
        {
            "step": regexp_extract_or_null(
                regexp_extract_or_null("head", UPDATE_LINE_PATTERN, 2),
                STEP_STARTED_PATTERN,
            ),
            "closing": regexp_extract_or_null("next_head", UPDATE_LINE_PATTERN, 2),
        }
    ).filter("step IS NOT NULL")
    succeeded = F.col("closing") == F.concat("step", F.lit(" successful"))
    failed = regexp_extract_or_null("closing", STEP_FAILED_PATTERN, 1) == F.col("step")
    exit_code = F.when(succeeded, 0).when(
        failed, regexp_extract_or_null("closing", STEP_FAILED_PATTERN, 2).cast("int")
    )
    return steps.withColumn("exit_code", exit_code).select(
        "file_id",
        "line_no",
        "store_id",
        "step",
        regexp_extract_or_null("head", UPDATE_LINE_PATTERN).alias("started_local"),
        F.when(
            F.isnotnull("exit_code"),
            regexp_extract_or_null("next_head", UPDATE_LINE_PATTERN),
        ).alias("ended_local"),
        "exit_code",
        F.array_join("body", "\n").alias("output"),
        F.isnotnull("next_head").alias("closed"),
        (F.isnull("next_head") & F.col("ends_in_line")).alias("torn_line"),
    )


def _filter_by_kind(files: DataFrame, kind: str) -> DataFrame:
    return files.filter(F.col("kind") == kind)


def _parse_poll_timestamp(line: str) -> Column:
    return F.concat(
        regexp_extract_or_null(line, POLL_LINE_PATTERN), F.lit(POLL_LOG_OFFSET)
    ).cast("timestamp")


def _parse_poll_message(line: Column) -> Column:
    timestamp = F.regexp_extract(line, POLL_LINE_PATTERN, 1).try_cast("timestamp_ntz")
    return F.when(F.isnotnull(timestamp), F.substr(line, F.lit(POLL_MESSAGE_START)))
