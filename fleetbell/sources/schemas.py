"""Schemas and keys for the fleet tables.

A *store* is one host and its inbox. Message, chat and handle ids are unique only within
a ``store_id``. Exports may contain duplicates, but rows with the same key are identical.
"""

SCHEMAS = {
    "messages": (
        "store_id bigint, message_id bigint, handle_id bigint, service string, date_ns bigint,"
        " is_from_me int, text string, received_at timestamp"
    ),
    "chat_message_join": "store_id bigint, chat_id bigint, message_id bigint",
    "chats": "store_id bigint, chat_id bigint, chat_identifier string",
    "handles": "store_id bigint, handle_id bigint, uncanonicalized_id string",
    "stores": (
        "store_id bigint, host_name string, platform string, time_zone string, keywords array<string>,"
        " lookback_value int, lookback_unit string, webhook_url string"
    ),
    "ledger": "store_id bigint, message_id bigint",
    "delivery_attempts": (
        "attempt_id bigint, store_id bigint, message_id bigint, sent_at timestamp, http_status int"
    ),
    "search_requests": (
        "request_id bigint, store_id bigint, asked_at timestamp, keywords_csv string, lookback_text string"
    ),
    "message_labels": "store_id bigint, message_id bigint, is_outage int",
    "command_runs": (
        "run_id bigint, step string, store_id bigint, started_at timestamp, ended_at timestamp,"
        " exit_code int, output string"
    ),
    "store_snapshots": "snapshot_id bigint, store_id bigint, taken_at timestamp, file_bytes binary",
    "host_files": "file_id bigint, store_id bigint, kind string, collected_at timestamp, file_text string",
}

MESSAGE_KEY = ["store_id", "message_id"]
LINK_KEY = ["store_id", "chat_id", "message_id"]
CHAT_KEY = ["store_id", "chat_id"]
HANDLE_KEY = ["store_id", "handle_id"]
STEP_KEY = ["run_id", "step"]
INBOX_KEYS = {
    "messages": MESSAGE_KEY,
    "chat_message_join": LINK_KEY,
    "chats": CHAT_KEY,
    "handles": HANDLE_KEY,
}

# The steps of an update run, in execution order.
RUN_STEPS = ["update", "upgrade", "cleanup"]

# Partition column for message tables partitioned by UTC message date.
MESSAGE_DAY = "message_day"
