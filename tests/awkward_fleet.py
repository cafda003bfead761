"""Generate a small random fleet with many ties, boundary times, duplicates and malformed values. All data is synthetic."""

import random

from tests.support import DAY, HOUR, at, date_ns, make_inbox_db_bytes, message

STORE_IDS = [1, 1, 1, 2, 3, 4, 5, 6]
TEXTS = [
    *(
        "Power INTERRUPTED",
        "uninterrupted films",
        "Water supply off, electricity supply too",
        "interrupted 12\t 3 ",
    ),
    *(
        "Interrupted 7 45",
        "water supply restored",
        "RESTORED",
        "water\nsupply",
        "water😀supply",
        "power\r\nis cut",
    ),
    *(
        "İnterrupted",
        "water ſupply",
        'interrupted "x"\\ `y`\n',
        "50 off a\\b (c)",
        "COUPÉ coupé",
        "ok",
        " ",
        "",
        None,
    ),
]
ADDRESSES = [
    *(
        "+15551230001",
        "5551230001",
        "15551230001",
        "555-123-0001",
        "++5551230001+",
        "POWERBOARD",
        "1234567é89",
    ),
    *("ÉLECTRICIT", "chat77", "a@example.org", "𝔞", "ｚ", "", None, None),
]
KEYWORDS = [
    *("interrupted", "SUPPLY", "water_supply", "power%cut", "50%"),
    *("a\\b", "(c)", " off ", "É", "%", "_", "", None),
]
PACKAGES = ["php", "phpunit", "PHP", "c++", "tap/tools/lib", "lib", "é"]
VERSIONS = [
    "1",
    "1.0",
    "1.0.1",
    "1.2",
    "01.02",
    "2",
    "1.0, 1.1",
    "9" * 25,
    "1" + "0" * 25,
    "head",
]
OTHER_LINES = [
    *(
        "Warning: old index",
        "",
        "note",
        "  1 -> 2",
        "a->b",
        "lib 1 -> 2\r",
        "lib 1 -> 2 -> 3",
        "Error: lock 12\r",
    ),
    *(
        "Error: no room",
        " Error: indented",
        "x\rError: hidden",
        "\x1b[1m==> Upgrading 1 outdated package:",
    ),
    *(
        "Removing: /a... (1,204 files, 16.5MB)",
        "Removing: /b (1 file, 3B)",
        "Removing: /c... (2GB)",
    ),
    *(
        "Removing: /d... (2KB)\r",
        "Removing: /e",
        "Removing: /f (3 files, 1.5kb)",
        "x\rRemoving: /g (1B)",
    ),
]
POLL_MESSAGES = [
    *(
        "Found 2 message(s) today",
        "No new messages at all",
        "Found some",
        "Sent notification for message:",
    ),
    *(
        "ERROR: no access",
        "ERROR: ",
        "error: lower case",
        "Script execution completed.\r",
        "Script started execution ",
    ),
]


def generate_edge_case_tables(seed):
    """Return generated rows for every table, keyed by table name."""
    dice = random.Random(seed)
    messages = [_random_message(dice, message_id) for message_id in range(1, 601)]
    message_keys = [(row["store_id"], row["message_id"]) for row in messages] + [
        (1, 999),
        (9, 1),
    ]
    dimension_keys = [
        (store_id, local_id) for store_id in set(STORE_IDS) for local_id in range(1, 5)
    ]
    return {
        "messages": _duplicate_and_shuffle(dice, messages),
        "chat_message_join": _duplicate_and_shuffle(
            dice,
            [(s, dice.randint(1, 5), m) for s, m in dice.choices(message_keys, k=700)],
        ),
        "chats": [(*key, dice.choice(ADDRESSES)) for key in dimension_keys],
        "handles": [(*key, dice.choice(ADDRESSES)) for key in dimension_keys],
        "stores": [
            _random_store(dice, store_id)
            for store_id in (1, 2, 3, 4, 5, *range(10, 40))
        ],
        "ledger": _duplicate_and_shuffle(dice, dice.sample(message_keys, 200)),
        "delivery_attempts": _duplicate_and_shuffle(
            dice,
            [
                _random_delivery_attempt(dice, n, dice.choice(messages[:150]))
                for n in range(300)
            ],
        ),
        "search_requests": [
            _random_request(dice, request_id) for request_id in range(80)
        ],
        "message_labels": [
            (*key, dice.choice([0, 1, 1, None]))
            for key in dice.sample(message_keys, 400)
        ],
        "command_runs": _duplicate_and_shuffle(
            dice,
            [row for run_id in range(200) for row in _random_run_steps(dice, run_id)],
        ),
        "store_snapshots": [
            (1, 1, at(0), make_inbox_db_bytes(messages[:40])),
            (2, 2, at(0), b"junk"),
        ],
        "host_files": [_random_host_file(dice, file_id) for file_id in range(45)],
    }


def _duplicate_and_shuffle(dice, rows):
    rows = rows + dice.choices(rows, k=len(rows) // 5)
    return dice.sample(rows, len(rows))


def _random_time_offset(dice):
    """Return an offset in seconds from the poll time, usually on or near a half-hour boundary."""
    days_ago = dice.choice([0, 0, 0, 0, 1, 2, 7, 30, 31])
    return (
        -days_ago * DAY
        - dice.randint(0, 8) * 1_800
        + dice.choice([0, 0, 0, -1, 1, -0.5, 0.5, -700])
    )


def _random_message(dice, message_id):
    received_offset = _random_time_offset(dice)
    sent_offset = received_offset - dice.choice(
        [0, 0, 0, 1, -1, 900, 1_800, HOUR, HOUR + 1, 2 * DAY, -DAY, -DAY - 1]
    )
    return message(
        message_id,
        received_offset,
        dice.choice(TEXTS),
        store=dice.choice(STORE_IDS),
        handle=dice.choice([None, 0, 1, 1, 1, 2, 3, 4, 5]),
        service=dice.choice(["SMS", "sms", None]),
        date_ns=dice.choice(
            [
                *[date_ns(sent_offset)] * 20,
                date_ns(sent_offset) + 1,
                None,
                0,
                -1_500_000_000,
                2**63 - 1,
                -(2**63),
            ]
        ),
        is_from_me=dice.choice([*[0] * 12, 1, 2, None]),
    )


def _random_store(dice, store_id):
    is_active = store_id in STORE_IDS
    units = ["hours", "Days", "MONTH", "years", "seconds"]
    return (
        store_id,
        "host",
        dice.choice(["arm", "x64", None]),
        dice.choice(
            [
                "America/Denver",
                "Asia/Kathmandu",
                "UTC",
                "Nowhere/Unset",
                "+05:00",
                "utc",
                "",
                None,
            ]
        ),
        (
            dice.choices(KEYWORDS, k=3)
            if is_active
            else dice.choice([None, [], [None], dice.choices(KEYWORDS, k=2)])
        ),
        dice.choice([0, 1, 1, 2, 2_000] if is_active else [1, 2, -1, None]),
        dice.choice(units if is_active else [*units, "hourss", "weeks", " day", None]),
        dice.choice(
            ["https://hooks.example/a", "https://hooks.example/revoked/b"] * 3
            + ["", None]
        ),
    )


def _random_delivery_attempt(dice, attempt_id, message_row):
    delay = at(dice.choice([-1, 0, 0.5, 90.9, HOUR, HOUR + 0.001])) - at(0)
    status = dice.choice([200, 299, 199, 300, 503, None])
    return (
        attempt_id,
        message_row["store_id"],
        message_row["message_id"],
        message_row["received_at"] + delay,
        status,
    )


def _random_request(dice, request_id):
    keywords = dice.choice([",", " ,\t"]).join(
        dice.choices(KEYWORDS[:-1], k=dice.randint(1, 3))
    )
    valid_intervals = [
        "1 hour",
        "90 minutes",
        " 2 DAYS\n",
        "1 month",
        "0 seconds",
        "00007 days",
        "99999 years",
    ]
    interval = dice.choice(
        valid_intervals * 3
        + ["1 week", "7days", "1  day", "123456 days", "-1 day", "", None]
    )
    return (
        request_id,
        dice.choice([*STORE_IDS, 9]),
        at(_random_time_offset(dice)),
        dice.choice([keywords] * 15 + [None]),
        interval,
    )


def _random_run_steps(dice, run_id):
    store_id = dice.choice(STORE_IDS)
    start_offset = _random_time_offset(dice)
    outputs = (
        _random_update_output(dice),
        _random_upgrade_output(dice),
        _random_lines(dice, [], OTHER_LINES),
    )
    for step, output in zip(("update", "upgrade", "cleanup"), outputs):
        start_offset += dice.choice([0, 0, 30])
        ended_at = dice.choice([at(start_offset + dice.uniform(-2, 500))] * 9 + [None])
        if dice.random() < 0.9:
            exit_code = dice.choice([0, 0, 0, 0, 1, -9, None])
            yield (
                run_id,
                step,
                store_id,
                at(start_offset),
                ended_at,
                exit_code,
                _maybe_corrupt_text(dice, output),
            )


def _maybe_corrupt_text(dice, text):
    return dice.choice([text] * 12 + [text + "\n\n", "\n", "", None])


def _random_lines(dice, leading_lines, pool):
    return "\n".join([*leading_lines, *dice.choices(pool, k=dice.randint(0, 8))])


def _random_update_output(dice):
    package_lines = [
        "  ".join(dice.sample(PACKAGES, 2)) + dice.choice(["", "\r", "\tlib"])
        for _ in range(5)
    ]
    return _random_lines(
        dice,
        ["==> Outdated Packages"],
        [*package_lines, "==> Outdated Casks", "==> New", "You have 2", ""],
    )


def _random_upgrade_output(dice):
    def random_header():
        count = dice.choice([0, 1, 2, 3, 3, "03", "9" * 20])
        return f"==> Upgrading {count} outdated package{dice.choice(['s:', ' -> '])}"

    changes = [(dice.choice(PACKAGES), *dice.choices(VERSIONS, k=2)) for _ in range(3)]
    change_lines = [f"{package} {old} -> {new}" for package, old, new in changes]
    leading_lines = [random_header(), *change_lines]
    if dice.random() < 0.4:
        leading_lines.insert(
            dice.randint(0, 3), dice.choice([random_header(), dice.choice(OTHER_LINES)])
        )
    progress_lines = [f"==> Upgrading {package}" for package, _, _ in changes]
    progress_lines += [
        f"ok /opt/{package}/{new}:{dice.choice(' x')} 3 files"
        for package, _, new in changes * 2
    ]
    return _random_lines(
        dice, leading_lines, [*progress_lines * 2, random_header(), *OTHER_LINES]
    )


def _random_host_file(dice, file_id):
    kind, generate_text = dice.choice(
        [
            ("ledger", _random_ledger_file),
            ("poll_log", _random_poll_log),
            ("update_log", _random_update_log),
        ]
    )
    return (
        file_id,
        dice.choice(STORE_IDS),
        kind,
        at(0),
        _maybe_corrupt_text(dice, generate_text(dice)),
    )


def _random_ledger_file(dice):
    ids = [
        "7",
        "007",
        " 12\r",
        "\t3",
        "",
        " ",
        "+4",
        "-5",
        "6.0",
        "1e3",
        "x",
        "٣",
        "1 2",
        "0" * 30 + "8",
    ]
    return _random_lines(dice, [], [*ids, str(2**63 - 1), str(2**63)])


def _random_poll_log(dice):
    lines = ["torn start"]
    for _ in range(dice.randint(1, 12)):
        timestamp = f"{at(_random_time_offset(dice) + 19_800):%Y-%m-%d %H:%M:%S}"
        timestamp = dice.choice(
            [timestamp] * 15 + ["2024-02-30 10:00:00", "2024-01-30 25:00:00"]
        )
        log_messages = [
            "Script started execution",
            *dice.sample(POLL_MESSAGES, dice.randint(0, 3)),
        ]
        log_messages += ["Script execution completed."] * dice.choice([0, 1, 1, 1])
        lines += [f"[{timestamp} IST] {text}" for text in log_messages]
        lines += dice.sample(["ERROR: quoted", "Script started execution"], 1)
    return "\n".join(lines)


def _random_update_log(dice):
    log_messages = [
        *(
            "Starting upgrade",
            "Starting upgrade",
            "Starting a.b (c)",
            "Starting ",
            "upgrade successful",
        ),
        *("a.b (c) successful", "Error: upgrade failed with exit code 127"),
        *("Error: upgrade failed with exit code 1270", "upgrade successful\r", ""),
    ]
    timestamped_lines = [
        f"2024-01-{dice.randint(10, 99)} 09:00:00 - {text}" for text in log_messages
    ]
    return "\n".join(dice.choices(timestamped_lines * 3 + OTHER_LINES[:8], k=40))
