"""Test each report job on a small sample dataset against manually calculated expected rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from fleetbell.catalog import all_jobs
from tests.support import (
    DAY,
    HOUR,
    WEBHOOK_URL,
    at,
    make_edge_case_inbox,
    message,
    poll_log,
    collect_sorted_rows,
    step,
    store,
    make_upgrade_output,
    write_tables,
)

TODAY = date(2024, 1, 31)
TOMORROW = date(2024, 2, 1)
GOOD = ["Script execution completed."]
BAD = ["ERROR: no access"]


def upgrade(run_id, *package_lines, rest="", **kwargs):
    return step(run_id, make_upgrade_output(*package_lines) + rest, **kwargs)


def posts(*attempts):
    return [
        (attempt_id, *alert_key, at(sent_offset), status)
        for attempt_id, (*alert_key, sent_offset, status) in enumerate(attempts)
    ]


# Message 1 is superseded by 2 before the same poll, 3 arrives too late, 4 has no date, and 5 alerts in a later poll.
POLLING_TABLES = {
    "messages": [
        *[message(1, 60), message(2, 400)] * 2,
        message(3, -2 * HOUR, received=500),
        message(4, None, received=0),
        message(5, 1_800),
    ],
    "handles": [(1, 1, "grid")],
}
VERSION_TABLES = {
    "command_runs": [
        *[upgrade(1, "a 1 -> 2")] * 2,
        upgrade(2, "a 1 -> 2", started=HOUR),
        upgrade(3, "a 3 -> 4", started=DAY),
        upgrade(4, "a 1 -> 2", started=DAY + 5, store=2),
        upgrade(5, "a 2 -> 9", started=2 * DAY, store=2, exit_code=1),
    ]
}
BASKET_TABLES = {
    "command_runs": [
        upgrade(run_id, *(f"{package} 1 -> 2" for package in packages))
        for run_id, packages in enumerate(
            ["ab", "ab", "abz", "bc", "bc", "bcz", "z", "y"]
        )
    ]
}
ADDRESS_VARIANT_TABLES = {
    "messages": [
        message(message_id, 0, handle=handle_id)
        for message_id, handle_id in enumerate([1, 1, 2, 3, 4])
    ],
    "handles": [(1, 1, "+15551230001"), (1, 2, "5551230001"), (1, 3, "grid")],
}

EXAMPLES = {
    "poll_summary": (
        make_edge_case_inbox() | {"stores": [store(1), store(2)]},
        [
            (1, 7, "Found 7 message(s) matching keywords in the last 1 hour"),
            (
                2,
                0,
                "No new messages containing any of the keywords found in the last 1 hour",
            ),
        ],
    ),
    "messages_with_senders": (
        {
            "messages": [
                message(1, 0.9),
                message(2, None, received=0, handle=0),
                message(1, 0, store=2),
            ],
            "chat_message_join": [(1, 7, 2), (1, 7, 2), (1, 8, 2)],
            "chats": [(1, 7, "chat7")],
            "handles": [(1, 1, "+15551230001")],
            "stores": [store(1, time_zone="Europe/Paris")],
        },
        [
            (1, 1, None, "+15551230001", "555-123-0001", at(0), "2024-01-31 01:00:00"),
            (1, 2, 7, "chat7", "chat7", None, None),
            (1, 2, 8, None, "", None, None),
            (2, 1, None, None, "", at(0), "2024-01-31 05:30:00"),
        ],
    ),
    "match_context": (
        {
            "messages": [
                message(1, 0, None),
                message(2, 0),
                message(3, 9, "ok", is_from_me=1),
                message(4, 5),
            ],
            "chat_message_join": [
                (1, 7, 1),
                (1, 7, 2),
                (1, 7, 2),
                (1, 7, 3),
                (1, 8, 2),
                (1, 8, 99),
            ],
        },
        [(1, 7, 2, 1, None, 3, "ok"), (1, 8, 2, None, None, None, None)],
    ),
    "upgrade_sections_lenient": (
        {
            "command_runs": [
                step(
                    1,
                    "Warning\n==> Upgrading 1 outdated package:\nnote\na 1 -> 2\nb 1 -> 2",
                )
            ]
        },
        [
            (1, 2, "==> Upgrading 1 outdated package:", "header", True),
            (1, 3, "note", "other", True),
            (1, 4, "a 1 -> 2", "item", True),
        ],
    ),
    "package_changes": (
        {
            "command_runs": [
                upgrade(
                    1, "a 1, 1.1 -> 2", "b 1 -> 2\r", rest="\nc 1 -> 2", exit_code=1
                )
            ]
            * 2
        },
        [
            (1, 2, 1, "a 1, 1.1 -> 2", "a", "1, 1.1", "2"),
            (1, 3, 1, "b 1 -> 2\r", None, None, None),
        ],
    ),
    "ledger_reconciliation": (
        {
            "ledger": [(1, 1), (1, 3), (1, 6), (1, 6)],
            "delivery_attempts": 2
            * posts(
                (1, 2, 0, 200),
                (1, 2, 1, 299),
                (1, 3, 0, None),
                (1, 4, 0, 204),
                (1, 5, 0, 300),
                (1, 6, 0, 200),
            ),
        },
        [
            (1, 1, 0, 0, True, "never_posted"),
            (1, 2, 2, 2, False, "doubled"),
            (1, 3, 1, 0, True, "lost"),
            (1, 4, 1, 1, False, "unmarked"),
            (1, 5, 1, 0, False, "pending"),
        ],
    ),
    "webhook_outages": (
        {
            "stores": [store(1), store(2)],
            "delivery_attempts": posts(
                (1, 1, 0, 503),
                (2, 1, 1, None),
                (3, 1, 2, 200),
                (1, 1, 3, 404),
                (2, 2, 4, 200),
                (1, 3, 5, 500),
            ),
        },
        [(0, WEBHOOK_URL, at(0), at(3), 3, 2, at(4))],
    ),
    "message_link_audit": (
        {
            "messages": [
                message(1, 0),
                message(2, 0, handle=9),
                message(3, 0, handle=0),
            ],
            "chat_message_join": [(1, 7, 2), (1, 8, 2), (1, 8, 2), (2, 7, 1)],
            "chats": [(1, 7, "chat7")],
            "handles": [(1, 1, "grid")],
        },
        [(1, 3, 2, 1, 1, 1, 0, 1), (2, 0, 0, 0, 0, 0, 1, 1)],
    ),
    "poll_replay": (
        POLLING_TABLES,
        [
            (1, 2, "grid", at(1_800)),
            (1, 3, "grid", at(-1.5 * HOUR)),
            (1, 5, "grid", at(HOUR)),
        ],
    ),
    "alert_stream": (
        POLLING_TABLES,
        [(1, 2, "grid", at(1_800)), (1, 5, "grid", at(HOUR))],
    ),
    "missed_alerts": (
        POLLING_TABLES,
        [
            (1, 1, at(1_800), "superseded"),
            (1, 3, at(1_800), "too_late"),
            (1, 4, at(1_800), "no_date"),
        ],
    ),
    "poll_schedule_tuning": (
        {"messages": [message(1, 60), message(2, 400)]},
        [
            *((5, lookback, 2, 0, 0, 220.0) for lookback in (30, 60, 360, 1440)),
            *((15, lookback, 1, 1, 0, 500.0) for lookback in (30, 60, 360, 1440)),
            *((30, lookback, 1, 1, 0, 1400.0) for lookback in (30, 60, 360, 1440)),
            (60, 30, 0, 0, 2, None),
            *((60, lookback, 1, 1, 0, 3200.0) for lookback in (60, 360, 1440)),
        ],
    ),
    "poll_coverage_gaps": (
        {
            "host_files": [
                poll_log(1, {0: GOOD, HOUR: GOOD, 2 * HOUR: BAD, 4 * HOUR: GOOD})
            ],
            "messages": [
                message(1, HOUR),
                message(2, HOUR + 1),
                message(2, HOUR + 1),
                message(3, 3 * HOUR),
            ],
        },
        [(1, at(HOUR), at(3 * HOUR), 1)],
    ),
    "watched_upgrade_blackouts": (
        {
            "command_runs": [
                upgrade(1, "php 1 -> 2"),
                upgrade(2, "a 1 -> 2"),
                upgrade(3, "php 0 -> 1", started=-DAY - 1),
            ],
            "host_files": [
                poll_log(1, {0: GOOD, 10: BAD, 20: BAD, 2 * DAY: GOOD, 3 * DAY: BAD})
            ],
        },
        [(1, 1, at(0), at(2 * DAY), 2, 2 * DAY - 10)],
    ),
    "rule_validation": (
        {
            "stores": [
                store(1, keywords=["a ", None, "%%"]),
                store(2, webhook_url="", keywords=None),
                store(3, keywords=[None], lookback_value=2),
                store(4, lookback_value=None),
                store(5, lookback_unit="weeks"),
            ]
        },
        [
            (1, "1 hour", "a , %%", None, True),
            (2, "1 hour", "", "no_webhook", False),
            (3, "2 hours", "", "no_keywords", False),
            (4, None, "interrupted", "bad_value", False),
            (5, "1 week", "interrupted", "bad_unit", False),
        ],
    ),
    "rule_backtest": (
        {
            "stores": [store(1, keywords=["Power", "power", "p_wer%cut", "gas"])],
            "messages": [
                message(1, 5, "POWER\nwas cut"),
                message(2, 0, "power"),
                message(3, 9, "gas", is_from_me=1),
            ],
        },
        [
            (1, "gas", 0, 0, None),
            (1, "p_wer%cut", 1, 0, at(5)),
            (1, "power", 2, 1, at(5)),
        ],
    ),
    "keyword_hits_rollup": (
        {
            "messages": [
                message(1, 0, "Water supply interrupted"),
                message(1, 0, store=2, service=None),
            ]
        },
        [
            (0, None, None, None, 2, 2),
            (1, TODAY, None, None, 2, 2),
            (2, TODAY, "interrupted", None, 2, 2),
            (2, TODAY, "water supply", None, 1, 1),
            (3, TODAY, "interrupted", None, 1, 1),
            (3, TODAY, "interrupted", "SMS", 1, 1),
            (3, TODAY, "water supply", "SMS", 1, 1),
        ],
    ),
    "keyword_accuracy": (
        {
            "messages": [
                message(1, 0),
                message(2, 0, "water supply bill"),
                message(3, 0, None),
                message(4, 0),
            ],
            "message_labels": [(1, 1, 1), (1, 2, 0), (1, 3, 1), (1, 4, None)],
        },
        [
            ("any", 1, 1, 1, 0.5, 0.5),
            ("electricity supply", 0, 0, 2, None, 0.0),
            ("interrupted", 1, 0, 1, 1.0, 0.5),
            ("water supply", 0, 1, 2, 0.0, 0.0),
        ],
    ),
    "frequent_templates_approx": (
        {
            "messages": [
                message(1, 0, " Line 12\tinterrupted"),
                message(2, 0, "line 7 INTERRUPTED"),
                message(3, 0),
            ]
            * 2
        },
        [("line # interrupted", 2), ("power interrupted", 1)],
    ),
    "restoration_times": (
        {
            "messages": [
                *(
                    message(message_id, sent_offset)
                    for message_id, sent_offset in enumerate([-2 * DAY, 0.5, 70])
                ),
                message(8, 10, "restored", handle=2),
                message(9, 60, "Water supply RESTORED"),
            ]
        },
        [(1, 0, 1, None, None), (1, 1, 1, 9, 59), (1, 2, 1, None, None)],
    ),
    "broadcast_notices": (
        {
            "messages": [
                message(1, 5, "line 1 interrupted"),
                message(2, 9, "line 2 interrupted"),
                message(1, 3, "Line 3 interrupted", store=2),
                message(2, DAY, "line 4 interrupted", store=2),
            ]
        },
        [(TODAY, "line # interrupted", 3, 2, at(3), at(9), "Line 3 interrupted")],
    ),
    "upgrade_duration_model": (
        {
            "command_runs": [
                (
                    duration_seconds,
                    "upgrade",
                    store_id,
                    at(0),
                    at(duration_seconds),
                    0,
                    make_upgrade_output(*["a 1 -> 2"] * package_count),
                )
                for store_id, package_count, duration_seconds in [
                    (1, 1, 9),
                    (1, 1, 11),
                    (1, 3, 13),
                    (1, 3, 15),
                    (2, 1, 5),
                ]
            ],
            "stores": [store(1, platform="arm")],
        },
        [(None, 1, None, None, None), ("arm", 4, 8.0, 2.0, 1.0)],
    ),
    "top_alert_senders": (
        ADDRESS_VARIANT_TABLES,
        [
            (1, 1, "+15551230001", 2, 0.4),
            (1, 2, None, 1, 0.2),
            (1, 3, "5551230001", 1, 0.2),
        ],
    ),
    "sender_spellings": (
        ADDRESS_VARIANT_TABLES,
        [(1, "555-123-0001", ["+15551230001", "5551230001"], 3)],
    ),
    "match_spikes": (
        {
            "messages": [
                message(1, -HOUR),
                *(message(2, store_id, store=store_id) for store_id in (1, 2, 3)),
            ],
            "handles": [(store_id, 1, "grid") for store_id in (1, 2, 3)],
        },
        [("grid", at(0), 3, 1 / 168)],
    ),
    "sender_identity_groups": (
        {
            "messages": [message(1, 0, store=store_id) for store_id in (1, 2, 3)],
            "chat_message_join": [(store_id, 7, 1) for store_id in (1, 2, 3)],
            "chats": [(1, 7, "b"), (2, 7, "a"), (3, 7, "chat9")],
            "handles": [(1, 1, "c"), (2, 1, "b"), (3, 1, "d")],
        },
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)],
    ),
    "command_lines": (
        {
            "command_runs": [
                step(1, "\n a\r\n\n"),
                step(1, "\n a\r\n\n"),
                step(2, "\n"),
                step(3, None),
            ]
        },
        [(1, "upgrade", 1, ""), (1, "upgrade", 2, " a\r"), (2, "upgrade", 1, "")],
    ),
    "step_outcomes": (
        {
            "command_runs": [
                step(1, "", name="update", exit_code=7),
                step(1, ""),
                step(1, "", name="cleanup", started=1, exit_code=None),
            ]
        },
        [
            (1, "cleanup", 1, "unfinished", None, None, True),
            (
                1,
                "update",
                1,
                "failed",
                "Error: update failed with exit code 7",
                60,
                False,
            ),
            (1, "upgrade", 1, "successful", "upgrade successful", 60, False),
        ],
    ),
    "step_failure_streaks": (
        {
            "command_runs": [
                step(run_id, "", started=run_id, exit_code=code)
                for run_id, code in enumerate([1, None, 2, 0, 3, 0, 4, 5])
            ]
        },
        [(1, "upgrade", 0, at(0), 2, 2, at(3)), (1, "upgrade", 6, at(6), 2, 5, None)],
    ),
    "failure_signatures": (
        {
            "command_runs": [
                step(1, "x\nError: code 12\nError: other", started=9, exit_code=1),
                step(2, "Error: code 3", store=2, exit_code=2),
                step(3, "error: lower case", exit_code=1),
                step(4, "Error: code 4"),
            ]
        },
        [
            ("upgrade", "", 1, 1, at(0), at(0), 3),
            ("upgrade", "Error: code #", 2, 2, at(0), at(9), 1),
        ],
    ),
    "missed_update_days": (
        # The second run is on 26 January in UTC, but on 27 January in the fallback time zone.
        {
            "command_runs": [
                step(1, "", started=-7 * DAY),
                step(2, "", started=-4 * DAY - HOUR),
            ]
        },
        [
            (1, date(2024, 1, 25), date(2024, 1, 26), 2, False),
            (1, date(2024, 1, 28), date(2024, 1, 30), 3, True),
        ],
    ),
    "announced_not_installed": (
        {
            "command_runs": [
                upgrade(
                    1,
                    "a 1 -> 2",
                    "b 1 -> 2",
                    "c 1 -> 2",
                    rest="\n/x/a/2: ok\n==> Upgrading b\n/c/20: ",
                )
            ]
        },
        [(1, 3, 1, "b", "2", 0, True), (1, 4, 1, "c", "2", 0, False)],
    ),
    "outdated_not_upgraded": (
        {
            "command_runs": [
                *(
                    step(
                        run_id,
                        "==> Outdated Packages\na\tab\nYou have 2",
                        name="update",
                        started=run_id,
                    )
                    for run_id in (1, 2, 3)
                ),
                step(1, "ab 1 -> 2"),
                step(2, "a 1 -> 2\nab 2 -> 3"),
            ]
        },
        [(1, "a", 2, 1, at(1))],
    ),
    "cleanup_space_freed": (
        {
            "command_runs": [
                step(
                    1,
                    "Removing: a (1,204 files, 1.5KB)\nRemoving: b (3B)\nRemoving: b (3B)\nRemoving: c",
                )
            ]
        },
        [(1, "upgrade", 4, 1, 1206, 1542.0)],
    ),
    "package_version_history": (
        VERSION_TABLES,
        [
            (1, "a", 1, "2", at(0), at(DAY), False),
            (1, "a", 2, "4", at(DAY), None, True),
            (2, "a", 1, "2", at(DAY + 5), None, False),
        ],
    ),
    "package_version_lag": (VERSION_TABLES, [(2, "a", "2", "4", 1, at(DAY))]),
    "package_rollout": (
        VERSION_TABLES,
        [
            ("a", "2", TODAY, 1, 1, 0.5),
            ("a", "2", TOMORROW, 1, 2, 1.0),
            ("a", "4", TOMORROW, 1, 1, 0.5),
        ],
    ),
    "version_upgrade_paths": (
        VERSION_TABLES,
        [
            ("a", "1", "2", 1, "2"),
            ("a", "2", "2", 0, None),
            ("a", "3", "2", None, None),
            ("a", "4", "2", None, None),
        ],
    ),
    "version_change_kinds": (
        {
            "command_runs": [
                upgrade(
                    1,
                    "a 9 -> 10",
                    "b 3, 1.2 -> 1.10",
                    "c 1 -> 1.0_1",
                    "d 2.1 -> 2",
                    "e 1.0 -> 1b",
                )
            ]
        },
        [
            ("a", "9", "10", "major", 1, 1),
            ("b", "3, 1.2", "1.10", "minor", 1, 1),
            ("c", "1", "1.0_1", "patch", 1, 1),
            ("d", "2.1", "2", "downgrade", 1, 1),
            ("e", "1.0", "1b", "other", 1, 1),
        ],
    ),
    "packages_upgraded_together": (
        BASKET_TABLES,
        [("a", "b", 3, 3, 6, 4 / 3), ("b", "c", 3, 6, 3, 4 / 3)],
    ),
    "package_upgrade_groups": (
        BASKET_TABLES,
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("y", "y", 1), ("z", "z", 1)],
    ),
    "machine_health_report": (
        {
            "stores": [store(1), store(2), store(3, keywords=[])],
            "host_files": [
                poll_log(store_id, {0: BAD, 10: GOOD, 20: BAD, 30: []})
                for store_id in (1, 2)
            ],
            "delivery_attempts": posts(
                (1, 1, 0, None),
                (1, 1, 5, 503),
                (2, 1, 0, 500),
                (2, 1, 0, 200),
                (9, 1, 0, 500),
            ),
            "command_runs": [
                step(1, ""),
                step(2, "", started=5, exit_code=None),
                step(3, "", started=9, exit_code=1),
            ],
        },
        [
            (1, None, at(10), 1, None, 2, at(0), 1, True),
            (2, None, None, 0, at(0), 0, None, 0, False),
            (3, "no_keywords", None, 0, None, 0, None, 0, True),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently and yield futures for their sorted rows, keyed by job name."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **EXAMPLES[name][0])
        for name in selected_jobs
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda job_name: collect_sorted_rows(
                    all_jobs()[job_name](spark, input_dirs[job_name])
                ),
                name,
            )
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(name, outcomes):
    assert outcomes[name].result() == EXAMPLES[name][1]
