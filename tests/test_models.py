"""Test model quality on held-out data and field extraction from outage notices."""

import itertools
import json
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest

from fleetbell.plans.models import (
    match_topics,
    outage_notice_classifier,
    upgrade_failure_model,
)
from fleetbell.plans.outages import notice_details_extract, outage_calendar
from fleetbell.sources.schemas import MESSAGE_KEY
from fleetbell.sources.tables import read_runs, read_table
from tests.support import (
    DAY,
    HOUR,
    message,
    collect_sorted_rows,
    step,
    make_upgrade_output,
    collect_sorted_values,
)


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def read_quality_report(out_dir):
    paths = Path(out_dir).glob("*/*/quality/*.json")
    return [
        json.loads(line) for path in paths for line in path.read_text().splitlines()
    ]


def with_outage_labels(spark, data_dir, df):
    return df.join(
        read_table(spark, data_dir, "message_labels").filter("is_outage IS NOT NULL"),
        MESSAGE_KEY,
    )


def test_classifier_outperforms_keyword_baseline_on_holdout(spark, sample_dir, out_dir):
    scored_df = outage_notice_classifier(spark, sample_dir, out_dir)
    counts = Counter(
        collect_sorted_rows(
            with_outage_labels(spark, sample_dir, scored_df), "predicted", "is_outage"
        )
    )
    assert (
        2 * counts[True, 1] / (2 * counts[True, 1] + counts[True, 0] + counts[False, 1])
        >= 0.9
    )
    report = {row["method"]: row for row in read_quality_report(out_dir)}
    assert report["model"]["true_hits"] == counts[True, 1]
    assert all(
        report["model"][metric] > report["keywords"][metric]
        for metric in ("hit_precision", "hit_recall")
    )


def test_holdout_labels_do_not_leak_into_scores(spark, fleet):
    train = [
        message(n, -20 * DAY, "power cut" if n % 2 else "your bill") for n in range(20)
    ]
    holdout = [
        message(20, 0, "power cut"),
        message(21, 0, "power cut"),
        message(22, 0, "your bill"),
        message(23, 0, "😀"),
    ]
    messages = train + holdout + holdout + [message(24, 0, "")]
    labels = [(1, n, n % 2) for n in range(20)]
    scores = collect_sorted_rows(
        outage_notice_classifier(spark, fleet(messages=messages, message_labels=labels))
    )
    noisy_labels = labels + [(1, 20, 0), (1, 21, 0), (1, 22, 1)]
    assert (
        collect_sorted_rows(
            outage_notice_classifier(
                spark, fleet(messages=messages, message_labels=noisy_labels)
            )
        )
        == scores
    )
    assert [row[1] for row in scores] == [20, 21, 22, 23]
    assert scores[0][2] == scores[1][2] > scores[3][2] > scores[2][2]


def test_single_class_training_yields_constant_score(spark, fleet):
    messages = [
        message(1, -20 * DAY, "power cut"),
        message(2, 0, "power cut"),
        message(3, 0, "lunch"),
    ]
    data_dir = fleet(messages=messages, message_labels=[(1, 1, 1)])
    first_score, second_score = collect_sorted_values(
        outage_notice_classifier(spark, data_dir), "score"
    )
    assert 0 <= first_score == second_score <= 1


def test_failed_upgrades_have_higher_risk_scores(spark, sample_dir, out_dir):
    finished_df = (
        read_runs(spark, sample_dir)
        .filter("step = 'upgrade' AND exit_code IS NOT NULL")
        .distinct()
    )
    outcomes = collect_sorted_rows(
        upgrade_failure_model(spark, sample_dir, out_dir).join(finished_df, "run_id"),
        "risk",
        "exit_code",
    )
    failed, passed = (
        [risk for risk, code in outcomes if bool(code) == is_failure]
        for is_failure in (True, False)
    )
    roc_auc = sum(
        (pos > neg) + (pos == neg) / 2 for pos in failed for neg in passed
    ) / (len(failed) * len(passed))
    assert roc_auc >= 0.7
    assert read_quality_report(out_dir)[0]["roc_area"] == pytest.approx(
        roc_auc, abs=0.005
    )


def test_upgrade_outcome_does_not_leak_into_risk_score(spark, fleet):
    def make_run(run_id, package, day_offset, exit_code, output_suffix=""):
        return step(
            run_id,
            make_upgrade_output(f"{package} 1 -> 2") + output_suffix,
            started=day_offset * DAY,
            exit_code=exit_code,
        )

    train = [
        make_run(n, "brittle" if n % 2 else "solid", -20, n % 2) for n in range(20)
    ]
    holdout = [
        make_run(20, "brittle", 0, 0),
        make_run(21, "brittle", 0, 1, "\nError: x"),
    ]
    holdout += [make_run(22, "unseen", 0, None), make_run(23, "solid", 0, 1)]
    risks = dict(
        collect_sorted_rows(
            upgrade_failure_model(spark, fleet(command_runs=train + holdout))
        )
    )
    assert 1 > risks[20] == risks[21] > risks[22] > risks[23] > 0


def test_unsupervised_topics_separate_outages_from_bills_and_adverts(spark, sample_dir):
    labeled_rows = collect_sorted_rows(
        with_outage_labels(spark, sample_dir, match_topics(spark, sample_dir)),
        "topic_id",
        "kind",
        "is_outage",
    )
    label_counts = defaultdict(Counter)
    for topic_id, _, is_outage in labeled_rows:
        label_counts[topic_id][is_outage] += 1
    assert (
        sum(max(counts.values()) for counts in label_counts.values())
        / len(labeled_rows)
        >= 0.9
    )
    assert {kind for _, kind, _ in labeled_rows} >= {
        "planned_work",
        "fault",
        "all_clear",
        "bill",
        "advert",
    }


def test_handles_fewer_distinct_texts_than_topics(spark, fleet):
    texts = ["Water supply bill 12", "WATER SUPPLY BILL 7", "Water supply restored"]
    messages = [message(message_id, 0, text) for message_id, text in enumerate(texts)]
    topics_df = match_topics(spark, fleet(messages=messages + messages))
    assert collect_sorted_rows(topics_df, "message_id", "kind") == [
        (0, "bill"),
        (1, "bill"),
        (2, "all_clear"),
    ]


def test_rare_terms_separate_topics_in_large_vocabulary(spark, fleet):
    common_text = " ".join(
        map("".join, itertools.product("bcdfghjklmnpqrstvz", repeat=3))
    )
    texts = (
        [common_text] * 6 + ["vatten avstängt ikväll"] * 2 + ["ström bruten inatt"] * 2
    )
    messages = [
        message(message_id, 0, f"interrupted {text}")
        for message_id, text in enumerate(texts)
    ]
    topic_rows = collect_sorted_rows(
        match_topics(spark, fleet(messages=messages), topics=3),
        "message_id",
        "topic_id",
        "topic_terms",
    )
    assert len({topic_rows[message_id][1] for message_id in (0, 6, 8)}) == 3
    assert "vatten" in topic_rows[6][2] and "ström" in topic_rows[8][2]


def test_topic_kind_is_inferred_from_text(spark, fleet):
    expected_kinds = {
        "Scheduled maintenance: water supply will pause": "planned_work",
        "Feeder fault, electricity supply lost, crews sent": "fault",
        "Electricity supply restored, fault closed": "all_clear",
        "Water supply invoice ready": "bill",
        "Never be interrupted again: discount voucher": "advert",
        "Sorry, lunch interrupted our chat": "other",
    }
    topics_df = match_topics(
        spark,
        fleet(
            messages=[
                message(message_id, 0, text)
                for message_id, text in enumerate(expected_kinds)
            ]
        ),
    )
    assert collect_sorted_rows(topics_df, "message_id", "kind") == list(
        enumerate(expected_kinds.values())
    )


def local(text):
    return text and datetime.fromisoformat(f"2024-{text}").replace(
        tzinfo=ZoneInfo("Asia/Kolkata")
    )


# Synthetic notices, all sent on 31 January at 05:30 local time.
NOTICES = {
    "Planned work: power in Mill Lane will be off on 02/02 from 22:00 to 01:30.": (
        ("electricity", "planned", "Mill Lane", "02-02 22:00", "02-03 01:30")
    ),
    "WATER SUPPLY IN ÖSTRA QUAY WILL STOP ON 1 FEB, 09:00-11:15, FOR CLEANING.": (
        ("water", "planned", "Östra Quay", "02-01 09:00", "02-01 11:15")
    ),
    "Gas maintenance in Elmfield on 2024-02-29 between 8:00 and 12:00": (
        ("gas", "planned", "Elmfield", "02-29 08:00", "02-29 12:00")
    ),
    "Elmfield: water shut at 23:50.\r\nWe hope to reopen at 07:00.": (
        ("water", "started", "Elmfield", "01-30 23:50", "01-31 07:00")
    ),
    "Elmfield is still offline. Work should end by 02:00.": (
        "network",
        "ongoing",
        "Elmfield",
        None,
        "02-01 02:00",
    ),
    "The outage in Elmfield takes longer. Next update at 07:00.": (
        "unnamed",
        "ongoing",
        "Elmfield",
        None,
        None,
    ),
    "Power restored in Elmfield at 05:25. Ref 99:99": (
        "electricity",
        "restored",
        "Elmfield",
        None,
        "01-31 05:25",
    ),
    "Planned work: power in Upper North Old Mill Lane is off from 02/02 22:00 until 04/02 06:00.": (
        (
            "electricity",
            "planned",
            "Upper North Old Mill Lane",
            "02-02 22:00",
            "02-04 06:00",
        )
    ),
    "Water in Elmfield will stop on 2 Feb, 9:00-12:00, and on 3 Feb, 9:00-13:00.": (
        ("water", "planned", "Elmfield", "02-02 09:00", "02-03 13:00")
    ),
    "Water in Elmfield will be interrupted today from 09:00": (
        "water",
        "planned",
        "Elmfield",
        "01-31 09:00",
        None,
    ),
    "WATER IN ELMFIELD WILL BE OFF FROM 09:00 TOMORROW": (
        "water",
        "planned",
        "Elmfield",
        "02-01 09:00",
        None,
    ),
    "Water in Elmfield will be interrupted from 03:00": (
        "water",
        "planned",
        "Elmfield",
        "02-01 03:00",
        None,
    ),
    "Gas will be off on 2 February from 2:00 PM to 5:30 PM": (
        "gas",
        "planned",
        None,
        "02-02 14:00",
        "02-02 17:30",
    ),
    "Gas will be off 12am-12pm on February 3rd": (
        "gas",
        "planned",
        None,
        "02-03 00:00",
        "02-03 12:00",
    ),
    "PAY BILL 12 IN TIME FOR UNINTERRUPTED SERVICE.": None,
    "sorry, got interrupted in the garden at 10:00": None,
    None: None,
}


def test_extracts_utility_place_and_times_from_notices(spark, fleet):
    messages = [
        message(message_id, 0, text, received=3 * DAY)
        for message_id, text in enumerate(NOTICES)
    ]
    assert collect_sorted_rows(
        notice_details_extract(spark, fleet(messages=messages + messages)).drop(
            "ticket", "sent_at"
        )
    ) == [
        (1, message_id, *details[:3], *map(local, details[3:]))
        for message_id, details in enumerate(NOTICES.values())
        if details
    ]


def test_date_without_year_can_roll_over_to_next_year(spark, fleet):
    texts = [
        "Water in Elmfield will be off on 2 Jan from 10:00",
        "Water in Elmfield will be off 02/01, 10:00-12:00",
    ]
    messages = [
        message(n, -32 * DAY, text, store=store_id)
        for n, text in enumerate(texts)
        for store_id in (1, 2, 3)
    ]
    assert collect_sorted_rows(outage_calendar(spark, fleet(messages=messages))) == [
        (
            "water",
            "Elmfield",
            local("01-02 10:00"),
            local("01-02 12:00"),
            True,
            6,
            3,
            None,
            False,
        )
    ]


def test_update_and_restoration_notices_merge_into_matching_outage(spark, fleet):
    messages = [
        message(1, 0, "Broadband in Elmfield is interrupted. Ticket 874549."),
        message(
            2,
            -300 * DAY,
            "Broadband in Elmfield is interrupted. Ticket 874549.",
            received=60,
            store=2,
        ),
        message(3, HOUR, "The outage in Elmfield takes longer, until 09:00."),
        message(
            4, 2 * HOUR, "You are back online in Elmfield; service restored at 07:25."
        ),
        message(
            5, HOUR, "No water in Elmfield since 06:00. We hope to reopen at 08:00."
        ),
        message(6, 3 * HOUR, "Water in Elmfield stays off until 11:00."),
        message(7, DAY, "No water in Elmfield."),
    ]
    assert collect_sorted_rows(outage_calendar(spark, fleet(messages=messages))) == [
        (
            "network",
            "Elmfield",
            local("01-31 05:30"),
            local("01-31 07:25"),
            False,
            4,
            2,
            "874549",
            True,
        ),
        (
            "water",
            "Elmfield",
            local("01-31 06:00"),
            local("01-31 11:00"),
            False,
            2,
            1,
            None,
            False,
        ),
        ("water", "Elmfield", local("02-01 05:30"), None, False, 1, 1, None, False),
    ]


def test_each_ticketed_fault_in_sample_has_one_calendar_entry(spark, sample_dir):
    notices = notice_details_extract(spark, sample_dir).toArrow()
    entries = outage_calendar(spark, sample_dir).collect()
    ticketed_faults = {
        fault for fault in collect_sorted_rows(notices, "place", "ticket") if fault[1]
    }
    assert Counter(
        (entry.place, entry.ticket) for entry in entries if entry.ticket
    ) == Counter(ticketed_faults)
    assert len(ticketed_faults) > 500 and sum(
        entry.notices for entry in entries
    ) == len(notices)
    assert all(
        entry.starts_at and (entry.ends_at or not entry.restored) for entry in entries
    )


def test_notice_extraction_meets_precision_and_recall_thresholds(spark, sample_dir):
    label_counts = Counter(
        collect_sorted_values(
            with_outage_labels(
                spark, sample_dir, notice_details_extract(spark, sample_dir)
            ),
            "is_outage",
        )
    )
    received_df = (
        read_table(spark, sample_dir, "messages").filter("is_from_me = 0").distinct()
    )
    assert label_counts[1] / label_counts.total() >= 0.95
    assert (
        label_counts[1]
        / with_outage_labels(spark, sample_dir, received_df)
        .filter("is_outage = 1")
        .count()
        >= 0.9
    )
