"""Compare each job with its DuckDB reference query on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetbell.catalog import all_jobs
from fleetbell.defaults import OUTAGE_KEYWORDS
from fleetbell.operators.messages import find_matches
from fleetbell.operators.ordered import MIN_SLICE_ROWS_SETTING
from fleetbell.plans.sql import list_sql_jobs, build_sql_query
from fleetbell.sources.schemas import MESSAGE_KEY
from fleetbell.sources.tables import read_table
from tests.awkward_fleet import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    query_duckdb,
    collect_sorted_rows,
    settings,
    write_tables,
)

JOBS = all_jobs()
JOBS_WITHOUT_SQL = sorted(
    name for name in JOBS.keys() - set(list_sql_jobs()) if not name.endswith("_job")
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.001")
    tables = generate_edge_case_tables(seed=1) if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs concurrently, slicing even small groups, and yield their futures by job name.

    Auto-broadcast is disabled for the edge-case dataset so its joins are salted and pre-filtered as they are at scale.
    """
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    }
    join_conf = (
        {"spark.sql.autoBroadcastJoinThreshold": "-1"} if "awkward" in data_dir else {}
    )
    with settings(
        spark, {MIN_SLICE_ROWS_SETTING: "1", **join_conf}
    ), ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in sorted(selected_jobs)
        }


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_reference_sql(name, data_dir, results):
    assert_same_rows(
        results[name].result(), query_duckdb(data_dir, build_sql_query(name))
    )


def test_every_match_is_either_alerted_or_missed(spark, data_root):
    sample_dir = str(data_root / "sf0.001")
    alerted, missed = (
        collect_sorted_rows(JOBS[name](spark, sample_dir), *MESSAGE_KEY)
        for name in ("alert_stream", "missed_alerts")
    )
    matches_df = find_matches(
        read_table(spark, sample_dir, "messages"), OUTAGE_KEYWORDS
    )
    assert (
        alerted
        and missed
        and sorted(alerted + missed) == collect_sorted_rows(matches_df, *MESSAGE_KEY)
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_returns_no_rows_for_empty_input(name, spark, fleet):
    assert JOBS[name](spark, fleet()).collect() == []
