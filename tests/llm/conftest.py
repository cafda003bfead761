import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.support import (
    make_edge_case_documents,
    get_physical_plan,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return :func:`make_edge_case_documents` as a multi-file table, with extra columns that clash with internal ones."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    with_conflicting_columns(table(spark, make_edge_case_documents())).repartition(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def no_docs(spark):
    return table(spark, [])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every ``DataFrameWriter.parquet`` call during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans
