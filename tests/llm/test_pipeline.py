from collections import Counter

import pytest

import corpus_pipeline
from fleetbell.llm.corpus import SCHEMAS, checkpoint
from tests.llm.support import (
    to_multiset,
    make_edge_case_documents,
    generate_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import Stopped


def write_tables(spark, corpus_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        table(spark, tables.get(name, []), SCHEMAS[name]).coalesce(2).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    clean_texts = {doc_id: generate_random_text(doc_id, 120) for doc_id in range(20)}
    uppercase_texts = {
        doc_id: generate_random_text(doc_id, 120).upper() for doc_id in range(20, 30)
    }
    # The email address is synthetic test data.
    invalid_texts = {
        30: "too short",
        31: None,
        32: clean_texts[0],
        33: f"{clean_texts[1]} more",
        34: f"{generate_random_text(34, 90)} {generate_random_text(99, 12)}",
    }
    texts = (
        clean_texts
        | uppercase_texts
        | invalid_texts
        | {35: f"{generate_random_text(35, 90)} ann@mail.example"}
    )
    corpus_dir = write_tables(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, None, "web", len(text or ""))
            for doc_id, text in [*texts.items(), (2, clean_texts[2])]
        ],
        labels=[(doc_id, int(doc_id in clean_texts), 0) for doc_id in range(5, 27)],
        benchmark=[(1, generate_random_text(99, 20))],
    )
    docs = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint(stage(spark, results[-1], corpus_dir)))

    doc_ids_by_stage = [
        sorted(row.doc_id for row in result.collect()) for result in results[1:]
    ]
    assert doc_ids_by_stage == [
        sorted([*clean_texts, 2, 32, 33, 34, 35]),
        [*clean_texts, 34, 35],
        *[[*clean_texts, 35]] * 3,
    ]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    expected = clean_texts | {35: f"{generate_random_text(35, 90)} [EMAIL]"}
    assert to_multiset(results[4], "doc_id", "text", "n_chars") == Counter(
        (i, t, len(t)) for i, t in expected.items()
    )
    assert to_multiset(corpus_pipeline.run(spark, corpus_dir)) == to_multiset(
        results[-1]
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [("quality", 7), ("near_duplicates", 1), ("decontamination", 0)],
)
def test_filter_stage_handles_edge_case_rows_in_isolation(
    spark, odd_docs, tmp_path, name, dropped
):
    filtered_df = dict(corpus_pipeline.STAGES)[name](
        spark, odd_docs, write_tables(spark, tmp_path)
    )
    assert filtered_df.count() == len(make_edge_case_documents()) - dropped


def test_handles_empty_tables_and_resumes_after_crash(
    spark, tmp_path, out_dir, monkeypatch
):
    def simulate_crash(*args):
        raise Stopped

    corpus_dir, (*upstream_stages, last_stage) = (
        write_tables(spark, tmp_path),
        corpus_pipeline.STAGES,
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*upstream_stages, (last_stage[0], simulate_crash)]
    )
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, corpus_dir, out_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, simulate_crash) for name, _ in upstream_stages), last_stage],
    )
    assert corpus_pipeline.run(spark, corpus_dir, out_dir).collect() == []
