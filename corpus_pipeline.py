"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate, scrub PII, pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables, and
processes the full output of the previous stage. Every stage except the last preserves the columns of ``docs``,
including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetbell.llm.corpus import read_corpus_table
from fleetbell.llm.decontamination import drop_contaminated
from fleetbell.llm.privacy import sanitise
from fleetbell.llm.quality import drop_low_quality, learn_quality_rules
from fleetbell.llm.queries import build_packing_manifest
from fleetbell.llm.similarity import drop_near_duplicates
from fleetbell.storage import (
    batch_scratch,
    exists,
    write_parquet_atomically,
    create_scratch_dir,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, including those with null or empty text."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each group of exact or near duplicates (five-word shingles, similarity threshold 0.8).

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Scrub PII from the text and update ``n_chars``. No rows are dropped, and rows without PII are unchanged."""
    return sanitise(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences, returning one row per segment. Null or empty text yields only an end token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each output to Parquet as input for the next stage.

    If ``out_dir`` is set, outputs are saved there by stage name, and an interrupted run resumes after the last
    completed stage. A stage's intermediate tables are deleted as soon as its output is written.
    """
    out_dir = out_dir or create_scratch_dir(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not exists(spark, path := f"{out_dir}/{name}"):
            with batch_scratch(spark):
                write_parquet_atomically(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs
