"""Reports that run each corpus operator on its full table with the standard settings, with one row per input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbell.llm.corpus import in_fold, read_corpus_table, text_or_empty
from fleetbell.llm.decontamination import find_contamination
from fleetbell.llm.language import identify_languages, train_language_identifier
from fleetbell.llm.language_model import score_documents
from fleetbell.llm.packing import chunk_documents, assign_chunks_to_sequences
from fleetbell.llm.phrase_index import PhraseIndex
from fleetbell.llm.privacy import IDENTIFIER_PATTERNS, find_personal_data
from fleetbell.llm.quality import evaluate_quality, learn_quality_rules
from fleetbell.llm.similarity import near_duplicate_groups
from fleetbell.llm.tokens import count_tokens
from fleetbell.llm.toxicity import learn_lexicon, score_toxicity
from fleetbell.llm.urls import UrlRule, evaluate_urls

TOKEN_LIMIT = 512
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
DUPLICATE_SHINGLE_WORDS = 4
DUPLICATE_SIMILARITY = 0.85


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    return count_tokens(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``, falling back to the host link graph."""
    return evaluate_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it is kept, and the learned rule that rejects it, if any."""
    docs = read_corpus_table(spark, data_dir, "documents")
    evaluated_docs = evaluate_quality(
        docs, learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_docs.select(
        "doc_id", *metric_columns, "base_failed", "kept", "rule"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Chunk ``docs`` and assign the chunks to sequences, replacing each chunk's token ids with a checksum."""
    return assign_chunks_to_sequences(
        chunk_documents(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of those spans, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the ids from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(4, 2)
    )
    predictions = identify_languages(
        docs, train_language_identifier(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by the group's minimum document id."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, DUPLICATE_SHINGLE_WORDS, DUPLICATE_SIMILARITY)
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and the number of items matched."""
    index = PhraseIndex.build(read_corpus_table(spark, data_dir, "documents"))
    return find_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a fifth of the ids when learning the lexicon."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    lexicon = learn_lexicon(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, lexicon).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "toxic_terms"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on the corpus with a fifth of the ids held out."""
    scored_docs = score_documents(
        read_corpus_table(spark, data_dir, "documents"), training=~in_fold(5, 1)
    )
    metric_columns = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return scored_docs.select(
        "doc_id", (~F.col("training")).alias("held_out"), *metric_columns
    )


REPORTS = (
    token_counts,
    url_verdicts,
    quality_verdicts,
    packed_pieces,
    personal_data_spans,
    predicted_languages,
    near_duplicate_components,
    benchmark_overlap,
    toxicity_scores,
    language_model_scores,
)
