"""Language identification: pick the language whose compression model encodes a text in the fewest bits."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbell.llm import blocks, ppm
from fleetbell.llm.corpus import ColumnBatch, checkpoint, map_batches, with_text_metrics
from fleetbell.operators.joins import lookup_join

UNDETERMINED = "und"
ORDER = 4
MAX_TRAINING_BYTES = 16 << 20

_SAMPLE_STEPS = 128
_CHUNKS_PER_BUDGET = 16
_SHORT_TEXT_BYTES = 256
_MAX_CHARACTER_BYTES = 4


class LanguageTrees(NamedTuple):
    """One :mod:`fleetbell.llm.ppm` tree per language, over contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ppm.Tree]


def train_language_identifier(
    docs: DataFrame, order: int = ORDER, max_bytes: int = MAX_TRAINING_BYTES
) -> LanguageTrees:
    """Train one PPM tree per language on a bounded sample, ignoring rows without ``text`` or ``lang``.

    ``max_bytes`` is divided equally between languages. Each budget is filled with distinct texts in hash order,
    with long texts split into chunks first. Every language gets a tree; a ``ValueError`` is raised if ``max_bytes``
    is too small for that. A tree has at most one n-gram of each order per training byte, which bounds the size of
    the broadcast model.
    """
    labelled = docs.where("lang IS NOT NULL AND text != ''")
    n_languages = labelled.select("lang").distinct().count()
    byte_budget = max_bytes // max(n_languages, 1)
    if byte_budget < _MAX_CHARACTER_BYTES:
        raise ValueError(
            f"max_bytes={max_bytes} may not hold a character for each of {n_languages} languages"
        )
    chunks = labelled.select(
        "lang", F.explode(_split_into_chunks(F.col("text"), byte_budget)).alias("text")
    )
    hashed_chunks = chunks.withColumn("code", F.xxhash64("text"))
    sizes = checkpoint(
        hashed_chunks.select(
            "lang", "code", F.octet_length("text").alias("size")
        ).distinct()
    )
    lang_stats = checkpoint(
        sizes.groupBy("lang").agg(
            F.sum("size").alias("volume"), F.min("code").alias("first_code")
        )
    )
    # Bucket the start of each language's hash range and take as many buckets as fit. Only buckets are sorted.
    bucket = F.floor(
        (F.col("code") / 2.0**64 + 0.5)
        * F.col("volume")
        / (2 * byte_budget)
        * _SAMPLE_STEPS
    )
    # Give each language's first chunk its own bucket, which always fits the budget.
    bucket = F.when(F.col("code") == F.col("first_code"), -1).otherwise(bucket)
    candidates = (
        lookup_join(sizes, lang_stats, ["lang"])
        .withColumn("step", bucket)
        .where(F.col("step") < _SAMPLE_STEPS)
    )
    bucket_sizes = candidates.groupBy("lang", "step").agg(F.sum("size").alias("size"))
    running_totals = bucket_sizes.withColumn(
        "filled", F.sum("size").over(Window.partitionBy("lang").orderBy("step"))
    )
    sampled_buckets = running_totals.where(F.col("filled") <= byte_budget).select(
        "lang", "step"
    )
    sampled_keys = F.broadcast(
        candidates.join(sampled_buckets, ["lang", "step"], "left_semi").select(
            "lang", "code"
        )
    )
    sample = hashed_chunks.join(sampled_keys, ["lang", "code"], "left_semi").distinct()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for block in blocks.iter_text_blocks(batches):
            for lang in block["lang"].unique():
                ngrams, _ = blocks.encode_byte_ngrams(
                    pc.ascii_lower(block["text"].filter(pc.equal(block["lang"], lang))),
                    order,
                )
                ids, distinct = blocks.factorize(ngrams)
                yield {
                    "lang": pa.repeat(lang, len(distinct)),
                    "gram": distinct,
                    "n": np.bincount(ids),
                }

    partial_counts = map_batches(
        sample.sortWithinPartitions("lang"),
        count_ngrams,
        "lang string, gram bigint, n bigint",
    )
    counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .to_pandas()
        .groupby("lang")
    )
    trees = {
        lang: ppm.build_tree(group["gram"].to_numpy(), group["n"].to_numpy(), order)
        for lang, group in counts
    }
    return LanguageTrees(order, trees)


def identify_languages(docs: DataFrame, model: LanguageTrees) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score`` under equal priors, and its ``bits_per_byte``.

    ASCII letters are lowercased, and ties go to the language that sorts first. Texts that are null or contain no
    letters are ``UNDETERMINED`` with score 0 and null ``bits_per_byte``, as is every text if the model is empty.
    Texts are never truncated, and duplicate rows get the same result. Other columns may be null and are preserved
    unless an output column has the same name. Empty input returns no rows.
    """
    order = model.order
    languages = sorted(model.trees)
    broadcast_trees = docs.sparkSession.sparkContext.broadcast(
        [model.trees[lang] for lang in languages] or [[]]
    )

    def predict_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        for block in blocks.iter_text_blocks([batch], 2 * blocks.BLOCK_BYTES):
            ngrams, bounds = blocks.encode_byte_ngrams(
                pc.ascii_lower(block["text"]), order
            )
            ids, distinct = blocks.factorize(ngrams)
            bits = np.array(
                [
                    blocks.sum_by_group(
                        ppm.compute_code_lengths(tree, distinct)[ids], bounds
                    )
                    for tree in broadcast_trees.value
                ]
            )
            min_bits = bits.min(axis=0)
            is_identifiable = np.asarray(
                pc.match_substring_regex(block["text"], r"\pL")
            ) & bool(languages)
            yield {
                "lang_pred": pa.array([*languages, UNDETERMINED]).take(
                    np.where(is_identifiable, bits.argmin(axis=0), len(languages))
                ),
                "score": is_identifiable / np.exp2(min_bits - bits).sum(axis=0),
                "bits_per_byte": pa.array(
                    min_bits / np.maximum(np.diff(bounds), 1), mask=~is_identifiable
                ),
            }

    return with_text_metrics(
        docs, predict_batch, "lang_pred string, score double, bits_per_byte double"
    )


def _split_into_chunks(text: Column, byte_budget: int) -> Column:
    """Split a whole text into chunks that fit ``byte_budget``, each a small fraction of it unless the budget is tiny."""
    max_chunk_bytes = max(
        byte_budget // _CHUNKS_PER_BUDGET, min(byte_budget, _SHORT_TEXT_BYTES)
    )
    chunks = F.regexp_extract_all(
        text, F.lit(f"(?s).{{1,{max_chunk_bytes // _MAX_CHARACTER_BYTES}}}+"), 0
    )
    return F.when(F.octet_length(text) <= max_chunk_bytes, F.array(text)).otherwise(
        chunks
    )
