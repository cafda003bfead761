"""Score texts with a context-tree-weighted byte model and a word unigram baseline.

Both scores are sums over a text's *keys*: its byte n-grams, or the 64-bit hashes of its words. Every key in the
corpus is counted and assigned a cost in a distributed table. The costs of the most frequent keys are broadcast and
summed map-side; the rest are joined. This covers every key, bounds the broadcast size and avoids shuffling hot keys.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbell.llm import blocks, context_trees
from fleetbell.llm.corpus import ColumnBatch, checkpoint, map_batches

DEPTH = 4
BROADCAST_ENTRIES = 500_000

_WORD, _GRAM = 0, 1
_MAX_BUFFERED_KEYS = 1 << 20
_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, training boolean, n_tokens bigint, n_bytes bigint, known bigint, word_sum double, gram_sum double, "
    "rare_words array<bigint>, rare_grams array<bigint>"
)


def score_documents(
    docs: DataFrame,
    training: Column,
    depth: int = DEPTH,
    broadcast_entries: int = BROADCAST_ENTRIES,
) -> DataFrame:
    """Score every document with models trained on the rows where ``training`` is true. ASCII letters are lowercased.

    Returns ``doc_id``, ``training`` and:

    - ``score``, the log10 probability of the text's bytes and an end marker under
      :mod:`fleetbell.llm.context_trees`, and ``bits_per_byte``, its code length per byte including that marker;
    - ``base_score``, the sum of ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over its words and an end token, where
      ``c`` is the token's training count, ``N`` the total count (``train_tokens``) and ``V`` the vocabulary size;
    - ``n_tokens``, and ``n_known``, the number of tokens with ``c > 0``.

    For a null or empty text, only the end marker is scored. Without training documents every byte costs eight bits.
    Texts are never truncated, and rows are not deduplicated. A null ``training`` is treated as false, extra columns
    are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        "doc_id", "text", F.coalesce(training, F.lit(False)).alias("training")
    )
    partial_counts = map_batches(
        texts,
        lambda batches: _count_keys(batches, depth),
        "kind int, key bigint, n_train bigint, n_all bigint",
    )
    counts = checkpoint(
        partial_counts.groupBy("kind", "key").agg(
            *(F.sum(n).alias(n) for n in ("n_train", "n_all"))
        )
    )

    words = counts.where(F.col("kind") == _WORD)
    ngrams = counts.where(F.col("kind") == _GRAM).select(
        F.col("key").alias("gram"), "n_train", "n_all"
    )
    costs = (
        words.select("key", "n_all", F.log10(F.col("n_train") + 0.5).alias("price")),
        checkpoint(
            context_trees.compute_code_lengths(ngrams, depth).toDF(
                "key", "n_all", "price"
            )
        ),
    )
    sums = _sum_costs(texts, costs, depth, broadcast_entries)

    n_end_tokens = texts.where("training").count()
    n_words, n_distinct = words.agg(
        F.sum("n_train"), F.count_if(F.col("n_train") > 0)
    ).first()
    train_tokens = (n_words or 0) + n_end_tokens
    vocab_size = n_distinct + bool(n_end_tokens)
    log_normalizer = math.log10(train_tokens + 0.5 * (vocab_size + 1))
    return sums.select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("known") + int(n_end_tokens > 0)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("word_sum")
            + math.log10(n_end_tokens + 0.5)
            - F.col("n_tokens") * log_normalizer
        ).alias("base_score"),
        (-math.log10(2) * F.col("gram_sum")).alias("score"),
        (F.col("gram_sum") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _keys(
    texts: pa.Array, depth: int
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return the id of each occurrence, the key of each id and the text bounds, first for words, then for n-grams."""
    lowercased = pc.ascii_lower(texts)
    words = blocks.split_words(lowercased)
    ngrams, bounds = blocks.encode_byte_ngrams(lowercased, depth, with_end=True)
    return [
        (words.ids, blocks.hash_byte_strings(words.vocabulary), words.bounds),
        (*blocks.factorize(ngrams), bounds),
    ]


def _count_keys(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[ColumnBatch]:
    """Yield partial key counts, pre-aggregated across blocks in a bounded buffer."""
    buffers = {_WORD: [], _GRAM: []}

    def flush(kind: int) -> ColumnBatch:
        keys, n_train, n_all = map(np.concatenate, zip(*buffers[kind]))
        buffers[kind].clear()
        ids, distinct = blocks.factorize(keys)
        sums = {"n_train": np.bincount(ids, n_train), "n_all": np.bincount(ids, n_all)}
        return {"kind": np.full(len(distinct), kind), "key": distinct, **sums}

    for block in blocks.iter_text_blocks(batches):
        for kind, (ids, keys, bounds) in enumerate(_keys(block["text"], depth)):
            is_training = np.repeat(np.asarray(block["training"]), np.diff(bounds))
            buffers[kind].append(
                (
                    keys,
                    np.bincount(ids[is_training], minlength=len(keys)),
                    np.bincount(ids),
                )
            )
            if sum(len(part[0]) for part in buffers[kind]) > _MAX_BUFFERED_KEYS:
                yield flush(kind)
    yield from (flush(kind) for kind in buffers if buffers[kind])


def _sum_costs(
    texts: DataFrame, costs: tuple[DataFrame, DataFrame], depth: int, max_entries: int
) -> DataFrame:
    """Sum the word costs and n-gram costs of each text. A word is in the vocabulary if its cost is positive."""
    frequent_costs = texts.sparkSession.sparkContext.broadcast(
        [_collect_frequent_costs(table, max_entries) for table in costs]
    )

    def sum_frequent_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for block in blocks.iter_text_blocks(batches):
            columns = {"doc_id": block["doc_id"], "training": block["training"]}
            for name, table, (ids, keys, bounds) in zip(
                ("word", "gram"), frequent_costs.value, _keys(block["text"], depth)
            ):
                cost = table.reindex(keys).to_numpy()[ids]
                rare_indices = np.flatnonzero(np.isnan(cost))
                cost[rare_indices] = 0
                columns[f"{name}_sum"] = blocks.sum_by_group(cost, bounds)
                columns[f"rare_{name}s"] = blocks.to_list_array(
                    keys[ids[rare_indices]], np.searchsorted(rare_indices, bounds)
                )
                if name == "word":
                    columns |= {
                        "n_tokens": np.diff(bounds) + 1,
                        "known": blocks.sum_by_group(cost > 0, bounds),
                    }
                else:
                    columns["n_bytes"] = np.diff(bounds)
            yield columns

    sums = map_batches(texts, sum_frequent_costs, _PARTIAL_SCORES_SCHEMA).withColumn(
        "row", F.monotonically_increasing_id()
    )
    sums = checkpoint(sums)

    def join_rare_costs(keys_col: str, table: DataFrame) -> DataFrame:
        return sums.select("row", F.explode(keys_col).alias("key")).join(table, "key")

    cost = F.col("price")
    rare_costs = join_rare_costs("rare_words", costs[_WORD]).select(
        "row", (cost > 0).cast("bigint"), cost, F.lit(0.0)
    )
    rare_costs = rare_costs.union(
        join_rare_costs("rare_grams", costs[_GRAM]).select(
            "row", F.lit(0), F.lit(0.0), cost
        )
    )
    sum_cols = ("known", "word_sum", "gram_sum")
    rare_sums = (
        rare_costs.toDF("row", *sum_cols)
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in sum_cols))
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)) for name in sum_cols
    }
    return sums.join(rare_sums, "row", "left").withColumns(totals)


def _collect_frequent_costs(costs: DataFrame, max_entries: int) -> pd.Series:
    """Collect the costs of up to ``max_entries`` most frequent keys. A histogram finds the cutoff without a global sort."""
    bucket = F.floor(8 * F.log2("n_all"))
    histogram = sorted(costs.groupBy(bucket).count().collect(), reverse=True)
    n_included = np.searchsorted(
        np.cumsum([size for _, size in histogram]), max_entries, "right"
    )
    cutoff = histogram[n_included][0] if n_included < len(histogram) else -1
    table = costs.where(bucket > cutoff).select("key", "price").toArrow()
    return pd.Series(table["price"].to_numpy(), table["key"].to_numpy())
