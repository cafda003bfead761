"""Context-tree weighting over bytes, computed from counts as a Spark job.

Follows Willems, Shtarkov and Tjalkens, "The Context-Tree Weighting Method" (1995). A byte is decomposed into eight
binary decisions, and each of the 255 possible decisions has a tree over the preceding bytes. A node's weighted
probability is the mean of its Krichevsky-Trofimov (KT) estimate and the product of its children's weighted
probabilities. With the counts frozen, a node predicts by mixing its KT estimate with its child's prediction, in
proportion to those two terms.

The trees grow with the corpus, so they are never collected. Subtrees are sharded by the last two context bytes and
weighted on the executors; the alphabet bounds their size. The top two levels have at most 257 * 255 nodes and are
broadcast.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbell.llm import blocks
from fleetbell.llm.corpus import ColumnBatch, checkpoint, map_batches

_NODE_FIELDS = ("decision", "zeros", "ones", "log_weighted")
_SUBTREE_SCHEMA = (
    "last_byte int, grams array<struct<gram bigint, n_all bigint, chances array<double>>>, "
    "roots array<struct<decision bigint, zeros double, ones double, log_weighted double>>"
)


def compute_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Return ``(gram, n_all, bits)``: the code length of each n-gram's last byte, given ``depth`` context bytes.

    ``counts`` must have one ``(gram, n_train, n_all)`` row for every n-gram to be scored.
    """
    if not 2 <= depth <= 6:
        raise ValueError("the depth must be between 2 and 6 bytes")
    sharded = counts.withColumn("shard", F.shiftright("gram", 8).bitwiseAND(0xFFFF))
    partitioned = sharded.repartition("shard").sortWithinPartitions("shard", "gram")
    subtrees = checkpoint(
        map_batches(
            partitioned, partial(_compute_subtree_weights, depth=depth), _SUBTREE_SCHEMA
        )
    )

    roots = subtrees.select("last_byte", F.inline("roots")).groupBy(
        "last_byte", "decision"
    )
    # Sum as decimals so the result does not depend on row order.
    sums = (
        F.sum(F.col(name).cast("decimal(28, 9)")).cast("double")
        for name in _NODE_FIELDS[1:]
    )
    top_levels = counts.sparkSession.sparkContext.broadcast(
        _compute_top_level_weights(roots.agg(*sums).toArrow())
    )

    def mix_top_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            ngrams = batch["gram"].to_numpy()[:, None]
            decision, bit = _get_bit_decisions(ngrams, np.arange(8))
            probs = batch["chances"].flatten().to_numpy().reshape(-1, 8)
            for nodes, level in zip(
                (ngrams & 0xFF00 | decision, decision), top_levels.value
            ):
                probs = _mix_predictions(*level, nodes, bit, probs)
            yield {
                "gram": batch["gram"],
                "n_all": batch["n_all"],
                "bits": -np.log2(probs).sum(axis=1),
            }

    return map_batches(
        subtrees.select(F.inline("grams")),
        mix_top_levels,
        "gram bigint, n_all bigint, bits double",
    )


def _compute_subtree_weights(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[ColumnBatch]:
    """For each shard, yield every n-gram's eight bit probabilities at depth two, and the nodes at that depth."""
    for batch in blocks.rebatch_by_key(batches, "shard"):
        ngrams = batch["gram"].to_numpy()
        counts = batch["n_train"].to_numpy()
        probs, roots = np.zeros((len(ngrams), 8)), []
        for bit_index in range(8):
            decision, bit = _get_bit_decisions(ngrams, bit_index)
            # Aggregate bottom-up: each level is built from the one below, starting from the n-grams.
            keys, nodes = ngrams & ~0xFF | decision, np.arange(len(ngrams))
            zeros = counts * (1 - bit)
            ones = counts * bit
            log_weighted = None
            for level in range(depth, 1, -1):
                parents, keys = blocks.factorize(keys & ((1 << 8 * level + 8) - 1))
                nodes = parents[nodes]
                zeros = np.bincount(parents, zeros)
                ones = np.bincount(parents, ones)
                log_children = (
                    None if level == depth else np.bincount(parents, log_weighted)
                )
                log_weighted, kt_weight = _compute_node_weights(
                    zeros, ones, log_children
                )
                probs[:, bit_index] = _mix_predictions(
                    zeros, ones, kt_weight, nodes, bit, probs[:, bit_index]
                )
            roots.append((keys, zeros, ones, log_weighted))

        keys, *stats = map(np.concatenate, zip(*roots))
        order = np.argsort(keys)
        root_rows = pa.StructArray.from_arrays(
            [values[order] for values in (keys & 0xFF, *stats)], _NODE_FIELDS
        )
        ngram_probs = blocks.to_list_array(
            probs.ravel(), 8 * np.arange(len(ngrams) + 1)
        )
        ngram_rows = pa.StructArray.from_arrays(
            [batch["gram"], batch["n_all"], ngram_probs], ["gram", "n_all", "chances"]
        )
        shards, sizes = np.unique(batch["shard"].to_numpy(), return_counts=True)
        yield {
            "last_byte": shards & 0xFF,
            "grams": blocks.to_list_array(ngram_rows, blocks.sizes_to_bounds(sizes)),
            "roots": blocks.to_list_array(
                root_rows,
                blocks.sizes_to_bounds(np.unique(keys >> 8, return_counts=True)[1]),
            ),
        }


def _compute_top_level_weights(
    sums: pa.Table,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return ``(zeros, ones, kt_weight)`` for depth one (indexed by last byte and decision) and for depth zero."""
    last_byte, decision, *stats = (column.to_numpy() for column in sums.columns)
    zeros, ones, log_children = (
        np.bincount(last_byte << 8 | decision, values, 1 << 16) for values in stats
    )
    log_weighted, kt_weight = _compute_node_weights(zeros, ones, log_children)
    roots = [
        values.reshape(256, 256).sum(axis=0) for values in (zeros, ones, log_weighted)
    ]
    return [(zeros, ones, kt_weight), (*roots[:2], _compute_node_weights(*roots)[1])]


def _get_bit_decisions(
    ngrams: np.ndarray, bit_index: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the decision id (a leading 1, then the preceding bits) and value of the given bit of the last byte."""
    byte = ngrams & 0xFF
    return (byte | 0x100) >> (8 - bit_index), byte >> (7 - bit_index) & 1


def _compute_node_weights(
    zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's log weighted probability and the mixing weight of its KT estimate."""
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - 2 * math.lgamma(0.5)
    )
    if log_children is None:
        return log_kt, np.ones(len(zeros))
    log_sum = np.logaddexp(log_kt, log_children)
    return log_sum - math.log(2), np.exp(log_kt - log_sum)


def _mix_predictions(
    zeros: np.ndarray,
    ones: np.ndarray,
    kt_weight: np.ndarray,
    nodes: np.ndarray,
    bit: np.ndarray,
    child_probs: np.ndarray,
) -> np.ndarray:
    kt_estimate = (np.where(bit, ones[nodes], zeros[nodes]) + 0.5) / (
        zeros[nodes] + ones[nodes] + 1
    )
    return kt_weight[nodes] * kt_estimate + (1 - kt_weight[nodes]) * child_probs


def _log_gamma(values: np.ndarray) -> np.ndarray:
    ids, distinct = blocks.factorize(values)
    return np.fromiter(map(math.lgamma, distinct), float, len(distinct))[ids]
