"""Prediction by partial matching (PPM) over bytes, with static counts, escape method C and full exclusion.

A context that has seen ``n`` bytes, ``d`` of them distinct, assigns a byte seen ``c`` times the probability
``c / (n + d)``, and escapes to the next lower order with probability ``d / (n + d)``. Bytes that the higher-order
context would have predicted are excluded from ``n`` there. Below order 0, all remaining bytes are equally likely.

Since the counts are static, the exclusions depend only on the higher-order context and are precomputed into its
escape cost. N-grams are integers encoded by :func:`fleetbell.llm.blocks.encode_byte_ngrams`.
"""

import numpy as np
import pandas as pd

# One entry per order, starting at 0: the code length in bits of each observed n-gram and of each context's escape.
Tree = list[tuple[pd.Series, pd.Series]]


def build_tree(ngrams: np.ndarray, counts: np.ndarray, max_order: int) -> Tree:
    """Build the code length tables for every order from the counts of the highest-order n-grams."""
    tree, lower_order = [], None
    for order in range(max_order + 1):
        ngram_counts = pd.Series(counts).groupby(_last_bytes(ngrams, order + 1)).sum()
        suffixes = ngram_counts.index.to_numpy()
        contexts = suffixes >> 8
        n_distinct = ngram_counts.groupby(contexts).size()
        totals = ngram_counts.groupby(contexts).sum() + n_distinct
        if lower_order is None:
            remaining_mass = 1 - n_distinct / 256
        else:
            lower_counts, lower_totals = lower_order
            excluded_counts = (
                lower_counts.loc[_last_bytes(suffixes, order)].groupby(contexts).sum()
            )
            remaining_mass = (
                1
                - excluded_counts
                / lower_totals.loc[
                    _last_bytes(totals.index.to_numpy(), order - 1)
                ].to_numpy()
            )
        tree.append(
            (
                np.log2(totals.loc[contexts].to_numpy() / ngram_counts),
                np.log2(totals / n_distinct * remaining_mass),
            )
        )
        lower_order = ngram_counts, totals
    return tree


def compute_code_lengths(tree: Tree, ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte."""
    bits = np.zeros(len(ngrams))
    pending_idx = np.arange(len(ngrams))
    for order, (ngram_bits, escape_bits) in reversed(list(enumerate(tree))):
        suffixes = _last_bytes(ngrams[pending_idx], order + 1)
        match_idx = ngram_bits.index.get_indexer(suffixes)
        bits[pending_idx[match_idx >= 0]] += ngram_bits.to_numpy()[
            match_idx[match_idx >= 0]
        ]
        pending_idx = pending_idx[match_idx < 0]
        context_idx = escape_bits.index.get_indexer(suffixes[match_idx < 0] >> 8)
        bits[pending_idx[context_idx >= 0]] += escape_bits.to_numpy()[
            context_idx[context_idx >= 0]
        ]
    bits[pending_idx] += 8
    return bits


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)
