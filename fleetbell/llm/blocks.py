"""Array helpers for the work inside a task, which goes through its texts in blocks of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 20
# This byte never occurs in UTF-8, so it can stand for what lies before and after a text.
PADDING_BYTE = 0xFF

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_mask(members: Iterable[int]) -> np.ndarray:
    """A table that tells for each byte value whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


NON_WHITESPACE = ~build_byte_mask(b" \t\n\v\f\r")


class TokenizedTexts(NamedTuple):
    """The words of a block of texts. Text ``i`` consists of ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray


def runs(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into consecutive runs that exceed ``limit`` in weight by their last item at most."""
    run_of_item = (np.cumsum(weights) - weights) // limit
    starts = np.flatnonzero(np.diff(run_of_item, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in blocks of about ``limit`` bytes of ``text``. No text is ever cut."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        for run in runs(sizes + 1, limit):
            yield batch[run]
            # Arrow would keep what the block has freed for as long as the worker lives.
            pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Batches that are sorted by an integer ``key``, cut anew so that no key is in two of them."""
    unfinished = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = keys.searchsorted(keys[-1])
        if last_group or unfinished and unfinished[0][key][0].as_py() != keys[0]:
            yield pa.concat_batches([*unfinished, batch[:last_group]])
            unfinished = []
        unfinished.append(batch[last_group:])
    if unfinished:
        yield pa.concat_batches(unfinished)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the bounds between the texts. A null text has no bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """``data`` as an array of byte strings, one from each start to the next."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def translate_bytes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``table[data]`` for a table of 256 one-byte values, without widening the bytes to indexes."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def dictionary_encode(pieces: pa.Array, bounds: np.ndarray) -> TokenizedTexts:
    """Give equal pieces equal ids."""
    encoded = pc.dictionary_encode(pieces)
    return TokenizedTexts(
        encoded.indices.to_numpy().astype(np.int64), encoded.dictionary, bounds
    )


def split_words(
    texts: pa.Array, alphabet: np.ndarray = NON_WHITESPACE
) -> TokenizedTexts:
    """The longest runs of bytes from ``alphabet`` in each text."""
    data, bounds = flatten_bytes(texts)
    inside = translate_bytes(data, alphabet)
    continues = np.append(False, inside)
    continues[bounds] = False
    first = inside & ~continues[:-1]
    pieces = split_bytes(data[inside], np.flatnonzero(first[inside]))
    return dictionary_encode(pieces, np.searchsorted(np.flatnonzero(first), bounds))


def hash_byte_strings(pieces: pa.Array) -> np.ndarray:
    """A 64-bit hash of each byte string."""
    hashes = map(xxhash.xxh3_64_intdigest, pieces.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(pieces)).view(np.int64)


def chain_hashes(earlier: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of sequences, from those of all but their last item and those of the last."""
    stirred = earlier.view(np.uint64) * _HASH_MULTIPLIER
    stirred ^= stirred >> np.uint64(29)
    return stirred.view(np.int64) + following


def encode_byte_ngrams(
    texts: pa.Array, depth: int, with_end: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``depth`` bytes before it as one integer, oldest byte highest; and the texts' bounds.

    ``OUTSIDE`` fills the context at the start of a text and, if ``with_end``, follows its last byte.
    """
    if not 0 <= depth <= 6:
        raise ValueError("the depth must be between 0 and 6 bytes")
    data, bounds = flatten_bytes(texts)
    if with_end:
        data = np.insert(data, bounds[1:], PADDING_BYTE)
        bounds = bounds + np.arange(len(bounds))
    grams = np.zeros((len(data), 8), np.uint8)
    grams[:, 0] = data
    for age in range(1, depth + 1):
        data = np.append(np.uint8(PADDING_BYTE), data)
        data[bounds] = PADDING_BYTE
        grams[:, age] = data = data[:-1]
    return grams.view("<i8").ravel(), bounds


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A dense id for each value, and the distinct values. The hash table starts small, to stay in the cache."""
    return pd.factorize(values, size_hint=min(len(values), 1 << 15))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """The bounds between consecutive groups of the given sizes."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """The group of each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_by_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each group, which does not depend on the groups around it."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def spread(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges from each start, of the given sizes, one after another."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """One Arrow list per group."""
    return pa.ListArray.from_arrays(np.asarray(bounds, np.int32), values)
