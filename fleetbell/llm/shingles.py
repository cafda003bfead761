"""Documents as sets of word shingles, each shingle represented by a 64-bit hash."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from fleetbell.llm import blocks
from fleetbell.llm.corpus import ColumnBatch, map_batches, row_key


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return ``(doc_id, row_key, digest, size, shingles)`` per document. Equal sets share a 128-bit ``digest``.

    Text is split on ASCII whitespace, with A to Z lower-cased. Its set holds every n-gram of ``shingle_size`` words;
    a shorter text is one shingle, and one without words has none. ``shingles`` holds the sorted hashes that fall
    in the lowest ``sample_fraction`` of the hash range, so sampling is consistent across documents.
    """
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for block in blocks.iter_text_blocks(batches):
            shingle_sets = _build_sorted_shingle_sets(block["text"], shingle_size)
            samples = [
                hashes[: hashes.searchsorted(max_hash, "right")]
                for hashes in shingle_sets
            ]
            yield {
                "doc_id": block["doc_id"],
                "row_key": block["row_key"],
                "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
                "size": [len(hashes) for hashes in shingle_sets],
                "shingles": blocks.to_list_array(
                    np.concatenate(samples),
                    blocks.sizes_to_bounds([len(sample) for sample in samples]),
                ),
            }

    schema = (
        "doc_id bigint, row_key string, digest binary, size int, shingles array<bigint>"
    )
    return map_batches(
        docs.select("doc_id", row_key().alias("row_key"), "text"),
        compute_shingles,
        schema,
    )


def _build_sorted_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    words = blocks.split_words(pc.ascii_lower(texts))
    word_hashes = blocks.hash_byte_strings(words.vocabulary)[words.ids]
    # ngram_hashes[i] holds the hashes of all n-grams of i + 1 words.
    ngram_hashes = [word_hashes]
    for offset in range(1, shingle_size):
        ngram_hashes.append(
            blocks.chain_hashes(ngram_hashes[-1][:-1], word_hashes[offset:])
        )
    shingle_sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        offset = max(min(stop - start, shingle_size) - 1, 0)
        sorted_hashes = np.sort(ngram_hashes[offset][start : stop - offset])
        shingle_sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return shingle_sets
