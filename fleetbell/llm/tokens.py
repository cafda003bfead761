"""Map-side token counting and encoding using a two-tier pre-token cache.

A byte-level BPE tokenizer encodes each pre-token (a word, number or run of punctuation) independently, and
pre-tokens are highly repetitive. Frequent ones are encoded once and broadcast as a hash table.
Each worker encodes the rest on demand and stores them in a bounded cache.
"""

import itertools
import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbell.llm import blocks
from fleetbell.llm.corpus import ColumnBatch, with_text_metrics

TABLE_ENTRIES = 300_000
WARM_UP_BYTES = 32 << 20
CACHE_ENTRIES = 300_000
ID_BYTES = 4

# Returns one value per row for a batch of distinct ``(hash, piece)`` keys.
_LookupTier = Callable[[pa.RecordBatch], pa.Array]

_MAX_CACHED_PRE_TOKEN_BYTES = 48
_OTHER, _LETTER, _DIGIT, _MARK, _APOSTROPHE, _BLANK = range(6)
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[list(string.punctuation.encode())] = _MARK
_BYTE_CLASSES[ord("'")] = _APOSTROPHE
_BYTE_CLASSES[list(string.whitespace.encode())] = _BLANK
# Pairs of adjacent byte classes that always form a pre-token boundary, encoded as 8 * left + right.
_SPLIT_BOUNDARY_MASK = blocks.build_byte_mask(
    8 * left + right
    for left, right_classes in {
        _LETTER: (_DIGIT, _MARK, _APOSTROPHE, _BLANK),
        _DIGIT: (_LETTER, _MARK, _APOSTROPHE, _BLANK),
        _MARK: (_LETTER, _DIGIT, _BLANK),
        _APOSTROPHE: (_DIGIT, _BLANK),
    }.items()
    for right in right_classes
)
# Control bytes and space, plus the UTF-8 lead bytes of the other Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = blocks.build_byte_mask([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies map unprintable bytes to consecutive code points starting at U+0100.
_BYTE_TO_UNICODE = dict(
    zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], itertools.count(0x100))
)


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    table_entries: int = TABLE_ENTRIES,
    warm_up_bytes: int = WARM_UP_BYTES,
) -> DataFrame:
    """Add ``n_tokens``, exactly matching the tokenizer library's count for the full text. Null texts have no tokens.

    The tokenizer is a ``tokenizers`` .json or a ``sentencepiece`` .model file and only needs to exist on the
    driver. No tokens are added, truncated or padded. A special token within a text counts as one token.
    Duplicate rows and other columns are preserved; an existing ``n_tokens`` is replaced. Empty input returns no rows.
    ``table_entries`` and ``warm_up_bytes`` limit the broadcast table and its sample; see :class:`TokenLookup`.
    """
    lookup = TokenLookup(
        docs,
        tokenizer_path,
        len,
        pa.int32(),
        table_entries,
        warm_up_bytes=warm_up_bytes,
    )

    def count_batch_tokens(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        for block in blocks.iter_text_blocks([batch]):
            token_counts, offsets = lookup(block["text"])
            yield {"n_tokens": blocks.sum_by_group(token_counts.to_numpy(), offsets)}

    return with_text_metrics(docs, count_batch_tokens, "n_tokens bigint")


def packed_ids(ids: list[int]) -> bytes:
    """Pack token ids as unsigned 32-bit integers, little-endian to match Arrow buffers."""
    return array("I", ids).tobytes()


class Encoder:
    """Tokenizer wrapper that encodes text and finds split points that leave the encoding unchanged."""

    def __init__(self, suffix: str, content: bytes) -> None:
        self.cuts_texts = False
        if suffix == ".model":
            self._encode_text = sentencepiece.SentencePieceProcessor(
                model_proto=content, num_threads=1
            ).encode
            return
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.cuts_texts = (
            isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not any(
                t.lstrip
                or t.rstrip
                or t.single_word
                or _LATIN_WORD.fullmatch(t.content)
                for t in added_tokens
            )
        )
        self._specials = [token.content.encode() for token in added_tokens]
        self._merge = tokenizer.model.tokenize
        self._encode_text = lambda text: tokenizer.encode(
            text, add_special_tokens=False
        ).ids

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids for a piece. A Latin-script word is a single pre-token, so it skips pre-tokenization."""
        text = piece.decode()
        if self.cuts_texts and _LATIN_WORD.fullmatch(text):
            return [
                token.id
                for token in self._merge(
                    piece.decode("latin-1").translate(_BYTE_TO_UNICODE)
                )
            ]
        return self._encode_text(text)

    def pre_tokens(self, texts: pa.Array) -> blocks.TokenizedTexts:
        """Split texts at the pre-token boundaries that can be determined from ASCII alone.

        Around non-ASCII characters a piece may contain several pre-tokens, which the tokenizer splits using its own
        Unicode tables. If the tokenizer is not plain byte-level BPE, each text is a single piece.
        """
        data, offsets = blocks.flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_texts:
            byte_classes = blocks.translate_bytes(data, _BYTE_CLASSES)
            is_boundary[1:-1] = blocks.translate_bytes(
                8 * byte_classes[:-1] + byte_classes[1:], _SPLIT_BOUNDARY_MASK
            )
            is_boundary[:-2] |= (data[:-1] == ord(" ")) & ~blocks.translate_bytes(
                data[1:], _WHITESPACE_LEAD_BYTES
            )
            content = data.tobytes()
            for special_token in self._specials:
                start = -1
                while (start := content.find(special_token, start + 1)) >= 0:
                    is_boundary[max(start - 1, 0) : start + len(special_token)] = False
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1])
        return blocks.dictionary_encode(
            blocks.split_bytes(data, starts), np.searchsorted(starts, offsets)
        )


class _FlatHashTable:
    """A hash table of ``(hash, piece, value)``, stored in flat arrays to avoid several Python objects per entry."""

    def __init__(self, entries: pa.RecordBatch) -> None:
        index = pd.Index(entries["hash"].to_numpy())
        self.entries = (
            entries if index.is_unique else entries.filter(~index.duplicated())
        )
        self._index = index.unique()

    def get(self, keys: pa.RecordBatch, fallback: _LookupTier) -> pa.Array:
        """Return the values for ``keys``, using ``fallback`` for misses."""
        indices = self._index.get_indexer(keys["hash"].to_numpy())
        candidates = self.entries.take(pa.array(indices, mask=indices < 0))
        is_miss = pc.not_equal(candidates["piece"], keys["piece"]).fill_null(True)
        return pc.replace_with_mask(
            candidates["value"], is_miss, fallback(keys.filter(is_miss))
        )


class _WorkerCache:
    """Generational cache of up to ``capacity`` short pre-tokens. A full young generation replaces the old one."""

    def __init__(self, encode: _LookupTier, capacity: int) -> None:
        self._encode, self._half = encode, capacity // 2
        empty_keys = _with_hash_keys(pa.array([], pa.large_binary()))
        self._young = self._old = _FlatHashTable(
            empty_keys.append_column("value", encode(empty_keys))
        )

    def __call__(self, keys: pa.RecordBatch) -> pa.Array:
        return self._young.get(keys, self._admit)

    def _admit(self, keys: pa.RecordBatch) -> pa.Array:
        values = self._old.get(keys, self._encode)
        new_entries = keys.append_column("value", values).filter(
            _is_short(keys["piece"])
        )[: self._half]
        if len(self._young.entries) + len(new_entries) > self._half:
            self._old, self._young = self._young, _FlatHashTable(new_entries)
        else:
            self._young = _FlatHashTable(
                pa.concat_batches([self._young.entries, new_entries])
            )
        return values


class TokenLookup:
    """Executor-side callable that takes texts and returns ``value_fn(ids)`` per pre-token, plus each text's offsets.

    The broadcast table holds up to ``table_entries`` of the most frequent short pre-tokens in a sample of about
    ``warm_up_bytes`` from ``docs``; if either is 0, sampling is skipped. Both tiers are only caches: their contents
    affect performance but never results.
    """

    def __init__(
        self,
        docs: DataFrame,
        tokenizer_path: str | None,
        value_fn: Callable[[list[int]], int | bytes],
        value_type: pa.DataType,
        table_entries: int = TABLE_ENTRIES,
        cache_entries: int = CACHE_ENTRIES,
        warm_up_bytes: int = WARM_UP_BYTES,
    ) -> None:
        self._keep = value_fn
        self._kept_type = value_type
        self._cache_entries = cache_entries
        path = Path(tokenizer_path or get_default_tokenizer_path())
        tokenizer_file = (path.suffix, path.read_bytes())
        encoder = Encoder(*tokenizer_file)
        frequent_entries = _with_hash_keys(
            _find_frequent_pre_tokens(docs, encoder, table_entries, warm_up_bytes)
        )
        frequent_entries = frequent_entries.append_column(
            "value", self._encode(encoder, frequent_entries)
        )
        self._shared = docs.sparkSession.sparkContext.broadcast(
            {"file": tokenizer_file, "frequent": frequent_entries}
        )

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        encoder, broadcast_table, cache = self._worker_state()
        pre_tokens = encoder.pre_tokens(texts)
        return (
            broadcast_table.get(_with_hash_keys(pre_tokens.vocabulary), cache).take(
                pre_tokens.ids
            ),
            pre_tokens.bounds,
        )

    def _worker_state(self) -> tuple[Encoder, _FlatHashTable, _WorkerCache]:
        """Get or create the worker's state, stored in the broadcast value so that it is reused across tasks."""
        broadcast_value = self._shared.value
        if "worker" not in broadcast_value:
            encoder = Encoder(*broadcast_value["file"])
            cache = _WorkerCache(partial(self._encode, encoder), self._cache_entries)
            broadcast_value["worker"] = (
                encoder,
                _FlatHashTable(broadcast_value["frequent"]),
                cache,
            )
        return broadcast_value["worker"]

    def _encode(self, encoder: Encoder, keys: pa.RecordBatch) -> pa.Array:
        ids = map(encoder.encode, keys["piece"].to_numpy(zero_copy_only=False))
        return pa.array(list(map(self._keep, ids)), self._kept_type)


def _with_hash_keys(pieces: pa.Array) -> pa.RecordBatch:
    return pa.record_batch({"hash": blocks.hash_byte_strings(pieces), "piece": pieces})


def _is_short(pieces: pa.Array) -> pa.Array:
    return pc.less_equal(pc.binary_length(pieces), _MAX_CACHED_PRE_TOKEN_BYTES)


def _find_frequent_pre_tokens(
    docs: DataFrame, encoder: Encoder, max_entries: int, warm_up_bytes: int
) -> pa.Array:
    """Return the most frequent short pre-tokens in a sample, skipping each block's singletons to save memory."""
    partial_counts = [
        pa.table(
            {"piece": pa.array([], pa.large_binary()), "n": pa.array([], pa.int64())}
        )
    ]
    if encoder.cuts_texts and max_entries and warm_up_bytes:
        for block in blocks.iter_text_blocks(
            _sample_warm_up_texts(docs, warm_up_bytes).to_batches(),
            4 * blocks.BLOCK_BYTES,
        ):
            pre_tokens = encoder.pre_tokens(block["text"])
            block_counts = pa.table(
                {"piece": pre_tokens.vocabulary, "n": np.bincount(pre_tokens.ids)}
            )
            partial_counts.append(
                block_counts.filter(
                    pc.and_(
                        pc.greater(block_counts["n"], 1),
                        _is_short(block_counts["piece"]),
                    )
                )
            )
    counts = (
        pa.concat_tables(partial_counts)
        .group_by("piece", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return counts.sort_by([("n_sum", "descending")])["piece"][
        :max_entries
    ].combine_chunks()


def _sample_warm_up_texts(docs: DataFrame, warm_up_bytes: int) -> pa.Table:
    """Sample 25% of the texts, capped at about ``warm_up_bytes``. Skip oversized texts, which would skew the sample."""
    texts = docs.select("text").where(F.octet_length("text") <= blocks.BLOCK_BYTES)
    (total_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    return texts.sample(min(0.25, warm_up_bytes / (total_bytes or 1)), seed=0).toArrow()
