from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetbell.llm import queries
from fleetbell.llm.corpus import read_corpus_table
from fleetbell.llm.tokens import (
    Encoder,
    TokenLookup,
    count_tokens,
    packed_ids,
    get_default_tokenizer_path,
)
from tests.llm.support import (
    to_multiset,
    make_edge_case_documents,
    get_physical_plan,
    generate_random_text,
    table,
)

EDGE_CASE_FRAGMENTS = [
    *"aZs't1.-<|>é×ß日😀\0\x1c",
    *" \t\n\r\x0b\x85\u00a0\u1680\u2003\u2028\u3000",
    *("  ", "'ll", "'re", " the", "e\u0301", "٣", "<|endoftext|>", "endoftext"),
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(".json", Path(get_default_tokenizer_path()).read_bytes())


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
        | st.text(),
        max_size=3,
    )
)
def test_pre_tokenization_preserves_token_ids(encoder, library, texts):
    ids, vocabulary, offsets = encoder.pre_tokens(pa.array(texts, pa.string()))
    encoded = [
        encoder.encode(pre_token) for pre_token in vocabulary.take(ids).to_pylist()
    ]
    assert [
        sum(encoded[start:stop], []) for start, stop in zip(offsets, offsets[1:])
    ] == list(map(library, texts))


@pytest.mark.parametrize("table_entries", [0, 50])
def test_edge_case_token_counts_match_reference_tokenizer(
    odd_docs, library, table_entries
):
    counts_df = count_tokens(odd_docs, table_entries=table_entries)
    assert to_multiset(counts_df, "doc_id", "n_tokens") == Counter(
        (i, len(library(text))) for i, text in make_edge_case_documents()
    )
    assert counts_df.columns == odd_docs.columns


@pytest.mark.parametrize("cache_entries", [0, 20, 10_000])
def test_worker_cache_avoids_reencoding_and_preserves_ids_when_full(
    no_docs, library, monkeypatch, cache_entries
):
    lookup = TokenLookup(no_docs, None, packed_ids, pa.large_binary(), 0, cache_entries)
    encode_calls = Counter()
    original_encode = Encoder.encode
    monkeypatch.setattr(
        Encoder,
        "encode",
        lambda self, pre_token: encode_calls.update([pre_token])
        or original_encode(self, pre_token),
    )
    for text in (generate_random_text(seed, seed % 15, "ab") for seed in range(60)):
        assert b"".join(lookup(pa.array([text]))[0].to_pylist()) == packed_ids(
            library(text)
        )
    assert (max(encode_calls.values()) == 1) == (cache_entries > 20)


def test_count_tokens_is_lazy_when_warm_up_is_disabled(spark):
    unreadable_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(raise_error('read')) AS text"
    )
    assert count_tokens(unreadable_df, warm_up_bytes=0).columns == [
        "doc_id",
        "text",
        "n_tokens",
    ]


def test_counts_sample_corpus_tokens_without_shuffle(spark, sample_dir, library):
    report = queries.token_counts(spark, sample_dir)
    docs = to_multiset(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    sizes = (
        (doc_id, len(text.encode()), len(library(text)))
        for doc_id, text in docs.elements()
    )
    assert to_multiset(report) == Counter((*row, row[2] > 512) for row in sizes)
    assert "Exchange" not in get_physical_plan(report)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_non_default_tokenizers_encode_full_texts(spark, name):
    path = str(Path(get_default_tokenizer_path()).with_name(name))
    texts = [None, "", "Hello,  World's\nend <|endoftext|> 日本"]
    if name.endswith(".model"):
        expected = [
            len(
                sentencepiece.SentencePieceProcessor(model_file=path).encode(text or "")
            )
            for text in texts
        ]
    else:
        expected = [
            len(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False))
            for text in texts
        ]
    assert to_multiset(
        count_tokens(table(spark, enumerate(texts)), path), "doc_id", "n_tokens"
    ) == Counter(enumerate(expected))


def test_empty_table_returns_no_counts(no_docs):
    assert count_tokens(no_docs).collect() == []
