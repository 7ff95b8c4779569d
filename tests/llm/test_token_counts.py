from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.compare import get_physical_plan, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_text_batch,
    documents,
    library,
    reference_token_ids,
    generate_text,
)
from tillhouse.llm.hash_table import NOT_FOUND, HashTable
from tillhouse.llm.token_counts import (
    count_tokens,
    find_frequent_pre_tokens,
    token_counts,
)
from tillhouse.llm.tokenizer import BYTE_BPE, WORD_BPE, Encoder, broadcast_tokenizer

FRAGMENTS = [
    *"aZ09.,!<|>_'   \n\n\t\r\v\x00\x1cé漢٣½Σ🙂 \u0085 　̸́﻿",
    *("'s", "'ll", "re", "the", "<|endoftext|>", "<|startoftext|>", "<|endof"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text()
)


@pytest.mark.parametrize("tokenizer", [BYTE_BPE, WORD_BPE])
@settings(max_examples=300)
@given(texts=TEXTS)
def test_pre_tokenized_encoding_matches_full_text_encoding(tokenizer, texts):
    ids, bounds = Encoder(library(tokenizer)).encode(make_text_batch(texts))
    for text, start, end in zip(texts, bounds, bounds[1:]):
        assert ids[start:end].tolist() == reference_token_ids(tokenizer, text)


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr("tillhouse.llm.tokenizer._CACHED_PRE_TOKENS", 60)
    encoder = Encoder(library(BYTE_BPE))
    for seed in (1, 2, 1, 3, 4, 5, 1):
        ids, _ = encoder.encode(make_text_batch([generate_text(seed, 30)]))
        assert ids.tolist() == reference_token_ids(BYTE_BPE, generate_text(seed, 30))
    assert len(encoder._bounds) <= 61


def test_rejects_unsupported_pre_tokenizer(spark, tmp_path):
    unsupported = Tokenizer.from_str(library(WORD_BPE).to_str())
    unsupported.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    unsupported.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="does not split"):
        broadcast_tokenizer(spark, str(tmp_path / "other.json"))


def test_hash_table_finds_only_inserted_keys():
    hashes = np.random.default_rng(0).integers(2**64, size=3000, dtype="u8")
    table = HashTable(2048)
    table.insert(hashes[:1000], np.arange(1000))
    table.insert(hashes[1000:2048], np.arange(1000, 2048))
    assert table.lookup(hashes).tolist() == [*range(2048)] + [NOT_FOUND] * 952


def test_finds_most_frequent_pre_tokens(spark):
    rows = [
        (i, " often" * 40 + " seldom" * 9 + " " + generate_text(i, 5)) for i in range(9)
    ]
    assert set(find_frequent_pre_tokens(documents(spark, rows), entries=2)) == {
        b" often",
        b" seldom",
    }


@pytest.mark.parametrize("frequent", [None, []])
def test_edge_case_token_counts_match_reference_tokenizer(spark, frequent):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (8, "x" * 50_000),
    ]
    rows.append((9, generate_text(9, 100_000)))
    actual = count_tokens(documents(spark, rows), frequent=frequent).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, row.n_tokens) for row in actual
    ) == Counter(
        (doc_id, len((text or "").encode()), len(reference_token_ids(BYTE_BPE, text)))
        for doc_id, text in rows
    )
    assert_extra_columns_preserved(actual[0], "n_bytes", "n_tokens")


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, [])).collect() == []


def test_job_counts_corpus_tokens_without_a_shuffle(spark, corpus_dir, corpus):
    counts_df = token_counts(spark, corpus_dir)
    encodings = library(BYTE_BPE).encode_batch_fast([row["text"] for row in corpus])
    assert sorted(collect_tuples(counts_df)) == sorted(
        (row["doc_id"], len(row["text"].encode()), len(encoding), len(encoding) > 1024)
        for row, encoding in zip(corpus, encodings)
    )
    assert "Exchange" not in get_physical_plan(counts_df)
