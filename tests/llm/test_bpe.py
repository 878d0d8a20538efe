import json
import random
from collections import Counter
from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kindred.llm import bpe, queries, tokenizer
from tests.compare import assert_rows
from tests.llm.samples import (
    create_documents_df,
    library,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    vocabulary_path,
)

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

FRAGMENTS = st.sampled_from(
    [*" \n.,'!<|>aAsSéÉßÿ×1́ ", "'ll", "the", "<|endoftext|>", "</w>"]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=4), max_size=25).map("".join)


@cache
def tool(kind: type, name: str):
    return kind(Path(vocabulary_path(name)).read_text(encoding="utf-8"))


@pytest.mark.parametrize("name", VOCABULARIES)
@pytest.mark.parametrize("kind", [tokenizer.Encoder, bpe.PrefixEncoder])
@settings(max_examples=200, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_matches_reference_tokenizer(kind, name, texts):
    ids, offsets = tool(kind, name).encode(pa.array(texts))
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert ids[start:end].tolist() == reference_token_ids(text, name)


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=100, deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 51_000)))
def test_decode_matches_reference_tokenizer(name, ids):
    decoded = tool(bpe.Decoder, name).decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library(name).decode(ids, skip_special_tokens=False)]


@pytest.mark.parametrize("seed", range(5))
def test_conflicting_merges_match_reference_tokenizer(seed):
    rng = random.Random(seed)
    spec = json.loads(Path(vocabulary_path("byte_bpe_50k.json")).read_text())
    tokens, merges = ["a", "b"], []
    while len(merges) < 40:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append([left, right])
    vocab = [*map(chr, tokenizer.BYTE_SYMBOLS.values()), *tokens[2:]]
    spec["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(vocab)},
        "merges": merges,
    }
    tokenizer_json = json.dumps(spec | {"added_tokens": []})
    encoder = bpe.PrefixEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    assert len(encoder.automaton) < len(vocab)
    for _ in range(300):
        text = "".join(rng.choices("ab", k=rng.randint(1, 30)))
        assert encoder.text_ids(text) == reference.encode(text).ids


def test_encode_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHED_WORDS", 50)
    encoder = tokenizer.Encoder(Path(vocabulary_path()).read_text())
    cache_sizes = set()
    key_size_boundary_text = " ".join(
        "é" * 11 + "xy"[:n] + suffix for n in range(3) for suffix in ("", "a", "b")
    )
    for text in [
        *(generate_text(seed % 40, 12) for seed in range(200)),
        generate_text(0, 2000),
        *[key_size_boundary_text] * 5,
    ]:
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(text)
        cache_sizes.add(encoder.words.n_words)
    assert 40 < max(cache_sizes) <= 50


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(Path(vocabulary_path()).read_text())
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.PrefixEncoder(json.dumps(spec))


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encodes_and_decodes_edge_case_rows(spark, name):
    encoded_df = bpe.encode(
        create_documents_df(spark, make_edge_case_rows()).coalesce(2),
        vocabulary_path(name),
    )
    expected = [
        (doc_id, tuple(reference_token_ids(text, name)))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert Counter(
        (doc_id, tuple(ids)) for doc_id, ids in encoded_df.collect()
    ) == Counter(expected)
    expected_texts = [
        (doc_id, library(name).decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    ]
    assert_rows(bpe.decode(encoded_df, vocabulary_path(name)), expected_texts)
    if name.startswith("byte"):
        assert Counter(expected_texts) == Counter(
            (doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()
        )


def test_handles_empty_input_and_invalid_token_ids(spark):
    assert bpe.encode(
        create_documents_df(spark, []), vocabulary_path(), with_decoded=True
    ).isEmpty()
    ids_df = spark.sql(
        "VALUES (1, NULL), (2, array(NULL, -5, 320, 99999)) AS rows (doc_id, ids)"
    )
    assert_rows(bpe.decode(ids_df, vocabulary_path()), [(1, ""), (2, "a</w>")])


def test_corpus_digests_match_reference_tokenizer(spark, sample_dir):
    expected = []
    for doc_id, text in (
        queries.table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = reference_token_ids(text)
        hash_inputs = " ".join(map(str, ids)), library().decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_rows(queries.encoded_and_decoded(spark, sample_dir), expected)
