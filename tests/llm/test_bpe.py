"""Test the prefix encoder's token IDs and decoded text against the tokenizers library."""

from __future__ import annotations

import json
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import tokenizing
from panelcast.llm.bpe import BpeCodec, decode_documents, encode_documents
from panelcast.llm.jobs import TOKENIZER, bpe_round_trip
from panelcast.llm.tokenizing import load_tokenizer, resolve_tokenizer_path
from tests.llm import corpus
from tests.llm.corpus import documents, prose


def definition(name=TOKENIZER):
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[TOKENIZER, "byte_bpe_50k.json"])
def codecs(request):
    return BpeCodec(definition(request.param)), load_tokenizer(
        definition(request.param)
    )


def assert_matches_reference_tokenizer(codecs, texts):
    codec, reference = codecs
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == expected
    assert codec.decode(token_ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text("aeinst'!. ", max_size=80), min_size=1, max_size=5))
def test_arbitrary_text_matches_reference(codecs, texts):
    assert_matches_reference_tokenizer(codecs, texts)


def test_edge_cases_repeated_characters_and_long_words_match_reference(codecs):
    runs = [character * length for character in "a!.0-é" for length in range(1, 40)]
    assert_matches_reference_tokenizer(
        codecs,
        [
            *corpus.EDGE_CASE_TEXTS,
            *runs,
            prose(1, 20_000).replace(" ", ""),
            "ab" * 30_000,
        ],
    )


def test_concatenated_vocabulary_tokens_match_reference(codecs):
    tokens = [token.removesuffix("</w>") for token in sorted(codecs[1].get_vocab())]
    assert_matches_reference_tokenizer(
        codecs, [" ".join(map(str.__add__, tokens[::2], tokens[:0:-2]))]
    )


def test_full_cache_does_not_affect_output(codecs, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 1000)
    for seed in (1, 2, 1, 3, 2):
        assert_matches_reference_tokenizer(codecs, [prose(seed, 100)])


def test_rejects_unsupported_model():
    config = json.loads(definition())
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(json.dumps(config))


def test_sample_digests_match_reference(spark, sample_dir):
    reference = load_tokenizer(definition())
    expected = []
    for row in corpus.load_sample_rows(sample_dir, "documents"):
        token_ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, token_ids)), reference.decode(
            token_ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                *(sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert sorted(map(tuple, bpe_round_trip(spark, sample_dir).collect())) == sorted(
        expected
    )


def test_lossless_tokenizer_round_trips_every_row(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = [*enumerate(corpus.EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    encoded_df = encode_documents(
        corpus.with_conflicting_columns(documents(spark, rows)), path
    )
    decoded_df = decode_documents(
        corpus.with_conflicting_columns(encoded_df).coalesce(1), path
    )
    assert sorted(map(tuple, decoded_df.collect()), key=str) == sorted(
        ((key, text or "") for key, text in rows), key=str
    )


def test_unknown_token_ids_and_empty_input_produce_no_output(spark):
    path = resolve_tokenizer_path(TOKENIZER)
    encoded_df = corpus.table(
        spark,
        [(1, None), (2, [0, -5, None, 10**6, 1])],
        "doc_id bigint, token_ids array<int>",
    )
    assert decode_documents(encoded_df.coalesce(1), path).collect() == [
        (1, ""),
        (2, '! "'),
    ]
    assert encode_documents(documents(spark, []), path).collect() == []
