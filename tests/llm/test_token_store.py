"""Token store lookups by key return exactly what was written."""

from __future__ import annotations

import io
import zlib
from pathlib import Path

import numpy as np
import pytest

from panelcast.llm.jobs import EOS_TOKEN_ID, TOKENIZER, token_store_audit
from panelcast.llm.perfect_hash import PerfectHash
from panelcast.llm.token_store import TokenStore, write_token_store
from panelcast.llm.tokenizing import load_tokenizer, resolve_tokenizer_path
from panelcast.llm.words import mix64
from tests.llm import corpus
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def encode():
    tokenizer = load_tokenizer(
        Path(resolve_tokenizer_path(TOKENIZER)).read_text(encoding="utf-8")
    )
    return lambda text, end_id=EOS_TOKEN_ID: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 63, 1000, 200_000])
def test_hash_is_minimal_perfect_and_compact(size):
    keys = mix64(np.arange(size))
    serialized = PerfectHash.build(keys).to_bytes()
    assert np.array_equal(
        np.sort(PerfectHash.read(io.BytesIO(serialized)).slots(keys)), np.arange(size)
    )
    assert len(serialized) <= 200 + size // 2


def test_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([7, 7], np.uint64))


@pytest.mark.parametrize(
    ("end_id", "id_type"), [(EOS_TOKEN_ID, "<u2"), (70_000, "<u4")]
)
def test_documents_are_stored_in_order_and_fetched_by_key(
    spark, tmp_path, encode, end_id, id_type
):
    texts = dict(
        zip((5, -3, 2**63 - 1, -(2**63), 0, 77, 12, 40), corpus.EDGE_CASE_TEXTS)
    ) | {9: corpus.prose(1, 30_000)}
    docs = corpus.with_conflicting_columns(
        documents(spark, [*texts.items(), (None, "no id"), (77, texts[77]), (12, "")])
    )
    write_token_store(docs, str(tmp_path), resolve_tokenizer_path(TOKENIZER), end_id)

    expected = {doc_id: encode(texts[doc_id], end_id) for doc_id in sorted(texts)}
    stored_tokens = np.concatenate(
        [np.fromfile(shard, id_type) for shard in sorted(tmp_path.glob("shards/*"))]
    )
    assert stored_tokens.tolist() == sum(expected.values(), [])
    store = TokenStore(str(tmp_path))
    assert {doc_id: store.get(doc_id).tolist() for doc_id in texts} == expected
    assert all(store.get(missing_id) is None for missing_id in range(100, 2000))
    keys_df = corpus.table(spark, [(5,), (5,), (6,), (None,), (40,)], "doc_id bigint")
    result = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist())
        for row in store.read(keys_df).collect()
    ]
    assert sorted(result) == [(5, expected[5]), (40, expected[40])]


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER),
        EOS_TOKEN_ID,
    )
    store = write_token_store(*args)
    assert store.get(1) is None
    assert store.read(documents(spark, [(1, "")])).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(*args)


def test_sample_round_trips_with_expected_offsets_and_checksums(
    spark, sample_dir, encode
):
    expected, offset = [], 0
    for row in sorted(
        corpus.load_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(encode(row["text"]), "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        sorted(map(tuple, token_store_audit(spark, sample_dir).collect())) == expected
    )
