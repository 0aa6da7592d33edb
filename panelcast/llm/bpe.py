"""Linear-time byte-pair encoding (BPE) using dynamic programming over prefixes, plus decoding.

Removing the last token of a BPE encoding leaves the encoding of the remaining prefix, so every prefix of a piece
(pre-token) has a unique last token. It is the only token ending at that position that is compatible with the previous
token, meaning that encoding their concatenation yields the same two tokens. An Aho-Corasick automaton finds the tokens
that are suffixes of each prefix, and backtracking from the end of the piece recovers the ids without applying merges.

Normalisation and pre-tokenization are delegated to the tokenizer's own components, as the ids depend on their Unicode
tables.
"""

from __future__ import annotations

import json
import math
import re
from functools import partial

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelcast.llm.batches import (
    Columns,
    sizes_to_offsets,
    list_array,
    list_offsets,
    map_partitions,
    map_texts,
)
from panelcast.llm.tables import select_typed_columns
from panelcast.llm.tokenizing import CachingEncoder, load_tokenizer, cache_per_worker
from panelcast.operators.parallel import repartition_small_scan

# Code point offset that maps the last character of a piece to a distinct symbol outside the byte-level alphabet.
PIECE_END = 0x200
MAX_CACHED_PAIRS = 500_000
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class PrefixEncoder:
    """Encodes pieces with a tokenizer file's BPE `model`. Tokens are indexed by rank: base symbols, then merges."""

    def __init__(self, model: dict):
        suffix = model.get("end_of_word_suffix") or ""
        self.piece_end = PIECE_END if suffix else 0
        tokens = [
            token for token in model["vocab"] if len(token.removesuffix(suffix)) == 1
        ]
        if len(tokens) != (512 if suffix else 256) or any(
            map(model.get, UNSUPPORTED_MODEL_OPTIONS)
        ):
            raise ValueError(
                f"The model must be byte-level BPE without {', '.join(UNSUPPORTED_MODEL_OPTIONS)}."
            )
        patterns = [
            token if len(token) == 1 else chr(ord(token[0]) + PIECE_END)
            for token in tokens
        ]
        token_to_rank = {token: rank for rank, token in enumerate(tokens)}
        self.n_symbols = len(tokens)
        self.halves: list[tuple[int, int] | None] = [None] * len(tokens)
        self.merged: dict[tuple[int, int], int] = {}
        for merge in model["merges"]:
            left_token, right_token = (
                merge.split(" ") if isinstance(merge, str) else merge
            )
            left = token_to_rank.get(left_token)
            right = token_to_rank.get(right_token)
            # Skip unreachable merges: if the two tokens can never be adjacent, no text produces the merged token.
            if (
                left is not None
                and right is not None
                and self.are_compatible(left, right)
            ):
                self.merged[left, right] = token_to_rank[left_token + right_token] = (
                    len(tokens)
                )
                self.halves.append((left, right))
                tokens.append(left_token + right_token)
                patterns.append(patterns[left] + patterns[right])

        self.ids = [model["vocab"][token] for token in tokens]
        self.lengths = list(map(len, patterns))
        self.suffixes = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, pattern in enumerate(patterns):
            self.suffixes.add_word(pattern, rank)
        self.suffixes.make_automaton()
        self.remembered: dict[int, bool] = {}

    def are_compatible(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenation of two tokens yields the same two tokens.

        Their merges are undone in descending rank order. At each step, the pair at the boundary must not have a merge
        that would have been applied earlier. Merges of equal rank are applied left to right.
        """
        rank_limit = math.inf
        while self.merged.get((left, right), math.inf) >= rank_limit:
            if max(left, right) < self.n_symbols:
                return True
            if left > right:
                rank_limit, left = left, self.halves[left][1]
            else:
                rank_limit = right + 1
                right = self.halves[right][0]
        return False

    def last_tokens(self, symbols: str) -> list[int]:
        """Return the last token in the encoding of each prefix."""
        lengths = self.lengths
        pair_cache = self.remembered
        last_token_at = [-1] * len(symbols)
        for end, token in self.suffixes.iter(symbols):
            if last_token_at[end] >= 0:
                continue
            if (prev_end := end - lengths[token]) >= 0:
                pair_key = last_token_at[prev_end] << 32 | token
                if (is_compatible := pair_cache.get(pair_key)) is None:
                    if len(pair_cache) >= MAX_CACHED_PAIRS:
                        pair_cache.clear()
                    is_compatible = pair_cache[pair_key] = self.are_compatible(
                        last_token_at[prev_end], token
                    )
                if not is_compatible:
                    continue
            last_token_at[end] = token
        return last_token_at

    def encode(self, piece: str) -> list[int]:
        """Return the token ids for a piece given in the byte-level alphabet."""
        last_token_at = self.last_tokens(
            piece[:-1] + chr(ord(piece[-1]) + self.piece_end)
        )
        ids, end = [], len(piece) - 1
        while end >= 0:
            ids.append(self.ids[last_token_at[end]])
            end -= self.lengths[last_token_at[end]]
        return ids[::-1]


class BpeCodec:
    """Encodes and decodes text batches using a JSON tokenizer definition. Recognises added tokens in the input."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        if any(
            token[option]
            for token in config["added_tokens"]
            for option in UNSUPPORTED_TOKEN_OPTIONS
        ):
            raise ValueError(
                f"Added tokens with {', '.join(UNSUPPORTED_TOKEN_OPTIONS)} are not supported."
            )
        self.pieces = PrefixEncoder(config["model"])
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        added_token_pattern = "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        self.around_added = re.compile(f"({added_token_pattern or '(?!)'})").split
        id_to_token = {
            token_id: token
            for token, token_id in (config["model"]["vocab"] | self.added).items()
        }
        self.names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )

        base_tokenizer = load_tokenizer(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self.normalize = (
            base_tokenizer.normalizer.normalize_str
            if base_tokenizer.normalizer
            else str
        )
        self.split = base_tokenizer.pre_tokenizer.pre_tokenize_str
        self.decoder = base_tokenizer.decoder
        self.encode = CachingEncoder(
            base_tokenizer, lambda texts: map(self._encode_text, texts)
        )

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for segment in self.around_added(text):
            if segment in self.added:
                ids.append(self.added[segment])
            elif segment:
                for piece, _ in self.split(self.normalize(segment)):
                    ids += self.pieces.encode(piece)
        return ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Tokens are joined with spaces if the tokenizer has no decoder."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.names))
        )
        tokens = self.names.take(pc.if_else(in_range, flat_ids, None))
        offsets = list_offsets(ids)
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        token_lists = list_array(offsets, tokens)
        if self.decoder:
            return pa.array(
                map(self.decoder.decode, token_lists.to_pylist()), pa.string()
            )
        return pc.binary_join(token_lists, " ")


def encode_documents(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row's full text without adding special tokens, and return doc_id and token_ids.

    If `with_decoded` is set, the ids are also decoded into a `decoded` column in the same pass. Null text is treated
    as empty. Duplicate rows and rows with a null doc_id are preserved.
    """
    get_codec = cache_per_worker(docs.sparkSession, tokenizer_path, BpeCodec)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        columns = {
            "doc_id": batch["doc_id"],
            "token_ids": get_codec().encode(batch["text"]),
        }
        return (
            columns | {"decoded": get_codec().decode(columns["token_ids"])}
            if with_decoded
            else columns
        )

    schema = "doc_id bigint, token_ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_texts(
        repartition_small_scan(select_typed_columns(docs, "doc_id", "text"), "doc_id"),
        encode_batch,
        schema,
    )


def decode_documents(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's token_ids and return doc_id and text. Keeps special tokens; skips nulls and unknown ids."""
    get_codec = cache_per_worker(encoded_docs.sparkSession, tokenizer_path, BpeCodec)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "text": get_codec().decode(batch["token_ids"]),
        }

    return map_partitions(
        select_typed_columns(encoded_docs, "doc_id", "token_ids"),
        partial(map, decode_batch),
        "doc_id bigint, text string",
    )
