"""Shared tokenization utilities: tokenizer loading, per-worker encoders and a word-level token cache."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from itertools import chain
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from panelcast.llm.batches import sizes_to_offsets, list_array, list_offsets

T = TypeVar("T")

CACHE_BYTES = 48 << 20
TEXTS_PER_CALL = 2048


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cache_per_worker(
    spark: SparkSession, tokenizer_path: str, build: Callable[[str], T]
) -> Callable[[], T]:
    """Broadcast a tokenizer file to the executors. The file only needs to exist on the driver.

    The returned function lazily calls `build` on the file contents. Each Python worker caches the result across tasks.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_or_build() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["definition"])
        return broadcast.value["built"]

    return get_or_build


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded unless TOKENIZERS_PARALLELISM overrides it."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class CachingEncoder:
    """Batch text encoder that wraps `encode`, a function mapping strings to lists of token ids.

    If the tokenizer drops whitespace, a text's token ids are the concatenation of its words' token ids. In that case
    each distinct word is encoded once and stored in a size-bounded cache.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode: Callable[[list[str]], Iterable[list[int]]]
    ):
        self.encode = encode
        added_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        drops_whitespace = (
            pre_tokenizer is not None
            and not pre_tokenizer.pre_tokenize_str(" \t\n\v\f\r")
        )
        self.by_word = drops_whitespace and not any(map(str.isspace, added_token_chars))
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating null as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self.by_word:
            return self._encode_all(texts)
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return list_array(list_offsets(ids)[list_offsets(words)], ids.flatten())

    def _encode_all(self, texts: pa.Array) -> pa.ListArray:
        batches = (
            texts.slice(start, TEXTS_PER_CALL)
            for start in range(0, len(texts), TEXTS_PER_CALL)
        )
        tokens = [
            ids
            for batch in batches
            for ids in self.encode(batch.to_numpy(zero_copy_only=False).tolist())
        ]
        return list_array(
            sizes_to_offsets(list(map(len, tokens))),
            np.fromiter(chain.from_iterable(tokens), np.int32),
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        if self.words.nbytes + self.ids.nbytes > CACHE_BYTES:
            # Evict the newer half of the cache, since the words seen first tend to be the most frequent.
            self.words, self.ids = (
                self.words[: len(self.words) // 2],
                self.ids[: len(self.ids) // 2],
            )
        # Building the hash table on the batch and probing with the cache is much cheaper than the reverse.
        batch_indices = pc.index_in(self.words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        self.ids = pa.concat_arrays([self.ids, self._encode_all(new_words)])
        self.words = pa.concat_arrays([self.words, new_words])
        return self.ids.take(cache_indices)
