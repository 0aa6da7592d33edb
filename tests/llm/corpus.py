"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.expressions import WORD_PATTERN
from panelcast.sources.workspace import BROADCAST_SETTING

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that collide with operators' internal columns, or differ from an input column only in case.
CONFLICTING_COLUMN_NAMES = (
    "TEXT Doc_Id count size words lines start end key label leader block kept rest cuts runs row rank score "
    "host rule n_tokens n_words column_0 a.b"
).split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "It's ÉTÉ in İstanbul, ΟΔΟΣ 42!",
    "e\u0301 \u0301x\u00a0y\u2003z\u0085w\x1c\x00",
    "日本語のテキスト 🙂👩‍🔬 ½ ٣",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> </w>",
)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def random_words(
    seed: int, n_words: int, lengths: tuple[int, int] = (3, 7)
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(*lengths)))
        for _ in range(n_words)
    ]


def prose(seed: int, n_words: int, lengths: tuple[int, int] = (3, 7)) -> str:
    return " ".join(random_words(seed, n_words, lengths))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), text.split()
    for new_word in random_words(seed + 10**6, n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(([new_word], [], [new_word, words[i]])) or [
            new_word
        ] * (len(words) == 1)
    return " ".join(words)


def table(spark, rows, schema: str) -> DataFrame:
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


def documents(spark, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples, optionally extended with lang and source."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return table(
        spark,
        [(*row, row[1] and len(row[1]) or 0) for row in padded_rows],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, including a duplicate of the first column's name."""
    return df.select(
        "*",
        *(
            F.lit("clash").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, df.columns[0])
        ),
    )


def load_sample_rows(sample_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


@contextmanager
def without_broadcasts(spark):
    """Temporarily disable broadcasts to force the shuffle joins used on large tables."""
    config_keys = (BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys:
        spark.conf.set(key, "-1")
    try:
        yield
    finally:
        for key in config_keys:
            spark.conf.unset(key)
