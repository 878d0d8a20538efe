"""Small test corpora. All texts are synthetic, including the malformed and toxic ones."""

import os
import random
from collections.abc import Sequence
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = "row_key document count kept score size shard ids node label n_words x pool host token rank".split()

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "It's WE'LL don't 'S x'll'd 3.14 1,000 a.b, Done. (see) ok?!",
    "Ünïcödé ÉTÉ été J̌ İstanbul ΟΔΟΣ straße ǅ Å Å ½ ²",
    "no break wide　space\u0085next line \x1c\x1f ​ \x00 ﻿",
    "日本語のテキスト 한국어 한 😀👍🏽 \U0001d400 \U000e0041",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext </w> a</w>",
    "a" * 3000 + " " + "ab" * 2000 + " " + "!" * 777,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    words = []
    is_sentence_start = True
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [84, 6, 7, 3])[0]
        words.append((word.title() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(words).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with words unique to this seed."""
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}at{pos}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, nulls in every column, a duplicate and boundary IDs."""
    rows = [(doc_id, text, "en", "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (-(2**63), generate_text(1, 30_000), None, "odd"),
        (2**63 - 1, generate_text(2, 90), "en", None),
    ]
    return rows + [
        (None, generate_text(3, 70), None, None),
        *[(77, generate_text(4, 60), "de", "odd")] * 2,
    ]


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], clashing: bool = True
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang, source]) tuples, adding the CLASHING_NAMES columns by default."""
    full_rows = [
        (*row, "en", "web")[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))
    return add_clashing_columns(df) if clashing else df


def add_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def reference_token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def run_sql(query: str, **tables: DataFrame) -> pa.Table:
    """Run a SQL query in DuckDB with the given DataFrames registered as tables."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(query))
