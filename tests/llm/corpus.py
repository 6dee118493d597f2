"""Helpers for building small test corpora. All text in these corpora is synthetic."""

import os
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from sparklane.llm.words import get_vocabulary_path
from tests.support.tables import make_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row row_key row_no key host lines content pieces rare length ids piece start rank group count bucket root first "
    "fingerprint secrets scope terms toxic score predicted kept clean_text n_words n_tokens payload digest _salt"
).split()


def generate_text(num_words: int, seed: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "it's I'll they're 'sall x''s !'t 'S we'd've",
    "a  b   c\n\n d \n e\t\tf  ",
    "Ünïcödé 中文 🙂🙂 é non breaking em line\x85next 　 ١٢٣ ½",
    "a  <|endoftext|> b<|endoftext|>'s <|endoftext| <s> </s> ▁marked▁▁twice",
    "nul\x00inside \x1c\x1f ﻿",
    "#*$%&|<> " * 20,
    "same line\nsame line\n\n\nSame line\nsame line \n \n ",
    "a" * 5000,
    "go on and " * 400,
    generate_text(120_000, seed=0),
]


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows for the edge-case texts, followed by a duplicate row, a duplicate ID and null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (4, generate_text(60, 1)),
        (None, generate_text(70, 2)),
        (None, None),
    ]


def documents(spark, rows, source=None):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, None, rest[0] if rest else source, text and len(text) or 0)
        for doc_id, text, *rest in rows
    ]
    return make_dataframe(spark, full_rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def get_tokenizer_file(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(
            "TOKENIZER_DIR doesn't name the tokenizers' folder", allow_module_level=True
        )
    return get_vocabulary_path(name)


def read_sample_table(spark, sample_dir, table_name):
    return spark.read.parquet(f"{sample_dir}/{table_name}.parquet")


def query_sample_table(sample_dir, table_name, sql):
    return (
        duckdb.connect()
        .read_parquet(f"{sample_dir}/{table_name}.parquet")
        .query(table_name, sql)
        .fetchall()
    )
