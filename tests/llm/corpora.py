"""Synthetic test documents and pure Python reference implementations for validating the operators."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Names that collide with the operators' output or intermediate columns.
COLLIDING_COLUMNS = """size shard position virtual_slot _slot _size _order _block _count copies copy rate target source_size row
    doc_key block count is_least component_id term n_words failed kept language host _input_0
    _lookup_source _identity _stretch _split _repeat _before _within a.b""".split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return spaced_words((text or "").translate(_LOWER))


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def random_text(seed: int, length: int, vocab_size: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(length))


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and duplicate IDs."""
    shared_text = random_text(1, 60)
    return [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \t\n\r\x0b\x0c ", "en", "a"),
        (4, shared_text, "en", "a"),
        (4, shared_text, "en", "a"),
        (5, shared_text.upper(), "en", "B"),
        (6, shared_text + " and a tail", None, "é"),
        (7, "one", "en", None),
        (7, random_text(2, 30), "de", "a"),
        (None, shared_text, "en", "a"),
        (None, random_text(3, 20), "en", "B"),
        (-8, "Éa éa İ K ß\xa0x 😀 😀 y #1 <b>\x00", "fr", "😀"),
        (9, "a a a a a a\nb\n \nb\nb \n \n\nb", "en", ""),
        (10, "ONE", "en", "￿"),
        (2**62, random_text(4, 30_000, 50), "en", "B"),
    ]


def table(rows: list[tuple], schema: pa.Schema = DOCUMENT_SCHEMA) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def write_corpus(output_dir, documents=(), benchmark=(), pages=()) -> str:
    for name, rows, schema in (
        ("documents", documents, DOCUMENT_SCHEMA),
        ("benchmark", benchmark, BENCHMARK_SCHEMA),
        ("pages", pages, PAGE_SCHEMA),
        ("conversations", (), CONVERSATION_SCHEMA),
    ):
        pq.write_table(table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)
