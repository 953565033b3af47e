"""Helpers for building small test corpora. All texts, hosts and URLs are synthetic."""

import re
from pathlib import Path
from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "row key size score kept count start starts lengths sketch digest document n_words n_removed "
    "kept_text slot epoch host path held_out rank _key_hash"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two  words\n",
    "\u00a0no\u00a0break\u2003space\u0085 \x00 \x1c",
    "İstanbul ΣΟΦΟΣ Straße e\u0301 \U0001f600 漢字",
    "12345 !!! ###",
    "it's <|endoftext|> a<|startoftext|>b",
    "x" * 5000,
]
_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def random_words(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8))) for _ in range(count)
    ]


def random_text(rng: Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def make_document_table(rows: list[dict | str | None]) -> pa.Table:
    """Build a documents table from texts or row dicts. IDs default to a sequence starting at 1."""
    rows = [row if isinstance(row, dict) else {"text": row} for row in rows]
    rows_with_defaults = [
        {
            "doc_id": doc_id,
            "lang": "en",
            "source": "web",
            "n_chars": len(row["text"] or ""),
        }
        | row
        for doc_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, pa.schema(_TYPES))


def documents(spark: SparkSession, rows: list[dict | str | None]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows)).repartition(3)


def make_edge_case_rows() -> list[dict]:
    """Build rows with unusual and very long texts, nulls in every column, and duplicate rows and IDs."""
    rng = Random(3)
    rows = [{"text": text} for text in [*EDGE_CASE_TEXTS, random_text(rng, 30_000)]]
    rows += [{"doc_id": 100, "text": random_text(rng, 40)}] * 2
    rows += [
        {"doc_id": 101, "text": f"{prefix} {random_text(rng, 40)}"} for prefix in "ab"
    ]
    rows += [{"doc_id": None, "text": rows[-1]["text"]}, dict.fromkeys(_TYPES)]
    rows += [
        {"doc_id": -(2**63), "text": "lowest"},
        {"doc_id": 2**63 - 1, "text": "highest"},
    ]
    return make_document_table(rows).to_pylist()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def write_corpus(
    corpus_dir: Path, rows: list[dict | str | None], labels: list[dict] = ()
) -> str:
    corpus_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_document_table(rows), corpus_dir / "documents.parquet")
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(
        pa.Table.from_pylist(list(labels), schema), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def read_sample_rows(corpus_dir: Path, table: str = "documents") -> list[dict]:
    return pq.read_table(corpus_dir / f"{table}.parquet").to_pylist()


def listed(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(corpus_dir: Path | str, table: str, query: str) -> pa.Table:
    """Run a DuckDB query against one table of the corpus in `corpus_dir`."""
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'")
        return connection.sql(query).to_arrow_table()
