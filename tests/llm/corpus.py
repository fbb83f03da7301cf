"""Small synthetic corpora and pure-Python reference implementations for testing the operators."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row node key count label score text_hash copy document identity component size".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "...",
    "x",
    "İSTANBUL Straße ǅ \u212a \u00a0 e\u0301 漢字 😀",
    "nul\x00 and \x1c separators\x85",
    "w" * 100_000,
    "echo " * 300_000,
]
SYLLABLES = "ba be ke ki la le ma me na ne ra re sa te va ve zu ñé".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [20, 1, 2, 1])[0] for word in words
    )


def with_edge_case_rows(texts: Sequence[str | None]) -> list[tuple]:
    """Return `(doc_id, text)` rows for `texts`, plus edge cases, a duplicate row and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, "no id"), (None, None)]


def document_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Expand `(doc_id, text)` pairs to full document rows, some with null language and source."""

    def get_lang_and_source(doc_id: int | None) -> tuple:
        return ("en", f"s{doc_id % 3}") if doc_id and doc_id % 7 else (None, None)

    return [
        (id_, text, *get_lang_and_source(id_), len(text) if text else None)
        for id_, text in rows
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text)` pairs, with extra conflicting columns."""
    docs = make_df(spark, document_rows(rows), SCHEMAS["documents"])
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write corpus tables to `folder` with extra conflicting columns. Omitted tables are empty."""
    tables["documents"] = document_rows(tables.get("documents", ()))
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, r)) for r in tables.get(name, ())], schema
        )
        for column in sorted(set(CONFLICTING_COLUMNS) - set(schema.names)):
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def find_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node in the graph defined by `edges`."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def assert_rows(actual: DataFrame, schema: str, expected: Iterable[tuple]) -> None:
    """Assert that the leading columns of `actual` match the DDL `schema` and `expected` rows."""
    expected_df = make_df(actual.sparkSession, expected, schema)
    assert_same_rows(
        actual.select(actual.columns[: len(expected_df.columns)]), expected_df
    )
