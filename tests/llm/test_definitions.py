"""Check that queries match their reference SQL on the sample tables, for every column it defines."""

import zlib

import duckdb
import pytest

from quarterbook.definitions import sql_definition
from quarterbook.llm import queries
from tests.llm.corpus import SCHEMAS
from tests.support import assert_same_rows, read_input_table

DEFINITIONS = {
    "url_verdicts": queries.url_verdicts,
    "licence_names": queries.licence_scan,
    "unigram_scores": queries.language_model_scores,
    "benchmark_hits": queries.benchmark_contamination,
    "jaccard_groups": queries.jaccard_duplicates,
}


def crc32(text: str) -> int:
    return zlib.crc32(text.encode())


def run_reference_sql(name, data_dir):
    with duckdb.connect() as connection:
        connection.create_function("crc32", crc32)
        for table in SCHEMAS:
            connection.register(table, read_input_table(data_dir, table))
        return connection.sql(sql_definition(name)).to_arrow_table()


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = run_reference_sql(name, sample_dir)
    assert_same_rows(
        DEFINITIONS[name](spark, sample_dir).select(expected.column_names), expected
    )
