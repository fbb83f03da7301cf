"""Corpus pipeline tests. The low-quality texts and the credential are synthetic."""

import inspect
import random

import pytest

import corpus_pipeline
from quarterbook.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, write_corpus
from tests.support import assert_same_rows, to_sorted_tuples

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(17)
    passage = generate_text(rng, 15)
    clean = [generate_text(rng, 150) for _ in range(100)]
    low_quality = [" | ".join(generate_text(rng, 100).split()) for _ in range(30)]
    contaminated = f"{generate_text(rng, 99)} {passage}"
    secret = f"{generate_text(rng, 150)} password=m4deUp99"
    rows = list(
        enumerate(
            [*clean, *low_quality, clean[0], f"{clean[1]} more", contaminated, secret]
        )
    )
    labels = [(n, int(n < 100), 0) for n in range(0, 130, 2)]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, passage)]
    )

    docs = input_df = queries.read_table(spark, data_dir, "documents")
    extra_ids_by_stage = [[130, 131, 132, 133], [132, 133], [133], [133]]
    for (name, stage), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_df.dtypes
        assert to_sorted_tuples(docs, "doc_id") == [
            (n,) for n in [*range(100), *extra_ids]
        ]
    text_by_id = dict(to_sorted_tuples(docs, "doc_id", "text"))
    assert text_by_id == dict(enumerate(clean)) | {
        133: secret.replace("m4deUp99", "[REDACTED]")
    }
    mixed = to_sorted_tuples(
        corpus_pipeline.mix(spark, docs, data_dir), "doc_id", "text"
    )
    assert set(mixed) < set(text_by_id.items()) and 70 < len(mixed) < 130


def test_filters_distinguish_rows_with_null_or_duplicate_ids(spark, tmp_path):
    data_dir = write_corpus(tmp_path, benchmark=[(1, "leaked item")])
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (None, None),
        (None, None),
        (None, "own"),
        (1, "other"),
    ]
    duplicates = [(1, "twice"), (1, "twice"), (None, "Twice")]
    contaminated = [(None, "a leaked item")]
    docs = documents(spark, edge_cases + duplicates + contaminated)
    deduplicated = corpus_pipeline.remove_near_duplicates(spark, docs, data_dir)
    assert_same_rows(
        deduplicated, documents(spark, edge_cases + duplicates[:1] + contaminated)
    )
    assert_same_rows(
        corpus_pipeline.decontaminate(spark, docs, data_dir),
        documents(spark, edge_cases + duplicates),
    )


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
