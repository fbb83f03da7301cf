"""Build a training mixture from raw documents in five stages.

Each stage takes a session, the previous stage's output, and the input table directory.
Its result is checkpointed as Parquet in the shared directory, so a lost executor costs at most
the current stage. Run it with `python corpus_pipeline.py INPUTS OUTPUT`; with
`--work FOLDER`, an interrupted run resumes after the last completed stage.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from quarterbook.llm.decontamination import drop_contaminated
from quarterbook.llm.jaccard_join import drop_near_duplicates
from quarterbook.llm.mixing import mix_sources, repetition_rates
from quarterbook.llm.quality import drop_low_quality
from quarterbook.llm.queries import read_table
from quarterbook.llm.secret_scan import redact_secrets
from quarterbook.llm.stages import run_stages
from quarterbook.session import build_session
from quarterbook.workspace import new_run_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the co-trained classifier. Keep all documents without good and bad labels."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest id. Texts without words are all kept."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(docs, repetition_rates(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, work: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table. An empty table produces an empty mixture.

    If `output` is set, the last stage is written to that new directory. Reading its files in name
    order preserves the shuffled order. Stages already checkpointed in `work` by an earlier run
    are skipped. Without `work`, every stage runs.
    """
    docs = read_table(spark, sf_dir, "documents")
    return run_stages(
        STAGES, docs, sf_dir, work or new_run_folder(spark, "pipeline"), output
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "inputs", help="holds documents, labels and benchmark as NAME.parquet"
    )
    parser.add_argument("output", help="a new folder for the mixture")
    parser.add_argument(
        "--work", help="a shared folder that keeps finished stages between runs"
    )
    options = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    logging.getLogger("quarterbook").setLevel(logging.INFO)
    run(build_session(), options.inputs, options.output, options.work)
