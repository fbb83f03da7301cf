"""Queries that run each corpus operator with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from quarterbook.llm.decontamination import find_contamination
from quarterbook.llm.embedding_dedup import near_duplicate_vectors
from quarterbook.llm.jaccard_join import near_duplicate_groups
from quarterbook.llm.language_model import score_texts, train_class_model
from quarterbook.llm.licences import scan_licences
from quarterbook.llm.mixing import mix_sources, repetition_rates
from quarterbook.llm.positional_index import build_index
from quarterbook.llm.quality import co_train, extract_document_features, score_quality
from quarterbook.llm.secret_scan import PATTERN_KINDS, scan_secrets
from quarterbook.llm.toxicity import score_toxicity, train_toxicity
from quarterbook.llm.url_filter import apply_url_rules

URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string maps to `fold`. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(array_sort(array_distinct(values.cast("array<string>"))), ",")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, defaulting to allow."""
    rule_structs = (
        struct(lit(rule).alias("rule"), lit(verdict).alias("verdict"))
        for rule, verdict in URL_RULES
    )
    rules = spark.range(1, numPartitions=1).select(inline(array(*rule_structs)))
    return apply_url_rules(read_table(spark, sf_dir, "pages"), rules)


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect licences per document. `base` columns cover name matches; `labels` adds notices."""
    name_matches = F.filter("matches", lambda match: match.kind == "name")
    return scan_licences(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches.first_word).alias("first_word"),
        array_max(name_matches.first_word).alias("last_word"),
        _join_sorted_distinct(name_matches.label).alias("base_labels"),
        _join_sorted_distinct(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_table(spark, sf_dir, "documents")
    return mix_sources(docs, repetition_rates(docs))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a class-based trigram model trained on a 90% split."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, 10)
    model = train_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    index = build_index(read_table(spark, sf_dir, "documents"))
    return find_contamination(index, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_join_sorted_distinct(col("item_ids")), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, with a quarter of the labels held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, 4)
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a co-trained quality model and flag whether to keep it."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    features = extract_document_features(docs, labels)
    return score_quality(features, co_train(features)).drop("text_hash")


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label at cosine similarity >= 0.98."""
    return near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), threshold=0.98
    )


def jaccard_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at Jaccard similarity >= 0.9 over three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), words=3, threshold=0.9
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize secrets per document: counts and a digest of pattern matches, plus all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        span_strings = transform(
            findings, lambda x: concat_ws(":", x.kind, x.start, x.end)
        )
        return array_join(span_strings, ",")

    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )
