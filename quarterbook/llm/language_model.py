"""Class-based n-gram language model (Brown et al., 1992) for scoring texts by perplexity.

    P(word | history) = P(class of word | classes of history) * P(word | its class)

Texts are split on whitespace with A-Z lowercased, and an end token is appended to each. Spark
computes all counts over the full training corpus, and the vocabulary remains a table of any size.
Only the most frequent words are broadcast. The rest cannot be hot keys, so they are joined.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, explode, lit, log10

from quarterbook.llm.arrays import to_list_array, parent_indices
from quarterbook.llm.frames import (
    count_keys,
    count_threshold,
    map_texts,
    materialize_with_row_ids,
)
from quarterbook.llm.word_classes import END_TOKEN, ClusteringUnits, exchange_classes
from quarterbook.llm.words import (
    WHITE_SPACE,
    Words,
    vocabulary_indices,
    split_words,
    strings_to_bytes,
    bytes_to_strings,
)
from quarterbook.workspace import materialize_as_table


def _tokenise(texts: pa.Array) -> Words:
    """Split each text into words and append `END_TOKEN` (the empty string)."""
    words = split_words(texts, WHITE_SPACE)
    data, offsets = strings_to_bytes(words.values)
    ends = np.cumsum(words.counts)
    return Words(
        bytes_to_strings(data, np.insert(offsets, ends, offsets[ends])),
        words.counts + 1,
    )


def _unit_sequence(texts: pa.Array, units: ClusteringUnits) -> np.ndarray:
    tokens = _tokenise(texts).values.dictionary_encode()
    return units.of(tokens.dictionary)[tokens.indices.to_numpy()]


def _ngram_codes(classes: np.ndarray, n_classes: int, order: int) -> np.ndarray:
    """Encode each token's class n-gram as an integer, left-padding texts with end tokens."""
    codes = classes.copy()
    lagged = classes
    within_text = np.ones(len(classes), bool)
    for lag in range(1, order):
        lagged = np.roll(lagged, 1)
        within_text &= lagged != 0
        codes += lagged * within_text * n_classes**lag
    return codes


def _to_dense_array(counts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Collect counts keyed by flat index into a dense array. `shape` bounds the rows collected."""
    dense = np.zeros(math.prod(shape))
    for batch in counts.toArrow().to_batches():
        dense[batch["key"].to_numpy()] = batch["count"].to_numpy()
    return dense.reshape(shape)


def witten_bell(counts: np.ndarray) -> np.ndarray:
    """Estimate P(last axis | earlier axes), interpolating with lower orders down to uniform."""
    lower_order = (
        witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    n_types = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + n_types * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_types
    )


@dataclass(frozen=True)
class ClassModel:
    """A trained model. `vocabulary` holds `(word, count, word_class)` for every training token.

    P(word | class) is `(count + smoothing) / class_masses[word_class]`. Every class except the
    end token's reserves probability mass for one out-of-vocabulary word.
    """

    vocabulary: DataFrame
    units: ClusteringUnits
    classes: np.ndarray
    transitions: np.ndarray
    class_masses: np.ndarray
    smoothing: float
    n_tokens: int
    n_types: int


def train_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    order: int = 3,
    max_frequent_words: int = 2048,
    endings: int = 1024,
    sweeps: int = 8,
    smoothing: float = 0.1,
) -> ClassModel:
    """Train a model on the full `text` of every row of `docs`, including duplicate rows.

    Up to `max_frequent_words` words are clustered individually, and the rest in `endings` suffix
    buckets. At most `(max_frequent_words + endings)^2 + n_classes^order` counts are collected to
    the driver. A null text is a single end token. With empty input, all classes are equally likely.
    """
    if n_classes < 2 or order < 1 or endings < 1 or smoothing <= 0:
        raise ValueError(
            "A model needs two classes, an order, an ending and some smoothing"
        )
    token_counts = count_keys(docs, lambda texts: _tokenise(texts).values, "string")
    words = materialize_as_table(token_counts.withColumnRenamed("key", "word"))
    frequent = words.filter(
        col("count") >= max(count_threshold(words, max_frequent_words), 2)
    )
    frequent_words = sorted(
        row.word for row in frequent.collect() if row.word != END_TOKEN
    )
    units = ClusteringUnits(pa.array([END_TOKEN, *frequent_words]), endings)

    def encode_unit_bigrams(texts: pa.Array) -> np.ndarray:
        return _ngram_codes(_unit_sequence(texts, units), len(units), 2)

    bigrams = _to_dense_array(
        count_keys(docs, encode_unit_bigrams, "long"), (len(units), len(units))
    )
    classes = exchange_classes(bigrams, n_classes, sweeps)

    def encode_class_ngrams(texts: pa.Array) -> np.ndarray:
        return _ngram_codes(classes[_unit_sequence(texts, units)], n_classes, order)

    @arrow_udf("long")
    def get_word_class(tokens: pa.Array) -> pa.Array:
        return pa.array(classes[units.of(tokens)])

    ngrams = _to_dense_array(
        count_keys(docs, encode_class_ngrams, "long"), (n_classes,) * order
    )
    vocabulary = words.withColumn("word_class", get_word_class("word"))
    tokens_per_class, types_per_class = np.zeros((2, n_classes), np.int64)
    for class_id, *totals in (
        vocabulary.groupBy("word_class").agg(F.sum("count"), count("*")).collect()
    ):
        tokens_per_class[class_id], types_per_class[class_id] = totals
    class_vocab_sizes = np.concatenate([[1], types_per_class[1:] + 1])
    return ClassModel(
        vocabulary=vocabulary,
        units=units,
        classes=classes,
        transitions=witten_bell(ngrams),
        class_masses=tokens_per_class + smoothing * class_vocab_sizes,
        smoothing=smoothing,
        n_tokens=int(tokens_per_class.sum()),
        n_types=int(types_per_class.sum()),
    )


def _score_with_common_words(
    docs: DataFrame, model: ClassModel, common_vocab: pa.Table
) -> DataFrame:
    """Score each text treating words outside `common_vocab` as unknown, and list those words."""
    units = model.units
    classes = model.classes
    smoothing = model.smoothing
    n_classes = len(model.class_masses)
    order = model.transitions.ndim
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (
            common_vocab["word"].combine_chunks(),
            np.append(common_vocab["count"].to_numpy(), 0),
            np.log10(model.transitions / model.class_masses).ravel(),
        )
    )

    def score_chunk(chunk: pa.RecordBatch) -> tuple:
        common_words, common_counts, class_scores = broadcast_tables.value
        tokens, n_tokens = _tokenise(chunk["text"])
        encoded = tokens.dictionary_encode()
        text_indices = parent_indices(n_tokens)
        codes = encoded.indices.to_numpy()
        counts = common_counts[vocabulary_indices(encoded.dictionary, common_words)][
            codes
        ]
        ngrams = _ngram_codes(
            classes[units.of(encoded.dictionary)][codes], n_classes, order
        )
        n_unknown = np.bincount(text_indices[counts == 0], minlength=len(n_tokens))
        return (
            n_tokens,
            n_tokens - n_unknown,
            np.bincount(text_indices, np.log10(counts + smoothing)),
            np.bincount(text_indices, class_scores[ngrams]),
            to_list_array(tokens.filter(counts == 0), n_unknown),
        )

    schema = "n_tokens long, n_known long, by_word double, by_class double, others array<string>"
    return map_texts(docs.select("doc_id", "text"), score_chunk, schema)


def score_texts(
    docs: DataFrame, model: ClassModel, max_broadcast_words: int = 300_000
) -> DataFrame:
    """Score the full `text` of each row of `docs`.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` (log10 probability),
    `perplexity`, and a baseline `unigram_score` computed from smoothed word counts only. A null or
    empty text is a single end token. Duplicate rows are preserved, and other columns are not read.
    `max_broadcast_words` affects only the execution plan, not the scores.
    """
    is_common = col("count") >= count_threshold(model.vocabulary, max_broadcast_words)
    words = model.vocabulary.select("word", "count")
    partial_scores = materialize_with_row_ids(
        _score_with_common_words(docs, model, words.filter(is_common).toArrow()), "row"
    )
    correction = log10(col("count") / model.smoothing + 1)
    rare_word_corrections = (
        partial_scores.select("row", explode("others").alias("word"))
        .join(words.filter(~is_common), "word")
        .groupBy("row")
        .agg(count("*").alias("n_rare"), F.sum(correction).alias("gain"))
    )
    word_score = col("by_word") + coalesce("gain", lit(0.0))
    n_tokens = col("n_tokens")
    log_total_mass = math.log10(model.n_tokens + model.smoothing * (model.n_types + 1))
    score = word_score + col("by_class")
    return partial_scores.join(rare_word_corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        (word_score - n_tokens * log_total_mass).alias("unigram_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )
