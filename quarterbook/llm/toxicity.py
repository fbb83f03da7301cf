"""Toxicity scoring with a sentence-level SVM and a subsequence string kernel.

A document is scored by its most toxic sentence, so one insult is not diluted by a long text.
Document labels propagate to sentences as in multiple-instance learning: every sentence of a clean
document is clean, and the top-scoring one of a toxic document is toxic. Training alternates between
selecting each document's top-scoring sentence in Spark and refitting the SVM on those sentences.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    length,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
)

from quarterbook.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    expand_ranges,
    sorted_distinct,
)
from quarterbook.llm.frames import (
    bounded_sample,
    map_texts,
    materialize_lookup,
    select_consistent_labels,
)
from quarterbook.llm.linear import (
    LinearModel,
    calibrate,
    fit_linear,
    sigmoid,
    squared_hinge_loss,
)
from quarterbook.llm.string_kernel import SLOT_BITS, Landmarks, Subsequences
from quarterbook.llm.words import (
    WHITE_SPACE,
    vocabulary_indices,
    split_words,
    strings_to_bytes,
    bytes_to_strings,
)
from quarterbook.workspace import materialize_as_table

# Longer sentences and words are split into chunks, all of which are scored.
MAX_SENTENCE_WORDS = 12
MAX_WORD_LENGTH = 64
# Number of candidate landmark words taken from each toxic document.
CANDIDATES_PER_DOCUMENT = 3

WordScorer = Callable[[pa.Array], np.ndarray]


class _Sentences:
    """The sentences in a batch of texts, each represented as a set of words."""

    def __init__(self, texts: pa.Array):
        words, text_ids = _tokenise(pc.replace_substring(texts, "\n", ". "))
        encoded = words.dictionary_encode()
        data, offsets = strings_to_bytes(words)
        is_end = np.isin(np.frombuffer(data, np.uint8)[offsets[1:] - 1], list(b".!?"))
        is_start = _split_long_runs(
            (np.diff(text_ids, prepend=-1) > 0) | np.roll(is_end, 1), MAX_SENTENCE_WORDS
        )
        pairs = sorted_distinct(
            (np.cumsum(is_start) - 1) << 32 | encoded.indices.to_numpy()
        )
        self.vocabulary = encoded.dictionary
        self._sentence = pairs >> 32
        self._word = pairs & 0xFFFFFFFF
        self._text_of = text_ids[is_start]
        self._texts = len(texts)

    def worst(self, scorer: WordScorer) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Sum word scores by sentence; return each text's top score, sentence count and top sentence."""
        sentence_scores = np.bincount(
            self._sentence, scorer(self.vocabulary)[self._word]
        )
        order = np.lexsort((-sentence_scores, self._text_of))
        top_ids = order[np.diff(self._text_of[order], prepend=-1) > 0]
        scores = np.zeros(self._texts)
        sizes = np.zeros(self._texts, np.int64)
        lengths = np.bincount(self._sentence)
        scores[self._text_of[top_ids]], sizes[self._text_of[top_ids]] = (
            sentence_scores[top_ids],
            lengths[top_ids],
        )
        _, positions = expand_ranges(
            sizes_to_offsets(lengths)[top_ids], lengths[top_ids]
        )
        counts = np.bincount(self._text_of, minlength=self._texts)
        return (
            scores,
            counts,
            to_list_array(self.vocabulary.take(self._word[positions]), sizes),
        )


def _split_long_runs(is_start: np.ndarray, max_length: int) -> np.ndarray:
    """Return the `is_start` mask with extra run starts so that no run exceeds `max_length`."""
    positions = np.arange(len(is_start))
    return (positions - np.maximum.accumulate(positions * is_start)) % max_length == 0


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words and their text indices, merging letters spaced `l i k e` this into one word."""
    words = split_words(texts, WHITE_SPACE)
    if (pc.max(pc.binary_length(words.values)).as_py() or 0) > MAX_WORD_LENGTH:
        wrapped = pc.replace_substring_regex(
            texts, rf"[^\t-\r ]{{{MAX_WORD_LENGTH}}}", r"\0 "
        )
        words = split_words(wrapped, WHITE_SPACE)
    (data, offsets), text_ids = strings_to_bytes(words.values), words.texts()
    is_single_char = np.diff(offsets) == 1
    is_start = np.ones(len(offsets), bool)
    is_start[1:-1] = ~(
        is_single_char[1:] & is_single_char[:-1] & (text_ids[1:] == text_ids[:-1])
    )
    is_start = _split_long_runs(is_start, MAX_WORD_LENGTH)
    return bytes_to_strings(data, offsets[is_start]), text_ids[is_start[:-1]]


def _calibration_features(
    max_scores: np.ndarray, sentence_counts: np.ndarray
) -> np.ndarray:
    """Build calibration features, including length because longer texts score higher by chance."""
    return np.column_stack([max_scores, np.log1p(sentence_counts)])


def _strip_punctuation(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(words, "[[:punct:]]+", "")


@dataclass(frozen=True)
class ToxicityModel:
    """A `table` of SVM weights by subsequence hash slot, and the `calibration` to log odds."""

    table: np.ndarray
    calibration: LinearModel


def _make_kernel_scorer(docs: DataFrame, slot_weights: np.ndarray) -> WordScorer:
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(slot_weights)
    return lambda words: Subsequences(words).weighted(broadcast_weights.value)


def _choose_landmarks(
    sample: DataFrame, toxic_rate: float, n_landmarks: int
) -> pa.Table:
    """Return `(word, evidence)` for the strongest toxicity indicators and as many frequent words.

    Each toxic document contributes only its top-scoring words, so that a cluster of near-duplicates
    cannot fill the list with its own rare words.
    """
    normalised_text = regexp_replace(lower("text"), r"\p{Punct}", "")
    words = sample.select(
        "doc_id",
        "label",
        explode(array_distinct(split(normalised_text, r"\s+"))).alias("word"),
    ).filter(length("word").between(2, MAX_WORD_LENGTH))
    n_toxic, n_docs = F.sum("label"), count("*")
    evidence = ((n_toxic - toxic_rate * n_docs) / (n_docs + 3)).alias("evidence")
    word_stats = materialize_as_table(
        words.groupBy("word").agg(evidence, n_docs.alias("seen"))
    )
    ranked_words = sort_array(collect_list(struct("evidence", "word")), asc=False)
    toxic_words = (
        words.filter("label = 1")
        .join(word_stats, "word")
        .groupBy("doc_id")
        .agg(F.slice(ranked_words, 1, CANDIDATES_PER_DOCUMENT).alias("nominated"))
        .select(inline("nominated"))
        .distinct()
        .orderBy(desc("evidence"), "word")
        .limit(n_landmarks - n_landmarks // 2)
    )
    frequent_words = (
        word_stats.orderBy(desc("seen"), "word")
        .limit(n_landmarks // 2)
        .select("evidence", "word")
    )
    return toxic_words.union(frequent_words).distinct().toArrow().sort_by("word")


def _most_toxic_sentences(sample: DataFrame, scorer: WordScorer) -> pa.Table:
    def select_top_sentences(batch: pa.RecordBatch) -> tuple:
        return _Sentences(batch["text"]).worst(scorer)

    top_sentences = map_texts(
        sample,
        select_top_sentences,
        "score double, sentences long, words array<string>",
    )
    return top_sentences.toArrow().sort_by("doc_id")


def _embed(sentences: pa.Table, landmarks: Landmarks) -> np.ndarray:
    word_lists = (batch["words"] for batch in sentences.to_batches(500))
    return np.vstack(
        [landmarks.embed(x.flatten(), x.value_lengths().to_numpy()) for x in word_lists]
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 6000,
    n_landmarks: int = 768,
    n_iterations: int = 3,
    penalty: float = 10.0,
) -> ToxicityModel:
    """Train a model on the `text` of documents whose `toxic` label in `labels` is 1 or 0.

    At most `max_labelled` documents are sampled by id hash and read in full. Each iteration
    collects only one sentence per document. Null and conflicting labels are ignored, and rows are
    deduplicated by id and by text. If either class is missing or there are no words, the model
    always predicts the smoothed rate of toxic labels, which is 0.1 if there are no labels.
    """
    sampled_labels = materialize_lookup(
        bounded_sample(
            select_consistent_labels(labels, "toxic"), max_labelled, "doc_id"
        )
    )
    sample = materialize_as_table(
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    n_docs, n_toxic = sample.agg(count("*"), count_if(col("label") == 1)).first()
    landmark_table = (
        _choose_landmarks(sample, n_toxic / n_docs, n_landmarks)
        if 0 < n_toxic < n_docs
        else None
    )
    if not landmark_table:
        prior_odds = (n_toxic + 0.1) / (n_docs - n_toxic + 0.9)
        constant_model = LinearModel(np.zeros(2), np.log(prior_odds))
        return ToxicityModel(np.zeros(1 << SLOT_BITS, np.float32), constant_model)

    vocabulary = landmark_table["word"].combine_chunks()
    evidence = np.append(landmark_table["evidence"], 0).clip(0) ** 4
    landmarks = Landmarks(vocabulary)
    top_sentences = _most_toxic_sentences(
        sample,
        lambda words: evidence[
            vocabulary_indices(_strip_punctuation(words), vocabulary)
        ],
    )
    doc_labels = top_sentences["label"].to_numpy()
    hard_negatives = []
    for _ in range(n_iterations):
        # Hard negative mining: clean sentences that violated the margin stay in the training set.
        features = np.vstack([_embed(top_sentences, landmarks), *hard_negatives])
        targets = np.pad(doc_labels, (0, len(features) - len(doc_labels)))
        svm = fit_linear(features, targets, squared_hinge_loss, penalty)
        hard_negatives = [features[(targets == 0) & (svm(features) > -1)]]
        slot_weights = landmarks.table(svm.weights)
        top_sentences = _most_toxic_sentences(
            sample, _make_kernel_scorer(sample, slot_weights)
        )
    return ToxicityModel(
        slot_weights,
        calibrate(
            _calibration_features(top_sentences["score"], top_sentences["sentences"]),
            doc_labels,
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `(doc_id, score, evidence)` for each row of `docs`, based only on its full `text`.

    `score` is the probability of being toxic, and `evidence` holds the words of the most toxic
    sentence. A null or empty text is scored as an empty sentence. Duplicate rows are preserved,
    other columns are not read, and no shuffle is needed.
    """
    scorer = _make_kernel_scorer(docs, model.table)
    calibration = model.calibration

    def score_batch(batch: pa.RecordBatch) -> tuple:
        max_scores, sentence_counts, words = _Sentences(batch["text"]).worst(scorer)
        return (
            sigmoid(calibration(_calibration_features(max_scores, sentence_counts))),
            words,
        )

    return map_texts(
        docs.select("doc_id", "text"),
        score_batch,
        "score double, evidence array<string>",
    )
