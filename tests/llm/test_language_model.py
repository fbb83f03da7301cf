import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarterbook.llm import queries
from quarterbook.llm.language_model import score_texts, train_class_model, witten_bell
from quarterbook.llm.word_classes import exchange_classes
from tests.llm.corpus import (
    assert_rows,
    documents,
    generate_text,
    spaced_words,
    with_edge_case_rows,
    write_corpus,
)

SENTENCE_PARTS = [
    ["the", "a", "one"],
    ["cat", "dog", "owl", "fox"],
    ["sees", "eats", "hears"],
]


def sentences(rng, count):
    return " ".join(rng.choice(part) for _ in range(count) for part in SENTENCE_PARTS)


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(3)
    return [sentences(rng, rng.randint(1, 9)) for _ in range(150)]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return train_class_model(
        documents(spark, enumerate(training_texts)), n_classes=4, endings=4
    )


def test_token_counts_and_unigram_scores_match_brute_force(spark, tmp_path):
    rng = random.Random(4)
    rows = with_edge_case_rows(
        [generate_text(rng, 40) + " </s> THE\vthe" for _ in range(60)]
    )
    held_out = {
        id_: id_ is not None and zlib.crc32(str(id_).encode()) % 10 == 0
        for id_, _ in rows
    }
    counts = Counter(
        t
        for id_, text in rows
        if not held_out[id_]
        for t in [*spaced_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def expected_row(id_, text):
        token_counts = [counts[token] for token in [*spaced_words(text), None]]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        return (
            id_,
            held_out[id_],
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            score,
        )

    assert_rows(
        queries.language_model_scores(spark, write_corpus(tmp_path, documents=rows)),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double",
        [expected_row(*row) for row in rows],
    )


def test_exchange_clustering_recovers_parts_of_speech(model):
    classes = {row.word: row.word_class for row in model.vocabulary.collect()}
    assert sorted(
        sorted({classes[word] for word in part}) for part in SENTENCE_PARTS
    ) == [[1], [2], [3]]


def test_exchange_clustering_reaches_local_optimum():
    tokens = np.random.default_rng(5).zipf(1.5, 3000) % 20
    bigrams = np.zeros((20, 20))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)

    def log_likelihood(classes):
        pairs = Counter(zip(classes[np.roll(tokens, 1)], classes[tokens])).values()
        sizes = Counter(classes[tokens]).values()
        return sum(n * math.log(n) for n in pairs) - 2 * sum(
            n * math.log(n) for n in sizes
        )

    assignments = exchange_classes(bigrams, 5, sweeps=50)
    candidates = (
        np.where(np.arange(20) == unit, target, assignments)
        for unit in range(1, 20)
        for target in range(1, 5)
    )
    assert max(map(log_likelihood, candidates)) <= log_likelihood(assignments) + 1e-5


@pytest.mark.parametrize("broadcast_words", [0, 5, 1000])
def test_scores_combine_transition_and_emission_probabilities(
    spark, model, training_texts, broadcast_words
):
    def to_class_sequence(tokens):
        return [0, 0, *model.classes[model.units.of(pa.array(tokens))]]

    counts, trigrams = Counter(), np.zeros((4, 4, 4))
    for tokens in ([*text.split(), ""] for text in training_texts):
        counts.update(tokens)
        path = to_class_sequence(tokens)
        np.add.at(trigrams, (path[:-2], path[1:-1], path[2:]), 1)
    transitions = witten_bell(trigrams)
    assert transitions.sum(axis=-1) == pytest.approx(np.ones((4, 4)))
    class_totals = np.bincount(
        to_class_sequence(list(counts))[2:], np.array(list(counts.values())) + 0.1
    )
    class_totals[1:] += 0.1

    def expected_score(text):
        tokens = [*text.split(), ""]
        path = to_class_sequence(tokens)
        return sum(
            math.log10(
                transitions[*path[n : n + 3]]
                * (counts[token] + 0.1)
                / class_totals[path[n + 2]]
            )
            for n, token in enumerate(tokens)
        )

    texts = [
        "the cat sees a dog eats",
        "cat the a sees eats dog",
        "the unheard sees",
        "",
    ]
    scored = sorted(
        score_texts(
            documents(spark, enumerate(texts)), model, broadcast_words
        ).collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        list(map(expected_score, texts))
    )
    assert [row.n_known for row in scored] == [7, 7, 3, 1]
    assert scored[0].perplexity < 5 < 100 < scored[1].perplexity
