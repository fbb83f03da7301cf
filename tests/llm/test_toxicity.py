"""Toxicity classifier tests. The insults and their obfuscated variants are synthetic."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quarterbook.llm import queries
from quarterbook.llm.string_kernel import DECAY, GAPS, LENGTH, Landmarks, Subsequences
from quarterbook.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    SCHEMAS,
    documents,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import make_df, to_sorted_tuples

INSULTS = ["idiot", "moron", "stupid", "worthless"]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    toxic = [int(n % 5 == 0) for n in range(400)]
    texts = [
        f"{generate_text(rng, 30)} {rng.choice(INSULTS) * x} {generate_text(rng, 30)}"
        for x in toxic
    ]
    labels = [(n, 1, x) for n, x in enumerate(toxic)]
    return with_edge_case_rows(texts), [
        *labels,
        labels[0],
        (400, 1, 0),
        (401, 1, None),
        (None, 1, 1),
    ]


def test_string_kernel_counts_shared_subsequences():
    def extract_features(word):
        padded, features = f"^{word}$".encode(), Counter()
        for indices in combinations(range(len(padded)), LENGTH):
            if (gaps := indices[-1] - indices[0] + 1 - LENGTH) <= GAPS:
                features[tuple(padded[n] for n in indices)] += DECAY**gaps
        norm = sum(weight**2 for weight in features.values()) ** 0.5
        return Counter({key: weight / norm for key, weight in features.items()})

    words = ["stupid", "stuxpid", "cupid", "clown", "ñu", "a"]
    expected = [
        [
            sum(x * extract_features(b)[k] for k, x in extract_features(a).items())
            for b in words
        ]
        for a in words
    ]
    landmarks = Landmarks(pa.array(words))
    word_counts = np.ones(len(words), int)
    assert landmarks.kernel(pa.array(words), word_counts) == pytest.approx(
        np.array(expected)
    )
    embeddings = landmarks.embed(pa.array(words), word_counts)
    assert embeddings @ embeddings.T == pytest.approx(np.array(expected), abs=1e-5)
    weights = np.arange(embeddings.shape[1], dtype=float)
    lookup_scores = Subsequences(pa.array(words)).weighted(landmarks.table(weights))
    assert lookup_scores == pytest.approx(embeddings @ weights, abs=1e-4)


def test_classifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    rows, labels = corpus
    held_out = {n for n in range(400) if zlib.crc32(str(n).encode()) % 4 == 2}
    flipped_labels = [
        (n, quality, 1 - toxic if n in held_out else toxic)
        for n, quality, toxic in labels
    ]
    scores = queries.toxicity_scores(
        spark, write_corpus(tmp_path, documents=rows, labels=flipped_labels)
    )
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    assert [dtype for _, dtype in scores.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    scored = scores.collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    predictions = {
        row.doc_id: row.predicted for row in scored if row.held_out and row.doc_id < 400
    }
    assert predictions == {n: int(n % 5 == 0) for n in held_out}


def test_detects_obfuscated_insults_and_insults_in_long_texts(spark, corpus):
    rows, labels = corpus
    model = train_toxicity(
        documents(spark, rows), make_df(spark, labels, SCHEMAS["labels"])
    )
    rng = random.Random(9)
    obfuscated = [
        "I.D.I.O.T",
        "m o r o n",
        "stu-pid",
        "stuupid",
        "idiiot",
        "worthxless",
        "mo*ron",
    ]
    toxic = [f"bala {word} kime" for word in obfuscated] + [
        f"{generate_text(rng, 30_000)} idiot"
    ]
    clean = ["", None, "bala studio kime", generate_text(rng, 30_000)]
    scores = to_sorted_tuples(
        score_toxicity(documents(spark, enumerate(toxic + clean)), model),
        "doc_id",
        "score",
    )
    assert [score >= 0.3 for _, score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )


def test_all_scores_are_low_without_toxic_labels(spark):
    docs = documents(spark, [(1, "idiot"), (2, None)])
    model = train_toxicity(docs, make_df(spark, [(1, 1, 0)], SCHEMAS["labels"]))
    assert [
        row.score for row in score_toxicity(docs, model).collect()
    ] == pytest.approx([0.05] * 2)
