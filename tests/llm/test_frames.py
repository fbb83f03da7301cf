import numpy as np
from pyspark.sql.functions import format_string

from quarterbook.llm import frames
from quarterbook.llm.words import WHITE_SPACE, hash_words, split_words


def test_detects_frequent_key_when_every_partial_count_is_one(spark, monkeypatch):
    def single_text_chunks(batches):
        return (batch[n : n + 1] for batch in batches for n in range(len(batch)))

    def hash_tokens(texts):
        return hash_words(split_words(texts, WHITE_SPACE).values).view(np.int64)

    monkeypatch.setattr(frames, "text_chunks", single_text_chunks)
    monkeypatch.setattr(frames, "COUNTED_KEYS", 1)
    docs = spark.range(4000).select(
        format_string("banner a%d b%d", "id", "id").alias("text")
    )

    def get_sorted_counts(sampling_factor):
        counts_df = frames.count_keys(docs, hash_tokens, "long", sampling_factor)
        return sorted(counts_df.toArrow()["count"].to_pylist())

    assert get_sorted_counts(1) == [1] * 8000 + [4000]
    *singleton_counts, banner_count = get_sorted_counts(16)
    assert 3200 < banner_count < 4800 and banner_count != 4000
    assert set(singleton_counts) == {1} and len(singleton_counts) < 700
