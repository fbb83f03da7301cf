from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.llm.arrays import to_list_array, batch_slices
from quarterbook.llm.words import (
    NON_ALPHANUMERIC,
    WHITE_SPACE,
    hash_suffixes,
    hash_words,
    split_words,
)
from tests.llm.corpus import plain_words, spaced_words

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(st.lists(st.none() | st.text("aZ9 \t\v\x1c\x00_-\x7f\x85É😀")))
def test_split_words_matches_reference_regexes_on_sliced_array(texts):
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    for separators, split in (
        (WHITE_SPACE, spaced_words),
        (NON_ALPHANUMERIC, plain_words),
    ):
        assert to_list_array(*split_words(sliced, separators)).to_pylist() == list(
            map(split, texts)
        )


def test_word_hashes_are_distinct_and_position_independent():
    fragments = ["", "a", "\x00", "é", "abcdefgh", "hgfedcba"]
    words = sorted(set(map("".join, product(fragments, repeat=6))))
    hashes = hash_words(pa.array(words))
    assert len(set(hashes)) == len(words)
    assert (hash_words(pa.array(words[::-1])) == hashes[::-1]).all()


def test_suffix_hashes_ignore_preceding_characters():
    hashes = hash_suffixes(pa.array(["walking", "sing", "ing", "ng", ""]), 3)
    assert hashes[0] == hashes[1] == hashes[2] and len(set(hashes)) == 3


def test_oversized_item_is_batched_separately():
    sizes = np.array([2, 3, 9, 0, 1])
    assert [sizes[batch].tolist() for batch in batch_slices(sizes, 5)] == [
        [2, 3],
        [9],
        [0, 1],
    ]
