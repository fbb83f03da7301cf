import hashlib
import random

from quarterbook.llm import queries
from quarterbook.llm.decontamination import find_contamination
from quarterbook.llm.positional_index import build_index
from tests.llm.corpus import (
    SCHEMAS,
    assert_rows,
    documents,
    plain_words,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import make_df


def covered(words, items, window, slop):
    """Return the number of words covered by any match, and the ids of the matching items."""
    covered_positions, item_ids = set(), set()
    for item_id, text in items:
        item_words = plain_words(text)
        for offset in range(max(len(item_words) - window + 1, 1) if item_words else 0):
            phrase = item_words[offset : offset + window]
            for start in (n for n, word in enumerate(words) if word == phrase[0]):
                remaining = iter(
                    range(start, min(start + len(phrase) + slop, len(words)))
                )
                positions = [
                    next((n for n in remaining if words[n] == word), None)
                    for word in phrase
                ]
                if None not in positions:
                    covered_positions.update(range(start, positions[-1] + 1))
                    item_ids.add(item_id)
    return len(covered_positions), item_ids - {None}


def test_hits_and_items_match_brute_force(spark, tmp_path):
    rng = random.Random(6)
    passage = generate_text(rng, 14)
    items = [
        (9, passage),
        (10, passage),
        (10, passage),
        (2, "Short, item"),
        (3, None),
        (4, "?!"),
    ]
    items += [(None, "no id"), (5, "x")]
    words = passage.split()
    texts = [
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 5)} {' - '.join(words[2:13])} SHORT ITEM",
        " ".join(words[:9]),
        " ".join(words[9:]),
        " ".join([*words[:7], "inserted", *words[7:]]),
        "short short item item",
    ]
    rows = with_edge_case_rows(texts)

    def build_expected_row(doc_id, text):
        n_hit, item_ids = covered(plain_words(text), items, 10, 0)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        return doc_id, len(plain_words(text)), n_hit, len(item_ids), digest, n_hit > 0

    folder = write_corpus(tmp_path, documents=rows, benchmark=items)
    assert_rows(
        queries.benchmark_contamination(spark, folder),
        "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
        "contaminated boolean",
        [build_expected_row(*row) for row in rows],
    )


def test_proximity_search_matches_brute_force_across_segments_and_blocks(spark):
    rng = random.Random(7)
    texts, benchmark_texts = (
        [
            " ".join(
                rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randint(*length_range))
            )
            for _ in range(n)
        ]
        for n, *length_range in ((150, 0, 40), (12, 3, 8))
    )
    items = list(enumerate(benchmark_texts))
    index = build_index(documents(spark, enumerate(texts)), segment_bytes=300)
    benchmark = make_df(spark, items, SCHEMAS["benchmark"])
    results = find_contamination(
        index, benchmark, window=5, slop=2, block_bytes=60
    ).collect()
    assert len(results) == len(texts) and any(
        row.n_near > row.n_hit > 0 for row in results
    )
    for row in results:
        words = texts[row.doc_id].split()
        assert (row.n_hit, set(row.item_ids)) == covered(words, items, 5, 0)
        assert (row.n_near, {x.item_id for x in row.passages}) == covered(
            words, items, 5, 2
        )


def test_long_run_of_repeated_word_merges_into_one_passage(spark):
    index = build_index(documents(spark, [(1, "start " + "echo " * 200_000)]))
    benchmark = make_df(spark, [(1, "echo " * 50_000)], SCHEMAS["benchmark"])
    assert find_contamination(index, benchmark).first().passages == [
        (1, 200_001, 1, True)
    ]
