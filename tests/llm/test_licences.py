import random

import pytest

from quarterbook.llm import queries
from quarterbook.llm.licence_templates import TEMPLATES, Template
from quarterbook.llm.licences import scan_licences
from tests.llm.corpus import (
    assert_rows,
    documents,
    plain_words,
    with_edge_case_rows,
    write_corpus,
)

LICENCE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def named(doc_id, text):
    words = plain_words(text)
    matches = [
        (start, label)
        for name, label in LICENCE_NAMES.items()
        for phrase in [name.split()]
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({x for _, x in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def test_finds_every_licence_name_occurrence(spark, tmp_path):
    rng = random.Random(2)
    fragments = "GNU General,Public-License|MIT|license|licenses|Apache|cc|BY|é|cc_by|gnu".split(
        "|"
    )
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(200)]
    rows = with_edge_case_rows([*texts, "ends with MIT", "License begins"])
    assert_rows(
        queries.licence_scan(spark, write_corpus(tmp_path, documents=rows)),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string",
        [named(*row) for row in rows],
    )


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    bsd = "Redistribution and use in source and binary forms"
    rest = "with or without modification, are permitted provided that the following conditions are met"
    cases = {
        f"/* {bsd}, {rest.replace('are permitted', 'are hereby allowed')}": {"bsd"},
        f"{bsd.replace('binary', 'other')}, {rest}": set(),
        f"{bsd} is a topic of this essay": set(),
        "Licensed under the Apache License (the one of) Version 2.0": {
            "apache",
            "apache-2.0",
        },
        "Licensed under the Apache License, Version 1.1": {"apache"},
        "Licensed under CC BY-NC 4.0. All rights reserved.": {
            "cc-by",
            "cc-by-nc-4.0",
            "all-rights-reserved",
        },
    }
    texts = [*cases, *(template.wording for template in TEMPLATES)]
    results = [
        row.matches
        for row in sorted(scan_licences(documents(spark, enumerate(texts))).collect())
    ]
    assert {
        text: {match.label for match in doc_matches}
        for text, doc_matches in zip(cases, results)
    } == cases
    assert 0.7 < results[0][0].score < 1
    for template, matches in zip(TEMPLATES, results[len(cases) :]):
        assert (template.label, 1.0) in {
            (match.label, match.score) for match in matches
        }


def test_null_and_empty_texts_have_no_matches(spark):
    actual = scan_licences(documents(spark, [(1, None), (2, "")]))
    assert sorted(actual.collect()) == [(1, 0, []), (2, 0, [])]


def test_rejects_template_without_key_phrases(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licences(documents(spark, []), [Template("x", "notice", "some words")])
