"""Tests for license detection. The license statements and their misspellings are synthetic test data."""

import random

import pytest

from tests.llm.texts import (
    documents,
    collect_checked_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts
from wakeline.llm.licenses import LICENSE_NAMES, Notice, scan_licenses


def run_license_scan(spark, texts, *notices):
    return collect_dicts(scan_licenses(documents(spark, enumerate(texts)), *notices))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_seed_matching_finds_all_notices_within_max_edit_distance(spark):
    rng = random.Random(6)
    notice = Notice("mpl", "mozilla public license", 2)
    texts = []
    for seed in range(150):
        chars = list(notice.phrase)
        for _ in range(seed % 5):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", " "])
        texts.append(
            f"{generate_text(seed, seed % 3)} {''.join(chars)} {generate_text(seed, seed % 2)}"
        )
    for text, row in zip(texts, run_license_scan(spark, texts, [notice]), strict=True):
        words = text.split()
        ngrams = (
            " ".join(words[start:stop])
            for stop in range(len(words) + 1)
            for start in range(stop)
        )
        min_edits = min(edit_distance(ngram, notice.phrase) for ngram in ngrams)
        assert [match["edits"] for match in row["notices"]] == (
            [min_edits] if min_edits <= 2 else []
        ), text


def test_license_names_match_every_whole_word_occurrence(spark):
    texts = [
        "MIT-License, mit\nlicense; the General  Public License",
        "permit license",
        "mit licensed",
        "émit license",
    ]
    first, *others = run_license_scan(spark, texts, LICENSE_NAMES)
    assert [(match["label"], match["word"]) for match in first["notices"]] == [
        ("mit", 0),
        ("mit", 2),
        ("gpl", 5),
    ]
    assert (first["n_words"], first["licenses"], first["score"]) == (
        8,
        ["gpl", "mit"],
        1,
    )
    assert not any(row["notices"] for row in others)


def test_spans_are_character_offsets_into_original_text(spark):
    text = "Été 😀 ...  Relased under   the MIT Licence! More."
    (row,) = run_license_scan(spark, [text])
    (match,) = row["notices"]
    assert text[match["start"] : match["stop"]] == "Relased under   the MIT Licence"
    assert (match["edits"], row["licenses"], row["score"]) == (
        2,
        ["mit"],
        pytest.approx(1 - 2 / 30),
    )


def test_selects_best_match_among_similar_notices(spark):
    expected = {
        "Licensed under CC BY 4.0": ["cc-by"],
        "Licenced under CC BY-NC 4.0": ["cc-by-nc"],
        "licensed under cc by-nd": ["cc-by-nd"],
        "All rights reserved": ["proprietary"],
    }
    assert {
        row["text"]: row["licenses"] for row in run_license_scan(spark, expected)
    } == expected


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    docs = documents(
        spark, [*edge_case_rows(), (20, f"{generate_text(1, 50_000)} Apache License")]
    )
    *edge_cases, long_doc = collect_checked_rows(
        scan_licenses(with_conflicting_columns(docs, "score", "notices"))
    )
    assert [(row["licenses"], row["score"]) for row in edge_cases] == [([], 0)] * len(
        edge_case_rows()
    )
    assert [row["n_words"] for row in edge_cases[:5]] == [0, 0, 0, 2, 120]
    assert [(match["label"], match["word"]) for match in long_doc["notices"]] == [
        ("apache", 50_000)
    ]


def test_empty_notice_list_matches_nothing_and_match_all_notice_is_rejected(spark):
    assert run_license_scan(spark, ["mit license"], [])[0]["notices"] == []
    with pytest.raises(ValueError, match="any text"):
        run_license_scan(spark, [], [Notice("x", "ab", 2)])
