import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    documents,
    collect_checked_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, get_physical_plan
from wakeline.llm.repeated_spans import (
    find_repeated_spans,
    bytes_outside_spans,
    remove_repeated_spans,
)
from wakeline.llm.suffix_array import permuted_lcp_array, suffix_array


def brute_force_spans(texts, window):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + window])
        for data in encoded
        for i in range(len(data) - window + 1)
    )
    result = []
    for data in encoded:
        spans = []
        for pos in (
            i
            for i in range(len(data) - window + 1)
            if counts[hash(data[i : i + window])] > 1
        ):
            start = spans.pop()["start"] if spans and spans[-1]["stop"] >= pos else pos
            spans.append({"start": start, "stop": pos + window})
        result.append(spans)
    return result


def brute_force_passages(texts, window):
    matches_by_text = [
        list(re.finditer(rb"\S+", (text or "").encode())) for text in texts
    ]
    words_by_text = [
        tuple(match[0] for match in matches) for matches in matches_by_text
    ]
    counts = Counter(
        words[i : i + window]
        for words in words_by_text
        for i in range(len(words) - window + 1)
    )
    result = []
    for matches, words in zip(matches_by_text, words_by_text):
        spans = []
        for pos in (
            i
            for i in range(len(words) - window + 1)
            if counts[words[i : i + window]] > 1
        ):
            spans.append(
                (spans.pop()[0] if spans and spans[-1][1] >= pos else pos, pos + window)
            )
        result.append(
            [
                {"start": matches[start].start(), "stop": matches[stop - 1].end()}
                for start, stop in spans
            ]
        )
    return result


def assert_matches_brute_force(rows, window):
    assert [row["repeated_spans"] for row in rows] == brute_force_spans(
        [row["text"] for row in rows], window
    )


@settings(deadline=None, max_examples=300)
@given(
    st.one_of(
        st.binary(max_size=60),
        st.lists(st.sampled_from([b"a", b"ab", b"\0", b"\xff"])).map(b"".join),
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(data):
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text)
    assert order.tolist() == sorted(range(len(data)), key=lambda start: data[start:])
    expected = [
        len(commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *order], order)
    ]
    assert permuted_lcp_array(text, order)[order].tolist() == expected


def test_suffix_array_recursion_on_fibonacci_word():
    prev, data = b"b", b"a"
    while len(data) < 3000:
        prev, data = data, data + prev
    assert suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


def test_handles_length_thresholds_document_boundaries_and_edge_case_rows(spark):
    passage = generate_text(20, 200)
    other_passage = generate_text(21, 200)
    boundary_rows = [
        (10, f"<{passage[:400]}>"),
        (11, f"[[{passage[:400]}]]"),
        (12, f"<{passage[500:899]}>"),
        (13, f"[{passage[500:899]}]"),
        (14, "x" * 400),
        (15, "y" * 401),
        (16, "ab" * 9000),
        (17, other_passage[:300]),
        (18, other_passage[300:600]),
        (19, other_passage[:600]),
    ]
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows() + boundary_rows), "repeated_spans"
    )
    rows = collect_checked_rows(
        find_repeated_spans(docs).withColumn("kept", bytes_outside_spans())
    )
    assert len(rows) == len(edge_case_rows() + boundary_rows)
    assert_matches_brute_force(rows, 400)
    kept_bytes = {row["doc_id"]: row["kept"] for row in rows}
    assert [kept_bytes[doc_id] for doc_id in (1, 5, 10, 11, 14, 15, 16)] == [
        b"",
        b"",
        b"<>",
        b"[[]]",
        b"x" * 400,
        b"",
        b"",
    ]
    assert [len(kept_bytes[doc_id]) for doc_id in (12, 13, 19)] == [401, 401, 600]


def test_skewed_anchors_and_small_shards_match_brute_force(spark):
    rng = random.Random(1)
    boilerplate = generate_text(1, 12)
    texts = [
        f"{generate_text(seed % 50, 5)} {boilerplate} {generate_text(seed % 37, 5)}"
        for seed in range(120)
    ]
    texts += [
        "".join(rng.choices(["abcabcabc", "abcabd", "é"], k=40)) for _ in range(60)
    ] + texts[:3] * 4
    spans_df = find_repeated_spans(
        documents(spark, enumerate(texts)),
        48,
        max_pieces_per_anchor=3,
        shard_bytes=2000,
    )
    assert_matches_brute_force(collect_dicts(spans_df), 48)


def test_removal_leaves_no_partial_utf8_characters(spark):
    # The two accented characters share their first UTF-8 byte, so that byte is part of the repeated span.
    docs = documents(
        spark,
        [
            (1, "one 0123456789é!"),
            (2, "two-0123456789è?"),
            (3, None),
            (4, "left alone"),
        ],
    )
    texts = {
        row["doc_id"]: row["text"]
        for row in collect_dicts(remove_repeated_spans(docs, 10))
    }
    assert texts == {1: "one !", 2: "two-?", 3: None, 4: "left alone"}


def test_rejects_zero_window_size(spark):
    with pytest.raises(ValueError, match="positive"):
        find_repeated_spans(documents(spark, []), 0)


def test_word_level_passages_match_brute_force(spark):
    rng = random.Random(2)
    boilerplate = generate_text(1, 8)
    texts = [
        f"{generate_text(seed % 50, 5)} {boilerplate}\n\t{generate_text(seed % 37, 5)}"
        for seed in range(120)
    ]
    texts += [
        "".join(rng.choices(["a b ", "a  c\n", "é", " "], k=40)) for _ in range(60)
    ] + texts[:3] * 4
    docs = documents(spark, [*edge_case_rows(), *enumerate(texts, 100)])
    rows = collect_dicts(
        find_repeated_spans(
            docs, max_pieces_per_anchor=3, shard_bytes=2000, min_words=12
        )
    )
    assert [row["repeated_passages"] for row in rows] == brute_force_passages(
        [row["text"] for row in rows], 12
    )
    assert_matches_brute_force(rows, 400)


def test_removes_spans_and_passages_in_single_python_udf_pass(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["a b ", "c  d\n", "é", "è ", "longerword", " "], k=30))
        for _ in range(80)
    ]
    corpus = [
        *enumerate([*texts, None, "", "left alone"]),
        (None, "p q r s t u v w"),
        (None, "p  q r s t u v\tw !"),
    ]
    docs = documents(spark, corpus).selectExpr("*", "text AS row", "'c' AS cut")
    deduped_df = remove_repeated_spans(docs, 30, min_words=8)
    assert get_physical_plan(deduped_df).count("ArrowEvalPython") == 1
    assert (
        get_physical_plan(
            deduped_df.filter("size(repeated_passages) > 0 AND text != ''")
        ).count("ArrowEvalPython")
        == 1
    )
    assert deduped_df.columns == [*docs.columns, "repeated_spans", "repeated_passages"]

    rows = collect_dicts(deduped_df)
    originals = [row["row"] for row in rows]
    assert Counter((row["doc_id"], row["row"]) for row in rows) == Counter(corpus)
    for row, spans, passages in zip(
        rows,
        brute_force_spans(originals, 30),
        brute_force_passages(originals, 8),
        strict=True,
    ):
        data = bytearray((row["row"] or "").encode())
        for span in spans + passages:
            data[span["start"] : span["stop"]] = bytes(span["stop"] - span["start"])
        expected_text = "".join(
            part.decode(errors="ignore") for part in data.split(b"\0")
        )
        assert (row["text"], row["repeated_passages"], row["cut"]) == (
            row["row"] and expected_text,
            passages,
            "c",
        )
        assert row["repeated_spans"] == [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"\0+", data)
        ]


def test_suffix_array_supports_vocabulary_larger_than_16_bits():
    symbols = np.random.default_rng(0).permutation(70_000).astype(np.int32)
    assert np.array_equal(suffix_array(symbols), symbols.argsort())
