from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    documents,
    load_reference_tokenizer,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts
from wakeline.llm.packing import (
    PackingPlan,
    assemble_sequences,
    split_into_pieces,
    pack,
)


def sequential_packing_gaps(lengths, capacity):
    """Return the unused capacity of each sequence when the same packing algorithm places one piece at a time."""
    large_pieces = sorted(length for length in lengths if 3 * length > capacity)
    gaps = []
    while large_pieces:
        gaps.append(capacity - large_pieces.pop())
        if candidates := [length for length in large_pieces if length <= gaps[-1]]:
            large_pieces.remove(candidates[-1])
            gaps[-1] -= candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if not any(gap >= length for gap in gaps):
            gaps.append(capacity)
        gaps[gaps.index(min(gap for gap in gaps if gap >= length))] -= length
    return sorted(gaps)


def get_sequence_gaps(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(capacity - length for length in sequence_lengths.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=150))
def test_plan_sequence_count_matches_sequential_packing(lengths):
    assert PackingPlan(Counter(lengths), 30).n_sequences == len(
        sequential_packing_gaps(lengths, 30)
    )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    counts = np.random.default_rng(0).integers(1, 10**9, 2048).tolist()
    assert len(PackingPlan(dict(enumerate(counts, 1)), 2048).placements) < 2048 * 11


def test_packing_skewed_lengths_and_duplicate_rows_does_not_depend_on_partitioning(
    spark,
):
    length_expr = "if(id % 3 = 0, 7, 1 + pmod(hash(id % 900), 100)) AS length"
    pieces_df = spark.range(1200).selectExpr(
        "id % 900 AS doc_id", "0 AS piece", length_expr, "'r' AS rank", "'o' AS offset"
    )
    packed_df = pack(pieces_df, 100)
    rows = collect_dicts(packed_df)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "rank",
        "sequence_id",
        "offset",
    ]
    assert len(rows) == 1200 and get_sequence_gaps(
        rows, 100
    ) == sequential_packing_gaps([row["length"] for row in rows], 100)
    assert_same_rows(pack(pieces_df.repartition(5), 100), packed_df)


def test_edge_case_documents_round_trip_through_packing(spark):
    tokenizer = load_reference_tokenizer()
    corpus = [*edge_case_rows(), (30, " a" * 255), (31, " a" * 256), (32, " a" * 511)]
    packed_df = pack(
        split_into_pieces(
            with_conflicting_columns(documents(spark, corpus), "ids"), capacity=256
        ),
        256,
    )
    expected = Counter()
    for doc_id, text in corpus:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, stop in enumerate(reversed(range(len(token_ids), 0, -256))):
            expected[
                doc_id, piece_index, tuple(token_ids[max(stop - 256, 0) : stop])
            ] += 1

    actual = Counter()
    for sequence in collect_dicts(assemble_sequences(packed_df)):
        token_ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert len(token_ids) <= 256
        for piece in sequence["pieces"]:
            actual[
                piece["doc_id"],
                piece["piece"],
                tuple(token_ids[piece["offset"] :][: piece["length"]]),
            ] += 1
    assert actual == expected
    spans = sorted(
        (row["doc_id"], row["start"], row["length"])
        for row in collect_dicts(packed_df.filter("doc_id IN (30, 31, 32)"))
    )
    assert spans == [
        (30, 0, 256),
        (31, 0, 1),
        (31, 1, 256),
        (32, 0, 256),
        (32, 256, 256),
    ]


@pytest.mark.parametrize("length", ["0", "101", "int(NULL)"])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="1 to 100 tokens"):
        pack(spark.sql(f"SELECT 1 AS doc_id, 0 AS piece, {length} AS length"), 100)
