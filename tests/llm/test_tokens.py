import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    documents,
    collect_checked_rows,
    load_reference_tokenizer,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from wakeline.llm.tokens import count_tokens
from wakeline.llm.transducer import Transducer

FRAGMENTS = [
    *"'srelvd a1!\n\té中😀\x1c\x85\xa0\0",
    "  ",
    "the",
    "-" * 33,
    "<|endoftext|>",
    "<|endof",
    "<",
]


def read_tokenizer_definition(filename="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer()


@pytest.fixture(scope="module")
def short_chunks():
    """Return a transducer with tiny chunks, so entry states are often mispredicted and the state maps must grow."""
    return Transducer(read_tokenizer_definition(), chunk_bytes=5, max_transitions=2000)


def assert_same_ids(transducer, reference_tokenizer, texts):
    offsets, ids = transducer.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected
    assert transducer.count(pa.array(texts)).tolist() == list(map(len, expected))


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(short_chunks, library, texts):
    assert_same_ids(short_chunks, library, texts)


def test_state_propagates_through_pretokens_spanning_many_chunks(short_chunks, library):
    texts = [
        "a" * 50_001,
        "-" * 3003,
        " " * 999 + "x",
        "ab" * 999,
        "9" * 1000,
        generate_text(1, 5000).replace(" ", ""),
    ]
    assert_same_ids(short_chunks, library, texts)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Transducer(read_tokenizer_definition("word_bpe_49k.json"))


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, library):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, edge_case_rows()), "n_tokens")
    )
    expected = [
        len(library.encode(text or "", add_special_tokens=False))
        for _, text in edge_case_rows()
    ]
    assert [row["n_tokens"] for row in collect_checked_rows(counts_df)] == expected
    assert "Exchange" not in get_physical_plan(counts_df)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library):
    # The invalid UTF-8 byte is synthetic test data.
    docs = spark.sql("SELECT 1 AS doc_id, cast(X'61FF62' AS string) AS text")
    assert count_tokens(docs).select("n_tokens").first()[0] == len(
        library.encode("a\ufffdb")
    )
