"""Tests for the built-in reports against generated and empty tables."""

import inspect
import math
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import load_reference_tokenizer
from tests.support import arrow_table, assert_same_rows, collect_dicts, collect_tuples
from wakeline.llm import queries, statements
from wakeline.sources.tables import table_path

TABLES = ("documents", "benchmark", "pages")
REPORTS = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if inspect.getmodule(query) is queries
]


@pytest.fixture(scope="module")
def corpus(data_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(table_path(data_dir, "documents")).to_pylist()
    }


@pytest.fixture(scope="module")
def no_corpus(data_dir, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("no-corpus"))
    for name in TABLES:
        pq.write_table(
            pq.read_schema(table_path(data_dir, name)).empty_table(),
            table_path(tables_dir, name),
        )
    return tables_dir


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        pytest.param(
            queries.repeated_bytes, statements.REPEATED_BYTES, id="repeated_bytes"
        ),
        pytest.param(
            queries.benchmark_overlap,
            statements.BENCHMARK_OVERLAP,
            id="benchmark_overlap",
        ),
        pytest.param(
            queries.license_notices, statements.NAMED_LICENSES, id="license_notices"
        ),
        pytest.param(
            queries.url_verdicts, statements.MATCHING_URL_RULES, id="url_verdicts"
        ),
    ],
)
def test_report_matches_reference_sql(spark, data_dir, report, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(report(spark, data_dir).select(expected.column_names), expected)


@pytest.mark.parametrize("report", REPORTS)
def test_empty_tables_return_no_rows(spark, no_corpus, report):
    assert report(spark, no_corpus).collect() == []


def test_token_counts_match_reference_tokenizer(spark, data_dir, corpus):
    tokenizer = load_reference_tokenizer()
    counts = {
        doc_id: len(tokenizer.encode(row["text"], add_special_tokens=False))
        for doc_id, row in corpus.items()
    }
    expected = [
        (doc_id, len(corpus[doc_id]["text"].encode()), n, n > 1024)
        for doc_id, n in counts.items()
    ]
    assert sorted(
        map(tuple, queries.token_counts(spark, data_dir).collect())
    ) == sorted(expected)


def test_language_id_accuracy_on_held_out_documents(spark, data_dir, corpus):
    held_out = collect_dicts(
        queries.document_languages(spark, data_dir).filter("held_out")
    )
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in corpus if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    assert (
        np.mean([row["lang_pred"] == corpus[row["doc_id"]]["lang"] for row in held_out])
        >= 0.97
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(spark, data_dir):
    held_out = collect_dicts(
        queries.language_model_scores(spark, data_dir).filter("held_out")
    )
    assert np.mean([row["score"] > row["base_score"] for row in held_out]) >= 0.85


def test_packing_preserves_all_tokens_within_one_percent_overhead(
    spark, data_dir, corpus
):
    tokenizer = load_reference_tokenizer()
    pieces = collect_dicts(queries.packed_pieces(spark, data_dir))
    tokens_by_doc = {
        doc_id: np.array([*tokenizer.encode(row["text"]).ids, 0], "<u4")
        for doc_id, row in corpus.items()
    }
    assert all(
        row["ids_crc32"]
        == zlib.crc32(tokens_by_doc[row["doc_id"]][row["start"] :][: row["length"]])
        for row in pieces
    )
    assert sum(row["length"] for row in pieces) == sum(map(len, tokens_by_doc.values()))
    assert len({row["sequence_id"] for row in pieces}) <= 1.01 * math.ceil(
        sum(map(len, tokens_by_doc.values())) / 2048
    )


def test_reports_short_repeated_passages_separately_from_removed_bytes(spark, tmp_path):
    passage = " ".join(f"w{n}" for n in range(55))
    rows = [
        {"doc_id": n, "text": text}
        for n, text in enumerate([f"one {passage}", f"{passage} two", "three", None])
    ]
    pq.write_table(
        arrow_table("doc_id bigint, text string", rows),
        table_path(str(tmp_path), "documents"),
    )
    actual = collect_tuples(
        queries.repeated_bytes(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "n_passage_bytes",
        "n_passages",
    )
    assert actual == [
        (0, 0, len(passage), 1),
        (1, 0, len(passage), 1),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
    ]
