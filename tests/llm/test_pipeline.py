import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.texts import (
    documents,
    collect_checked_rows,
    load_reference_tokenizer,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import arrow_table, collect_dicts, get_physical_plan
from wakeline.llm.language_id import identify_languages, learn_prototypes
from wakeline.sources.tables import table_path

PASSAGE = generate_text(100, 90)
QUESTION = generate_text(101, 25)
CLEAN_TEXTS = {
    doc_id: generate_text(doc_id, 300, "en" if doc_id % 3 else "fi")
    for doc_id in range(12)
} | {12: generate_text(12, 3000)}
FAULTY_TEXTS = {
    20: None,
    21: "1234 ... 5678",
    22: CLEAN_TEXTS[1],
    23: f"{CLEAN_TEXTS[12]} more",
    24: f"{generate_text(24, 80)}<{PASSAGE}>",
    25: f"[{PASSAGE}]{generate_text(25, 80)}",
    26: f"\n{PASSAGE}\n",
    27: f"{generate_text(27, 80)} {QUESTION}",
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("corpus"))
    languages = {
        doc_id: "en" if doc_id % 3 or doc_id == 12 else "fi" for doc_id in CLEAN_TEXTS
    }
    rows = [
        {"doc_id": doc_id, "text": text, "lang": languages.get(doc_id)}
        for doc_id, text in (CLEAN_TEXTS | FAULTY_TEXTS).items()
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    pq.write_table(arrow_table(schema, rows), table_path(tables_dir, "documents"))
    benchmark_table = arrow_table(
        "item_id bigint, text string", [{"item_id": 1, "text": QUESTION}]
    )
    pq.write_table(benchmark_table, table_path(tables_dir, "benchmark"))
    return tables_dir


def test_pipeline_removes_injected_defects_and_preserves_clean_texts(spark, corpus_dir):
    tokenizer = load_reference_tokenizer()
    tokens_by_doc = {}
    for row in collect_dicts(
        corpus_pipeline.run(spark, corpus_dir).sort("doc_id", "piece")
    ):
        tokens_by_doc.setdefault(row["doc_id"], []).extend(
            np.frombuffer(row["ids"], "<u4").tolist()
        )
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == CLEAN_TEXTS | {
        24: f"{generate_text(24, 80)}<>",
        25: f"[]{generate_text(25, 80)}",
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", 6),
        ("simhash_near_dedup", 7),
        ("suffix_array_dedup", 9),
        ("benchmark_decontamination", 11),
    ],
)
def test_filtering_stages_preserve_columns_of_edge_case_rows(
    spark, corpus_dir, name, kept
):
    base_df = documents(
        spark, edge_case_rows()[:10] + edge_case_rows()[11:]
    ).selectExpr("*", "'en' AS lang", "-1L AS n_chars")
    docs = with_conflicting_columns(
        base_df, "score", "repeated_spans", "component_id", "contaminated"
    )
    result_df = STAGES[name](spark, docs, corpus_dir)
    assert result_df.dtypes == docs.dtypes
    assert [
        (row["score"], row["n_chars"]) for row in collect_checked_rows(result_df)
    ] == [("score", -1)] * kept


@pytest.mark.parametrize(
    ("label", "kept"), [("'en'", [1, 2]), ("string(NULL)", [1, 2, 3])]
)
def test_drops_unknown_language_only_when_labels_exist(spark, corpus_dir, label, kept):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 500)),
            (2, generate_text(2, 8)),
            (3, generate_text(3, 500, "ru")),
            (4, "42"),
        ],
    )
    result_df = STAGES["language_id"](
        spark,
        docs.selectExpr("*", f"if(doc_id = 1, {label}, NULL) AS lang"),
        corpus_dir,
    )
    assert sorted(row.doc_id for row in result_df.collect()) == kept


def test_drops_mislabeled_text(spark, corpus_dir):
    docs = documents(
        spark, [(n, generate_text(n, 200, "en" if n < 10 else "fi")) for n in range(20)]
    )
    result_df = STAGES["language_id"](
        spark, docs.selectExpr("*", "if(doc_id <= 10, 'en', 'fi') AS lang"), corpus_dir
    )
    assert {row.doc_id for row in result_df.collect()} == set(range(20)) - {10}
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1


def test_keeps_bilingual_text_labeled_with_secondary_language(spark, corpus_dir):
    bilingual_text = f"{generate_text(20, 80)} {generate_text(21, 120, 'fi')}"
    docs = documents(
        spark,
        [
            (-1, bilingual_text),
            *((n, generate_text(n, 200, "en" if n < 10 else "fi")) for n in range(20)),
        ],
    )
    docs = docs.selectExpr("*", "if(doc_id < 10, 'en', 'fi') AS lang")
    scored_df = identify_languages(docs.filter("doc_id = -1"), learn_prototypes(docs))
    assert [row["lang_pred"] for row in collect_dicts(scored_df)] == ["fi"]
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    assert STAGES["language_id"](spark, docs, corpus_dir).count() == 21


def test_keeps_low_score_text_only_if_short_and_labeled(spark, corpus_dir):
    low_score_texts = {
        20: "Then zyx qvw jkp.",
        21: "Then zyx qvw jkp.",
        22: "Then zyx qvw jkp. " * 3,
        23: "42",
    }
    docs = documents(
        spark,
        [*((n, generate_text(n, 200)) for n in range(20)), *low_score_texts.items()],
    )
    docs = docs.selectExpr("*", "if(doc_id = 21, NULL, 'en') AS lang")
    scored_df = identify_languages(
        docs.filter("doc_id BETWEEN 20 AND 22"), learn_prototypes(docs)
    )
    assert all(
        0 < row["score"] < corpus_pipeline.MIN_LANGUAGE_SCORE
        for row in collect_dicts(scored_df)
    )
    assert {
        row.doc_id for row in STAGES["language_id"](spark, docs, corpus_dir).collect()
    } == set(range(21))


def test_packing_stage_packs_all_edge_case_rows(spark, corpus_dir):
    packed_df = STAGES["best_fit_packing"](
        spark,
        with_conflicting_columns(documents(spark, edge_case_rows()), "ids", "offset"),
        corpus_dir,
    )
    tokenizer = load_reference_tokenizer()
    pieces = collect_dicts(packed_df)
    assert sum(row["piece"] == 0 for row in pieces) == len(edge_case_rows())
    assert sum(row["length"] for row in pieces) == sum(
        len(tokenizer.encode(text or "")) + 1 for _, text in edge_case_rows()
    )


def test_recomputes_n_chars_after_span_removal(spark, corpus_dir):
    docs = documents(spark, [(1, f"é{PASSAGE}"), (2, f"{PASSAGE}ab")]).selectExpr(
        "*", "0L AS n_chars"
    )
    deduped_df = STAGES["suffix_array_dedup"](spark, docs, corpus_dir)
    assert sorted(map(tuple, deduped_df.collect())) == [(1, "é", 1), (2, "ab", 2)]


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, corpus_dir, name):
    assert (
        STAGES[name](
            spark, documents(spark, []).selectExpr("*", "'en' AS lang"), corpus_dir
        ).collect()
        == []
    )


def test_removes_repeated_50_word_passage_under_400_bytes(spark, corpus_dir):
    at_threshold = " ".join(f"ä{n}" for n in range(50))
    below_threshold = " ".join(f"b{n}" for n in range(49))
    texts = {
        1: f"één {at_threshold} end",
        2: f"{at_threshold}\ntwo",
        3: f"three {below_threshold}",
        4: f"{below_threshold} four",
    }
    deduped_df = STAGES["suffix_array_dedup"](
        spark, documents(spark, texts.items()), corpus_dir
    )
    assert dict(map(tuple, deduped_df.collect())) == texts | {1: "één  end", 2: "\ntwo"}
