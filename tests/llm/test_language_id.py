import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import (
    SYLLABLES,
    documents,
    collect_checked_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, table
from wakeline.llm.language_id import NgramProfiler, identify_languages, learn_prototypes


def make_labelled_df(spark, pairs):
    return table(
        spark,
        "lang string, text string",
        [{"lang": lang, "text": text} for lang, text in pairs],
    )


def compute_profiles(*texts):
    return NgramProfiler().bundle(pa.array(texts), np.arange(len(texts)))


@pytest.fixture(scope="module")
def training(spark):
    pairs = [
        (lang, generate_text(seed, 80, lang))
        for lang in SYLLABLES
        for seed in range(100 if lang == "en" else 5)
    ]
    return make_labelled_df(
        spark, [*pairs, (None, "no label"), ("xx", None), ("yy", "123")]
    )


@pytest.fixture(scope="module")
def prototypes(training):
    return learn_prototypes(training)


def test_profile_similarity_reflects_letter_order_and_shared_ngrams():
    base, reversed_, longer, uppercase = (
        row / np.linalg.norm(row)
        for row in compute_profiles("abc", "cba", "abcd", "ABC!!")
    )
    assert abs(base @ reversed_) < 0.06
    assert base @ longer == pytest.approx(2 / 12**0.5, abs=0.06)
    assert base @ uppercase == pytest.approx(1)


def test_profile_does_not_depend_on_other_texts_in_batch():
    texts = [generate_text(1, 3000), "", "é", generate_text(2, 90_000, "ru")]
    assert np.array_equal(
        compute_profiles(*texts), np.vstack([compute_profiles(text) for text in texts])
    )
    assert set(np.unique(compute_profiles("é"))) == {-1, 1}


def test_identifies_held_out_five_word_texts(spark, prototypes):
    held_out_df = make_labelled_df(
        spark,
        [
            (lang, generate_text(seed, 5, lang))
            for lang in SYLLABLES
            for seed in range(500, 600)
        ],
    )
    rows = collect_dicts(identify_languages(held_out_df, prototypes))
    assert prototypes.languages == ("en", "fi", "ru")
    assert np.mean([row["lang"] == row["lang_pred"] for row in rows]) >= 0.99


def test_prototypes_do_not_depend_on_partitioning(training, prototypes):
    assert np.array_equal(
        learn_prototypes(training.repartition(3)).vectors, prototypes.vectors
    )


def test_handles_edge_case_rows(spark, prototypes):
    rows = collect_checked_rows(
        identify_languages(
            with_conflicting_columns(documents(spark, edge_case_rows()), "score"),
            prototypes,
        )
    )
    for row, (_, text) in zip(rows, edge_case_rows(), strict=True):
        assert (row["lang_pred"] != "und") == any(map(str.isalpha, text or ""))
        assert 0 <= row["score"] <= (row["lang_pred"] != "und")
    assert rows[-1]["lang_pred"] == "en"


def test_ties_break_alphabetically_and_empty_training_set_predicts_undetermined(spark):
    tied_df = make_labelled_df(spark, [("b", "same text"), ("a", "same text")])
    assert (
        identify_languages(tied_df, learn_prototypes(tied_df)).first().lang_pred == "a"
    )
    assert identify_languages(
        tied_df, learn_prototypes(tied_df.filter(lit(False)))
    ).first()[2:] == ("und", 0)
