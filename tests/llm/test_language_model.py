import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import (
    documents,
    collect_checked_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts
from wakeline.llm.language_model import score_texts, train_language_model
from wakeline.llm.maxent import MaxEnt


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def generate_patterned_text(seed):
    """Generate four-word sentences where the first word determines the second and fourth, and the third is random."""
    rng = random.Random(seed)
    return " ".join(
        f"s{n} v{n} x{rng.randrange(20)} o{n}" for n in rng.choices(range(12), k=50)
    )


@pytest.mark.parametrize("head_words", [0, 20, 1_000_000])
def test_counts_and_base_scores_are_exact_for_any_broadcast_vocabulary_size(
    spark, head_words
):
    train_rows = [
        (1, generate_text(1, 900)),
        (1, generate_text(1, 900)),
        (2, None),
        (3, " The\x0bTHE \xa0 É é \x1c "),
    ]
    model = train_language_model(
        documents(spark, train_rows), hash_bits=12, rounds=1, head_words=head_words
    )
    counts = Counter(
        token for _, text in train_rows for token in reference_tokenize(text)
    )
    assert (model.n_tokens, model.n_words) == (counts.total(), len(counts))
    assert (
        model.masses.sum()
        == counts.total() + len(counts) + model.head.n_units - model.head.n_own
    )

    rows = collect_checked_rows(
        score_texts(
            with_conflicting_columns(
                documents(spark, edge_case_rows() + train_rows), "score"
            ),
            model,
        )
    )
    assert len(rows) == len(edge_case_rows() + train_rows)
    for row in rows:
        frequencies = [counts[token] for token in reference_tokenize(row["text"])]
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            np.count_nonzero(frequencies),
        )
        expected = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        assert row["base_score"] == pytest.approx(expected, rel=1e-9)
        assert -math.inf < row["score"] < 0


def test_model_generalizes_bigrams_and_skip_grams_to_held_out_text(spark):
    model = train_language_model(
        documents(spark, [(seed, generate_patterned_text(seed)) for seed in range(600)])
    )
    words = generate_patterned_text(1000).split()
    variants = [
        " ".join(words),
        " ".join(words).replace(" o1 ", " o2 "),
        " ".join(reversed(words)),
    ]
    original, corrupted, reversed_ = collect_dicts(
        score_texts(documents(spark, enumerate(variants)), model).sort("doc_id")
    )
    optimal_score = -50 * math.log10(12 * 20)
    assert (
        original["base_score"] < 2.5 * optimal_score
        and 1.3 * optimal_score < original["score"]
    )
    assert (
        reversed_["score"]
        < reversed_["base_score"]
        < corrupted["score"]
        < original["score"] - 1
    )


def test_probabilities_sum_to_one_after_training():
    rng = np.random.default_rng(0)
    model = MaxEnt.untrained(rng.integers(1, 50, (4, 4)).astype(float), hash_bits=8)
    model.descend(rng.integers(0, 16, 5000), np.array([2000, 3000]), np.zeros(256, int))
    sequences = np.column_stack([np.tile([3, 9, 4], (16, 1)), np.arange(16)])
    next_token_log_probs = model.log10_probabilities(sequences.ravel(), np.full(16, 4))[
        3::4
    ]
    assert model.weights.any() and (10**next_token_log_probs).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_scoring_with_empty_training_set(spark):
    model = train_language_model(documents(spark, []))
    row = score_texts(documents(spark, [(1, "two words")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(1024))
