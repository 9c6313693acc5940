"""Tests for URL filtering. All URLs are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.texts import collect_checked_rows, with_conflicting_columns
from tests.support import collect_dicts, get_physical_plan, table, collect_tuples
from wakeline.llm.boosting import BoostingParams, fit_forest
from wakeline.llm.queries import URL_RULES
from wakeline.llm.url_filter import (
    apply_url_rules,
    classify_urls,
    train_url_model,
    weak_labels,
)

LABELLED_URLS_DDL = "url string, blocked boolean"


def make_urls_df(spark, urls):
    return table(spark, "url string", [{"url": url} for url in urls])


def make_labelled_urls_df(spark, seeds):
    """Generate URLs with tracking links, numeric hosts and one TLD labelled blocked; no single feature covers all three."""
    rows = []
    for rng in map(random.Random, seeds):
        host = "".join(rng.choices("aeiklmnorst", k=rng.randint(4, 14)))
        variant = rng.randrange(8)
        path = "/".join(
            rng.choices(["news", "about", "boats", "7"], k=rng.randint(0, 4))
        )
        blocked = [
            f"{host}.example/{path}?a=1&b=2&c",
            f"{rng.getrandbits(40)}.example/{path}",
            f"{host}.invalid/",
        ]
        rows.append(
            {
                "url": f"https://{[*blocked, *[f'{host}.example/{path}'] * 5][variant]}",
                "blocked": variant < 3,
            }
        )
    return table(spark, LABELLED_URLS_DDL, rows)


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        make_labelled_urls_df(spark, range(1500)),
        max_examples=600,
        boosting=BoostingParams(trees=4),
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/x?q=1": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15#top": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/15": ("example.org", "/EN/15", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, None),
        "http://example.org?to=http://example.com/de/": ("example.org", "", None, None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
        "x://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        "://É.example.COM/fr/": ("É.example.com", "/fr/", "com/fr/", "allow"),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    assert {
        url: tuple(rest)
        for url, *rest in collect_tuples(
            apply_url_rules(make_urls_df(spark, expected), URL_RULES)
        )
    } == expected


def test_classifies_held_out_urls_accurately(spark, model):
    rows = collect_dicts(
        classify_urls(make_labelled_urls_df(spark, range(5000, 5500)), [], model)
    )
    assert (
        np.mean([(row["verdict"] == "block") == row["blocked"] for row in rows]) >= 0.97
    )


def test_rules_override_model_and_edge_case_urls_are_classified(spark, model):
    edge_case_urls = [
        None,
        "",
        "://",
        "http://example.net/" + "é1/" * 100_000,
        "",
        "http://example.org/?a=1&b=2&c",
    ]
    classified_df = classify_urls(
        with_conflicting_columns(
            make_urls_df(spark, edge_case_urls), "host", "verdict", "block_probability"
        ),
        URL_RULES,
        model,
    )
    rows = collect_checked_rows(classified_df)
    assert [row["url"] for row in rows] == edge_case_urls and {
        row["verdict"] for row in rows
    } <= {"allow", "block"}
    assert rows[-1]["verdict"] == "allow" and rows[-1]["block_probability"] > 0.5
    assert not any(
        keyword in get_physical_plan(classified_df)
        for keyword in ("Python", "Arrow", "hashpartitioning")
    )


def test_weak_labels_use_rules_then_fall_back_to_host_keywords(spark):
    expected = {
        "http://casino.example.org/": False,
        "http://example.com/de/": True,
        "http://free-bets.example.net/": True,
        "http://alphabets.example.net/casino": False,
    }
    assert (
        dict(
            collect_tuples(
                weak_labels(make_urls_df(spark, [*expected, None]), URL_RULES)
            )
        )
        == expected
    )


def test_single_newton_step_matches_manual_calculation(spark):
    examples = spark.range(8).selectExpr("id AS x", "id >= 4 AS y")
    (tree,) = fit_forest(
        examples, ["x"], "y", BoostingParams(trees=1, depth=1, learning_rate=1.0)
    ).trees
    assert (tree.splits, tree.values[2], tree.values[3]) == ({1: ("x", 3.0)}, -1, 1)


def test_model_defaults_to_allow_without_valid_training_examples(spark):
    model = train_url_model(
        table(
            spark,
            LABELLED_URLS_DDL,
            [{"url": None, "blocked": True}, {"url": "x", "blocked": None}],
        )
    )
    assert collect_tuples(
        classify_urls(make_urls_df(spark, ["http://a/"]), [], model),
        "verdict",
        "block_probability",
    ) == [("allow", 0.5)]
