"""URL filtering with allow/block rules, falling back to boosted trees on lexical features.

These functions take a DataFrame with a `url` column and use only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    try_divide,
    when,
    xxhash64,
)

from wakeline.llm.boosting import BoostingParams, Forest, fit_forest
from wakeline.llm.corpus import with_struct_fields
from wakeline.llm.expressions import ascii_lower, let
from wakeline.plans.scratch import materialize

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 100_000
BLOCK_ABOVE = 0.8

# Hostname keywords that indicate gambling, adult and drug-selling sites.
UNWANTED_WORDS = (
    "bet",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "slots",
    "viagra",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SUFFIX_SMOOTHING = 10


class Rule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def _url() -> Column:
    return coalesce("url", lit(""))


def _host() -> Column:
    return ascii_lower(regexp_extract(_url(), _HOST_AND_PATH, 1))


def _path() -> Column:
    return regexp_extract(_url(), _HOST_AND_PATH, 2)


def apply_url_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `host`, `path`, the longest matching `rule` and its `verdict`. The last two are null if no rule matches.

    The host follows the first `://` and is ASCII-lowercased. Host and path are empty if the URL is null or has no
    `://`. Ties between rules of equal length go to the first listed.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = coalesce(
        *rule_matches, lit(None).cast("struct<rule string, verdict string>")
    )
    return with_struct_fields(
        df.withColumns({"host": _host(), "path": _path()}), longest_match
    )


def weak_labels(
    df: DataFrame, rules: Sequence[Rule], unwanted_words: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Generate weakly labelled (url, blocked) training rows for an unlabelled corpus, dropping URLs without a host.

    The label is the matching rule's verdict. If no rule matches, a URL is blocked when a word in its host is in
    `unwanted_words`.
    """
    has_unwanted_word = exists(
        split("host", "[^a-z]+"), lambda word: word.isin(*unwanted_words)
    )
    is_blocked = coalesce(col("verdict") == BLOCK, has_unwanted_word)
    return (
        apply_url_rules(df.select("url"), rules)
        .filter("host != ''")
        .select("url", is_blocked.alias("blocked"))
    )


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of `text` in bits per character."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        frequency = 1 - try_divide(length(replace(text, char)), length(text))
        return acc - let(frequency, lambda p: coalesce(p * log2(p), lit(0.0)))

    return aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term)


def _lexical_features() -> dict[str, Column]:
    """Return lexical feature expressions over the `url`, `host` and `path` columns, which must be non-null."""

    def count_matches(column: str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    return {
        "length": length("url"),
        "host_length": length("host"),
        "host_depth": count_matches("host", r"[^.]+"),
        "host_hyphens": count_matches("host", "-"),
        "path_depth": count_matches("path", "[^/]+"),
        "digit_ratio": count_matches("url", "[0-9]") / greatest(length("url"), lit(1)),
        "entropy": _entropy(col("url")),
        "host_entropy": _entropy(col("host")),
        "parameters": regexp_count(
            regexp_extract("url", r"^[^?#]*\?([^#]*)", 1), lit("[^&]+")
        ),
        "extension_length": length(regexp_extract("path", r"\.(\w{1,8})$", 1)),
    }


def _extract_features(df: DataFrame, passthrough: Column) -> DataFrame:
    """Select `passthrough` as `carried`, the lexical features, and a hash of the top-level domain as `suffix`."""
    parsed_df = df.select(
        passthrough.alias("carried"),
        _url().alias("url"),
        _host().alias("host"),
        _path().alias("path"),
    )
    features = _lexical_features() | {
        "suffix": xxhash64(substring_index("host", ".", -1))
    }
    return parsed_df.select(
        "carried", *(value.alias(name) for name, value in features.items())
    )


def _with_suffix_statistics(
    features_df: DataFrame, suffix_stats_df: DataFrame, base_rate: float
) -> DataFrame:
    defaults = {"suffix_share": 0.0, "suffix_blocked_share": base_rate}
    return (
        features_df.join(broadcast(suffix_stats_df), "suffix", "left")
        .fillna(defaults)
        .drop("suffix")
    )


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus the frequency and block rate of each suffix in the training sample."""

    forest: Forest
    suffixes: DataFrame
    blocked_share: float


def train_url_model(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingParams = BoostingParams(),
) -> UrlModel:
    """Train on up to `max_examples` distinct (url, blocked) rows, sampled uniformly by hash. Nulls are dropped."""
    valid_df = labelled_df.select("url", "blocked").dropna()
    # Downsample first to keep the final sort small regardless of input size.
    n_urls = valid_df.agg(approx_count_distinct("url")).first()[0]
    downsampled_df = valid_df.filter(
        pmod(xxhash64("url"), lit(n_urls + 1)) <= 2 * max_examples
    ).distinct()
    sample_df = downsampled_df.orderBy(xxhash64("url", "blocked")).limit(max_examples)
    train_df = materialize(_extract_features(sample_df, col("blocked"))).coalesce(1)

    n_examples, n_blocked = train_df.agg(count("*"), count_if("carried")).first()
    base_rate = (n_blocked + 1) / (n_examples + 2)
    smoothed_rate = (count_if("carried") + _SUFFIX_SMOOTHING * base_rate) / (
        count("*") + _SUFFIX_SMOOTHING
    )
    agg_exprs = (count("*") / n_examples).alias("suffix_share"), smoothed_rate.alias(
        "suffix_blocked_share"
    )
    suffix_stats_df = materialize(train_df.groupBy("suffix").agg(*agg_exprs))
    train_df = _with_suffix_statistics(train_df, suffix_stats_df, base_rate)
    return UrlModel(
        fit_forest(train_df, train_df.drop("carried").columns, "carried", boosting),
        suffix_stats_df,
        base_rate,
    )


def classify_urls(
    df: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    threshold: float = BLOCK_ABOVE,
) -> DataFrame:
    """Run `apply_url_rules` and add the model's `block_probability`, which sets the `verdict` if no rule matches.

    Null URLs are classified as empty strings. Rows are processed independently, without a shuffle.
    """
    lexical_df = _extract_features(
        apply_url_rules(df, rules).drop("block_probability"), struct("*")
    )
    features_df = _with_suffix_statistics(
        lexical_df, model.suffixes, model.blocked_share
    )
    scored_df = features_df.select(
        "carried.*", model.forest.probability().alias("block_probability")
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored_df.withColumn("verdict", coalesce("verdict", model_verdict))
