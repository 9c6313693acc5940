"""Small test corpora and related helpers. All text is synthetic."""

import os
import random

from tokenizers import Tokenizer

from tests.support import collect_dicts, table

DOCS_DDL = "doc_id bigint, text string"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es ing tion".split(),
    "fi": "kä lä ssa tä ko ja uu yy mi nen ksi ää".split(),
    "ru": "ст но то на ен ов ни ра во ко ли ый".split(),
}

# Intermediate column names used by the operators. Input columns with these names must pass through unchanged.
CONFLICTING_COLUMNS = (
    *"key row start stop data length words window count word rank place copy node root size anchor home".split(),
    *"carried suffix entropy sums slice first".split(),
    "odd.name",
)


def generate_text(seed, n_words, language="en"):
    """Generate pseudo-words from a language's syllables, mixing in stopwords for English."""
    rng = random.Random(seed)
    stopwords = ["the", "a", "of", "is", "and"] if language == "en" else []
    pseudo_words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return " ".join(
        rng.choice(stopwords) if stopwords and rng.random() < 0.3 else word
        for word in pseudo_words
    )


def edge_case_rows():
    """Return (doc_id, text) pairs covering nulls, blank and very long texts, duplicate rows and an ID collision."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "12 + 34 = ?"),
        (5, generate_text(5, 120)),
        (5, generate_text(5, 120)),
        (6, generate_text(6, 90)),
        (6, generate_text(7, 90)),
        (None, generate_text(8, 100)),
        (None, None),
        (-(2**63), "Élan İstanbul 中文 😀 <|endoftext|> it's"),
        (2**63 - 1, generate_text(9, 60_000)),
    ]


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs."""
    return table(
        spark, DOCS_DDL, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )


def with_conflicting_columns(df, *extra_columns):
    """Add `CONFLICTING_COLUMNS` and `extra_columns` (e.g. those an operator must overwrite), each set to its own name."""
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def collect_checked_rows(df):
    """Collect rows as dicts, asserting that column names are unique and `CONFLICTING_COLUMNS` are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = collect_dicts(df)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def load_reference_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def brute_force_component_ids(ids, has_edge):
    """Return the minimum non-null ID in each index's connected component, using pairwise comparison."""
    components = []
    for index in range(len(ids)):
        adjacent = [
            component
            for component in components
            if any(has_edge(index, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{index}.union(*adjacent)]
    min_ids = {}
    for component in components:
        min_ids |= dict.fromkeys(
            component, min({ids[index] for index in component} - {None}, default=None)
        )
    return [min_ids[index] for index in range(len(ids))]
