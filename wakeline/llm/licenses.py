"""Detect short license notices with fuzzy matching and report their positions.

Texts are normalized to words separated by single spaces, with A-Z lowercased. A word is a run of ASCII letters,
digits and non-ASCII characters. A notice that allows k edits is split into k + 1 seeds. By the pigeonhole principle,
every occurrence contains at least one seed unchanged, so a single Aho-Corasick pass finds all candidates and the
expensive fuzzy match runs only on a small window around each.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    lit,
    octet_length,
    sort_array,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wakeline.llm.batches import map_text_blocks
from wakeline.llm.corpus import valid_text, with_struct_fields


class Notice(NamedTuple):
    """A phrase that identifies a license, with the maximum edit distance (in bytes) allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# License names that are too short for fuzzy matching.
LICENSE_NAMES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)

# Common license boilerplate.
LICENSE_STATEMENTS = (
    Notice("mit", "released under the mit license", 2),
    Notice("mit", "licensed under the mit license", 2),
    Notice("mit", "spdx license identifier mit", 1),
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("apache", "under the apache license", 2),
    Notice("apache", "spdx license identifier apache", 1),
    Notice("gpl", "gnu general public license", 2),
    Notice("gpl", "spdx license identifier gpl", 1),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("lgpl", "spdx license identifier lgpl", 1),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("agpl", "spdx license identifier agpl", 1),
    Notice("mpl", "mozilla public license", 2),
    Notice("mpl", "spdx license identifier mpl", 1),
    Notice("epl", "eclipse public license", 2),
    Notice("epl", "spdx license identifier epl", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("bsd", "spdx license identifier bsd", 1),
    Notice("cc-by", "licensed under cc by", 1),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by-nc", "licensed under cc by nc", 1),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-nd", "licensed under cc by nd", 1),
    Notice("cc-by-nd", "creative commons attribution noderivatives", 3),
    Notice("cc-by-sa", "licensed under cc by sa", 1),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("public-domain", "released into the public domain", 2),
    Notice("proprietary", "all rights reserved", 1),
)

_SCAN_RESULT_DDL = (
    "n_words bigint, "
    "notices array<struct<label string, phrase string, edits int, word bigint, start bigint, stop bigint>>"
)
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_EDIT_PENALTY = 3


class _Match(NamedTuple):
    """A match in the normalized text. `start` and `stop` are the offsets of the surrounding spaces."""

    start: int
    stop: int
    edits: int
    notice: Notice

    @property
    def merit(self) -> int:
        return len(self.notice.phrase) - _EDIT_PENALTY * self.edits


def _join_words(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends, decoding as Latin-1 so that each byte is one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


class _Scanner:
    def __init__(self, notices: Sequence[Notice]) -> None:
        self._patterns: dict[Notice, list[regex.Pattern]] = {}
        seed_index = defaultdict(list)
        for notice in notices:
            phrase = _join_words(notice.phrase.encode().translate(_WORD_BYTES).split())[
                1:-1
            ]
            if len(phrase) <= notice.max_edits:
                raise ValueError(f"{notice} would match any text")
            edit_limits = [
                "",
                *(f"{{e<={edits}}}" for edits in range(1, notice.max_edits + 1)),
            ]
            self._patterns[notice] = [
                regex.compile(f" (?:{regex.escape(phrase)}){limit} ")
                for limit in edit_limits
            ]
            for start, stop in pairwise(
                len(phrase) * i // len(edit_limits) for i in range(len(edit_limits) + 1)
            ):
                seed_index[phrase[start:stop]].append((notice, stop, len(phrase)))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seed_index.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def _verify(
        self, text: str, notice: Notice, start: int, stop: int
    ) -> _Match | None:
        """Return the match with the fewest edits near a candidate span, or None if there is no match."""
        margin = notice.max_edits + 1
        for edits, pattern in enumerate(self._patterns[notice]):
            if match := pattern.search(text, max(start - margin, 0), stop + margin):
                return _Match(match.start(), match.end() - 1, edits, notice)
        return None

    def _matches(self, text: str) -> list[_Match]:
        """Return all matches of exact notices, plus those of fuzzy notices with overlaps resolved by highest `merit`."""
        candidates = {
            (notice, end_index + 1 - seed_end, end_index + 1 - seed_end + length)
            for end_index, entries in (self._seeds.iter(text) if self._patterns else ())
            for notice, seed_end, length in entries
        }
        exact, fuzzy = [], []
        for match in sorted(
            {self._verify(text, *candidate) for candidate in candidates} - {None}
        ):
            if not match.notice.max_edits:
                exact.append(match)
            elif not fuzzy or fuzzy[-1].stop <= match.start:
                fuzzy.append(match)
            elif match.merit > fuzzy[-1].merit:
                fuzzy[-1] = match
        return sorted(exact + fuzzy)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the matched notices, with character offsets into the original text."""
        normalized = text.translate(_WORD_BYTES)
        words = normalized.split()
        if not (matches := self._matches(_join_words(words))):
            return len(words), []
        space_offsets = np.cumsum([0, *(len(word) + 1 for word in words)])
        in_word = (np.frombuffer(normalized, np.uint8) != ord(" "))[
            np.frombuffer(text, np.uint8) >> 6 != 0b10
        ]
        starts, stops = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        results = []
        for match in matches:
            start_word, stop_word = space_offsets.searchsorted(
                [match.start, match.stop]
            )
            results.append(
                (
                    *match.notice[:2],
                    match.edits,
                    start_word,
                    starts[start_word],
                    stops[stop_word - 1],
                )
            )
        return len(words), results


def labels_of(notices: Column) -> Column:
    """Return the sorted, distinct labels from an array of notices."""
    return sort_array(array_distinct(notices["label"]))


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = LICENSE_NAMES + LICENSE_STATEMENTS
) -> DataFrame:
    """Add `n_words`, the `notices` found in the full text, their distinct `licenses` and a `score`.

    Each notice has a `label`, `phrase`, `edits`, zero-based first `word` index and character range [`start`, `stop`).
    The score is the maximum of 1 - edits / phrase length in bytes, or 0 if nothing matches, as with null and empty
    texts. When overlapping fuzzy matches tie on `merit`, the first is kept. Rows are scanned without a shuffle.
    """
    scanner = _Scanner(notices)
    result_type = to_arrow_type(StructType.fromDDL(_SCAN_RESULT_DDL))

    def scan_block(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(scanner.scan, texts.to_pylist())), result_type)

    similarities = transform(
        "notices", lambda notice: 1 - notice["edits"] / octet_length(notice["phrase"])
    )
    summary_cols = {
        "licenses": labels_of(col("notices")),
        "score": coalesce(array_max(similarities), lit(0.0)),
    }
    return with_struct_fields(
        docs, map_text_blocks(valid_text().cast("binary"), scan_block, _SCAN_RESULT_DDL)
    ).withColumns(summary_cols)
