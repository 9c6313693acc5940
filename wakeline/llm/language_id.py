"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram vector *binds* (multiplies) its letter vectors, each
rotated by its position. A text profile *bundles* (sums) its n-gram vectors, and a language prototype bundles the
profiles of its training texts. Each text is assigned the language whose prototype has the highest cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
)

from wakeline.llm.batches import (
    blocks,
    map_text_blocks,
    record,
    splitmix64,
    share,
    lengths_to_offsets,
)
from wakeline.llm.corpus import valid_text, with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_SPACE = ord(" ")
_CODE_POINT_BITS = 21
_TEXTS_PER_BLOCK = 256
_CHARACTERS_PER_CHUNK = 1 << 18
_NGRAMS_PER_CHUNK = 1024


def _normalize_code_points(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    replacements = np.full(code_points.max() + 1, _SPACE)
    letters = [
        code_point
        for code_point in pd.unique(code_points).tolist()
        if chr(code_point).isalpha()
    ]
    replacements[letters] = letters
    return replacements.take(code_points)


@dataclass(frozen=True)
class NgramProfiler:
    """Builds profile vectors of size `dimensions` (a multiple of 64) from n-grams of `gram_length` (1-3) letters."""

    dimensions: int = 2048
    gram_length: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions % 64 or not 1 <= self.gram_length <= min(
            3, self.dimensions // 64
        ):
            raise ValueError(
                "Dimensions must be a multiple of 64, and n-grams must have one to three letters"
            )

    def _grams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield integer-encoded n-grams and their source text indices in size-bounded chunks.

        Texts are lowercased and padded with spaces, and consecutive non-letters are collapsed to a single space.
        """
        padded = [f" {text.lower()} " for text in texts.to_pylist()]
        joined = "".join(padded)
        offsets = lengths_to_offsets(list(map(len, padded)))
        chars, text_ids = np.zeros((2, 0), np.int64)
        for start in range(0, len(joined), _CHARACTERS_PER_CHUNK):
            chunk = joined[start : start + _CHARACTERS_PER_CHUNK]
            chars = np.append(chars, _normalize_code_points(chunk))
            text_ids = np.append(
                text_ids,
                np.repeat(
                    np.arange(len(texts)),
                    np.diff(offsets.clip(start, start + len(chunk))),
                ),
            )
            keep = np.append(
                True,
                (chars[1:] != _SPACE)
                | (chars[:-1] != _SPACE)
                | (text_ids[1:] != text_ids[:-1]),
            )
            chars, text_ids = chars[keep], text_ids[keep]

            n_grams = max(len(chars) - self.gram_length + 1, 0)
            grams = sum(
                chars[pos : pos + n_grams] << pos * _CODE_POINT_BITS
                for pos in range(self.gram_length)
            )
            is_valid = (text_ids[:n_grams] == text_ids[self.gram_length - 1 :]) & (
                grams != _SPACE
            )
            yield grams[is_valid], text_ids[:n_grams][is_valid]
            chars, text_ids = chars[n_grams:], text_ids[n_grams:]

    def _count_grams(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-grams and parallel arrays of n-gram index (sorted), text index and count."""
        vocab, chunk_counts = np.zeros(0, np.int64), []
        for grams, text_ids in self._grams(texts):
            n_known = len(vocab)
            gram_ids, vocab = pd.factorize(np.append(vocab, grams))
            chunk_counts.append(
                np.unique(
                    gram_ids[n_known:] * len(texts) + text_ids, return_counts=True
                )
            )
        flat_indices, counts = map(np.concatenate, zip(*chunk_counts, strict=True))
        flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
        return vocab, *np.divmod(flat_indices, len(texts)), np.bincount(inverse, counts)

    def _bind(self, grams: np.ndarray) -> np.ndarray:
        """Encode n-grams as bit vectors. A set bit represents -1, so multiplication becomes XOR."""
        word_indices = np.arange(self.dimensions // 64, dtype=np.uint64)
        gram_vectors = np.uint64(0)
        for pos in range(self.gram_length):
            letters = (grams >> pos * _CODE_POINT_BITS) % (1 << _CODE_POINT_BITS)
            letter_vectors = splitmix64(
                splitmix64(letters + (self.seed << _CODE_POINT_BITS))[:, None]
                + word_indices
            )
            gram_vectors = gram_vectors ^ np.roll(letter_vectors, pos, axis=1)
        return np.unpackbits(gram_vectors.view(np.uint8), axis=1)

    def bundle(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Sum the text profiles by zero-based group id.

        An n-gram's weight within a text is 1 + floor(log2(count)), so repeated n-grams cannot dominate the profile.
        """
        grams, gram_ids, text_ids, counts = self._count_grams(texts)
        n_groups = group_ids.max() + 1
        weights = np.frexp(counts)[1]
        negative_weights = np.zeros((n_groups, self.dimensions))
        for start in range(0, len(grams), _NGRAMS_PER_CHUNK):
            bits = self._bind(grams[start : start + _NGRAMS_PER_CHUNK])
            chunk = slice(*gram_ids.searchsorted([start, start + len(bits)]))
            flat_indices = (
                group_ids[text_ids[chunk]] * len(bits) + gram_ids[chunk] - start
            )
            weight_matrix = np.bincount(
                flat_indices, weights[chunk], n_groups * len(bits)
            ).reshape(n_groups, -1)
            negative_weights += weight_matrix.astype(np.float32) @ bits.astype(
                np.float32
            )
        return (
            np.bincount(group_ids[text_ids], weights, n_groups)[:, None]
            - 2 * negative_weights
        )


@dataclass(frozen=True)
class Prototypes:
    """One unit-length prototype vector for each of the sorted `languages`."""

    profiler: NgramProfiler
    languages: tuple[str, ...]
    vectors: np.ndarray

    def nearest(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's nearest language, its cosine similarity, and all similarities in `languages` order."""
        profiles = self.profiler.bundle(texts, np.arange(len(texts)))
        norms = np.linalg.norm(profiles, axis=1, keepdims=True)
        cosines = np.where(
            norms > 0, profiles @ self.vectors.T / np.maximum(norms, 1), -np.inf
        ).round(12)
        scores = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(self.languages), cosines.clip(0, 1).ravel()
        )
        cosines = np.column_stack([cosines, np.full(len(texts), -2.0)])
        predictions = pa.array([*self.languages, UNDETERMINED]).take(
            cosines.argmax(axis=1)
        )
        return record(
            lang_pred=predictions, score=cosines.max(axis=1).clip(0, 1), scores=scores
        )


def learn_prototypes(
    labeled_docs: DataFrame, profiler: NgramProfiler = NgramProfiler()
) -> Prototypes:
    """Learn one prototype per `lang`. Rows with no label or no letters are ignored; duplicates count each time.

    Each task pre-aggregates its texts to one vector per language, so a dominant language does not cause skew. Raises
    `ValueError` if there are more than `MAX_LANGUAGES` labels.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for rows in (
            batch[block]
            for batch in batches
            for block in blocks(batch["text"], max_rows=MAX_LANGUAGES)
        ):
            labels = rows["lang"].dictionary_encode()
            vectors = profiler.bundle(rows["text"], labels.indices.to_numpy()).astype(
                np.int64
            )
            for language, vector in zip(
                labels.dictionary.to_pylist(), vectors, strict=True
            ):
                sums[language] = sums.get(language, 0) + vector
        for language, vector in sums.items():
            if vector.any():
                yield pa.record_batch({"lang": [language], "vector": [vector]})

    texts = labeled_docs.where("lang IS NOT NULL").select(
        col("lang").cast("string"), valid_text().alias("text")
    )
    partial_sums = texts.mapInArrow(
        aggregate_partition, "lang string, vector array<bigint>"
    )
    totals = (
        partial_sums.select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    vectors = totals.groupBy("lang").agg(
        sort_array(collect_list(struct("pos", "total")))["total"]
    )
    vectors_by_lang = dict(vectors.orderBy("lang").take(MAX_LANGUAGES + 1))
    if len(vectors_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    matrix = np.array(list(vectors_by_lang.values()), float).reshape(
        -1, profiler.dimensions
    )
    return Prototypes(
        profiler,
        tuple(vectors_by_lang),
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, prototypes: Prototypes, with_scores: bool = False
) -> DataFrame:
    """Add `lang_pred`, predicted from the full text only, and `score`, its cosine similarity clipped to [0, 1].

    Null texts and texts without letters get `und` and 0, as do all texts if no language was learned. Ties go to the
    language that sorts first. `with_scores` also adds `scores`, a map from each learned language to its similarity.
    """
    model_bc = share(docs.sparkSession, prototypes)
    schema = "lang_pred string, score double, scores array<double>"
    prediction = map_text_blocks(
        valid_text(),
        lambda texts: model_bc.value.nearest(texts),
        schema,
        max_rows=_TEXTS_PER_BLOCK,
    )
    if not with_scores:
        return with_struct_fields(docs, prediction.dropFields("scores"))
    languages = lit(list(prototypes.languages)).cast("array<string>")
    return with_struct_fields(docs, prediction).withColumn(
        "scores", map_from_arrays(languages, "scores")
    )
