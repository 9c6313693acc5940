"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables. Every stage
except the last preserves its input columns, including any extra ones. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, try_element_at, when

from wakeline.functions.columns import prevent_inlining
from wakeline.llm import decontamination, language_id, packing, repeated_spans, simhash
from wakeline.llm.corpus import load, load_documents
from wakeline.plans.scratch import materialize_as_parquet
from wakeline.session import get_session

# Unrelated profiles have a cosine similarity of 0 +/- 0.022, while a few words of a language already score 0.15.
MIN_LANGUAGE_SCORE = 0.1
# Texts up to this length have too few n-grams to reach MIN_LANGUAGE_SCORE reliably.
SHORT_TEXT_CHARACTERS = 40
# A language that reaches this fraction of the top score covers a substantial part of the text, e.g. a bilingual one.
MIN_LANGUAGE_SCORE_RATIO = 0.6


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, match no language in `lang`, or contradict their own label.

    Unlabeled documents can pass. If no document is labeled, there are no prototypes and any text with a letter passes.
    A bilingual text may be labeled with either language. A very short text passes with any positive score, provided
    its label matches the predicted language.
    """
    prototypes = language_id.learn_prototypes(docs)
    if not prototypes.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    nested_df = docs.select("text", struct("*").alias("row"))
    scored_df = language_id.identify_languages(nested_df, prototypes, with_scores=True)
    label = col("row.lang").cast("string")
    matches_label = label.isNull() | (
        try_element_at("scores", label) >= MIN_LANGUAGE_SCORE_RATIO * col("score")
    )
    is_short = length("text") <= SHORT_TEXT_CHARACTERS
    is_short_match = is_short & (label == col("lang_pred")) & (col("score") > 0)
    return scored_df.filter(
        ((col("score") >= MIN_LANGUAGE_SCORE) | is_short_match) & matches_label
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest-id row per group. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated spans of at least 400 bytes or 50 words, and recompute `n_chars` for modified texts.

    Documents reduced to whitespace are dropped. Null and short texts pass through unchanged.
    """
    nested_df = docs.select("doc_id", "text", struct("*").alias("row"))
    deduped_df = repeated_spans.remove_repeated_spans(
        nested_df, min_words=repeated_spans.MIN_WORDS
    )
    deduped_df = deduped_df.withColumn("text", prevent_inlining(col("text")))
    is_modified = size("repeated_spans") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_modified, length("text")).otherwise(col("row.n_chars"))
        )
    return (
        deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item. Null texts are kept."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum, and its position in a packed sequence.

    Sequences hold at most 2,048 tokens. A null text yields only the end token, and duplicate rows are each packed.
    """
    return packing.pack(
        packing.split_into_pieces(docs).withColumn("ids_crc32", crc32("ids"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result in the shared directory for the next stage to read."""
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(
        run(get_session("corpus-pipeline"), args.tables)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
