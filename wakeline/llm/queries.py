"""Predefined corpus reports. Each takes a SparkSession and the directory containing the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from wakeline.llm import (
    decontamination,
    language_id,
    language_model,
    licenses,
    packing,
    repeated_spans,
    simhash,
    tokens,
    url_filter,
)
from wakeline.llm.corpus import in_fold, load, load_documents, text_or_empty
from wakeline.llm.expressions import total_length
from wakeline.llm.url_filter import ALLOW, BLOCK, Rule

TOKEN_LIMIT = 1024

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings, and hash the remaining text.

    Duplicate 50-word passages are often shorter than 400 bytes, so they are reported separately.
    """
    docs = load_documents(spark, data_dir)
    return repeated_spans.find_repeated_spans(
        docs, min_words=repeated_spans.MIN_WORDS
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_length(col("repeated_spans")).alias("n_removed"),
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2(repeated_spans.bytes_outside_spans(), 256).alias("kept_sha256"),
        total_length(col("repeated_passages")).alias("n_passage_bytes"),
        size("repeated_passages").cast("long").alias("n_passages"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    return tokens.count_tokens(load_documents(spark, data_dir)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus and holding out the rest for testing."""
    docs = load_documents(spark, data_dir).withColumn("held_out", in_fold(1, 3))
    prototypes = language_id.learn_prototypes(docs.filter("NOT held_out"))
    return language_id.identify_languages(docs, prototypes).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, linking pairs within Hamming distance 3."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return simhash.find_near_duplicates(load_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six sevenths of the corpus and with a unigram baseline."""
    docs = load_documents(spark, data_dir).withColumn("held_out", in_fold(2, 7))
    model = language_model.train_language_model(docs.filter("NOT held_out"))
    scored = language_model.score_texts(docs, model).withColumn(
        "train_tokens", lit(model.n_tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions. The `base` columns cover only exact license name matches."""
    name_matches = F.filter(
        "notices",
        lambda notice: notice["phrase"].isin(
            *(name.phrase for name in licenses.LICENSE_NAMES)
        ),
    )
    return licenses.scan_licenses(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["word"]).alias("first_word"),
        array_max(name_matches["word"]).alias("last_word"),
        array_join(licenses.labels_of(name_matches), ",").alias("base_labels"),
        array_join("licenses", ",").alias("labels"),
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token IDs."""
    pieces = packing.split_into_pieces(load_documents(spark, data_dir))
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, or with trees trained on weak labels from the rules and blocked words."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.train_url_model(url_filter.weak_labels(pages, URL_RULES))
    classified = url_filter.classify_urls(pages, URL_RULES, model)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the IDs of the matching benchmark items."""
    docs = load_documents(spark, data_dir)
    benchmark = load(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
