"""Token counting with a tokenizer compiled into a finite-state transducer."""

import os
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from wakeline.llm.batches import map_text_blocks, share
from wakeline.llm.corpus import valid_text
from wakeline.llm.transducer import Transducer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def broadcast_transducer(
    spark: SparkSession, tokenizer_path: str | None = None
) -> Broadcast[Transducer]:
    """Broadcast a tokenizer to the executors. Each worker caches its compiled transitions across tasks.

    The file is read only on the driver and defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return share(spark, Transducer(path.read_text(encoding="utf-8")))


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add an `n_tokens` column that exactly matches the `tokenizers` library's count for a byte-level BPE file.

    No special tokens are added, and each special token in the text counts as one. Null and empty texts have 0 tokens,
    and nothing is truncated. Rows are processed independently, without a shuffle.
    """
    transducer = broadcast_transducer(docs.sparkSession, tokenizer_path)
    n_tokens = map_text_blocks(
        valid_text(), lambda texts: pa.array(transducer.value.count(texts)), "bigint"
    )
    return docs.withColumn("n_tokens", n_tokens)
