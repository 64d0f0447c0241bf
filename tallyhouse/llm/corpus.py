"""Helpers for reading corpus tables, locating tokenizer files and sampling labelled examples."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the Parquet file or directory `<table>.parquet` under the URI `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of tokenizer file `name` in `folder`, which defaults to `$TOKENIZER_DIR`.

    Only the driver reads the file; executors receive its contents through Spark.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def extract_words(text: Column) -> Column:
    """Split `text` into an array of words. Null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `text` and the columns of `labels` for a sample of up to `max_examples` labelled ids.

    The sample takes the `doc_id` values with the lowest hashes, so it is deterministic and small
    enough to broadcast. Ids are deduplicated by taking the maximum text and the maximum of each
    label. Null ids and rows whose labels are all null are ignored.
    """
    label_cols = [name for name in labels.columns if name != "doc_id"]
    sampled_labels = (
        labels.dropna(subset=["doc_id"])
        .dropna(how="all", subset=label_cols)
        .groupBy("doc_id")
        .agg(*(F.max(name).alias(name) for name in label_cols))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", *label_cols).agg(F.max("text").alias("text"))
