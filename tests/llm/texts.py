"""Helpers for building test documents. All words, junk text and insults are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "ONE",
        "one two",
        "a a a a",
        "\0",
        "12 !?",
        "x\u00a0y\x1cz",
    ),
    *(
        "line\n\nline\n \nline\r\n \n",
        "É é e\u0301 \U0001f514 日本語",
        "<|endoftext|> it's #1 & $2",
    ),
]


def split_words(text: str | None) -> list[str]:
    """Split `text` into words on ASCII whitespace (reference implementation)."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, length: int = 80, letters: str = "abcdefghij") -> str:
    """Generate a text of `length` random words. Phrases repeat only by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(length)
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of `texts` with a sequential `doc_id` starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a string column for each of `names` to test collisions with an operator's own columns."""
    return df.withColumns(dict.fromkeys(names, F.lit("mine")))
