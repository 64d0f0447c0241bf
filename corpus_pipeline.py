"""Five-stage pipeline from raw documents to packed training sequences. Each stage is materialized.

`sf_dir` is the directory containing the `documents` and `labels` tables. Both classifiers are
trained on its labelled documents, so they do not depend on what earlier stages filtered out.

The first four stages return input rows unchanged and preserve extra columns regardless of name.
Every stage processes texts without truncation and returns an empty result for empty input.
Duplicate rows and null ids get no special handling in the two classifiers and are dropped by the
third stage. `lang` and `n_chars` are never read and may be null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import duplicates, mixing, packing, quality, toxicity
from tallyhouse.llm.corpus import read_table
from tallyhouse.scratch import materialize

# Sample 80% of the words, as evenly across sources as possible without repeating a document.
MIX_TARGET = mixing.MixTarget(entropy=1.0, max_epochs=1.0, budget=0.8)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass all fixed and learned quality rules. Null and empty texts are dropped."""
    rules = quality.learn_quality_rules(*_read_documents_and_labels(spark, sf_dir))
    return (
        quality.evaluate_quality(_wrap_with_inputs(docs), rules)
        .filter("kept")
        .select("row.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the classifier chain flags as toxic. Null and empty texts are kept."""
    chain = toxicity.learn_from_labels(*_read_documents_and_labels(spark, sf_dir))
    return (
        toxicity.score_toxicity(_wrap_with_inputs(docs), chain)
        .filter(~F.col("toxic"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity of five-word shingles. Rows with a null id are dropped."""
    return duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample rows according to `MIX_TARGET`. A null source is treated as its own source."""
    return mixing.mix_sources(
        _wrap_with_inputs(docs, "doc_id", "source"), MIX_TARGET
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's pieces with their packed positions and `ids` for `assemble_sequences`."""
    pieces = packing.split_into_pieces(docs, packing.default_encoder())
    packed = packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents. Each stage reads the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _read_documents_and_labels(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")


def _wrap_with_inputs(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs, nesting the full row in `row` so no column is overwritten."""
    return docs.select(F.struct("*").alias("row"), "text", *input_cols)
