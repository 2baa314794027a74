"""From raw documents to packed training sequences, in stages.

Each stage takes all documents that the one before it kept and returns a table
with the same columns; the last returns packed token pieces. Between stages the
table is written to the shared checkpoint folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsforge.llm import quality_rules, queries, secrets, signature_tree, suffixes
from newsforge.llm.shared_folder import stored


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text, and its length where the table has that column."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_unfit(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.keep_passing(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return signature_tree.keep_first(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 100 bytes and more that already stood earlier; bytes of a character cut in two go too."""
    others = tuple(name for name in docs.columns if name not in ("doc_id", "text"))
    left = suffixes.remove_earlier_strings(docs, carry=others)
    text = F.when(F.col("n_removed") > 0, F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\N{REPLACEMENT CHARACTER}"), F.lit(""))).otherwise(F.col("kept").cast("string"))
    return _with_text(left, text).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts."""
    return _with_text(secrets.mask_secrets(docs, secrets.train_models(secrets.labelled_tokens(docs))), F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their places in packed sequences."""
    return queries.pack_documents(spark, docs)


STAGES = [
    ("quality rules", drop_unfit),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeats),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
