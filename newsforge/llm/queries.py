"""The operators applied to the tables of a folder, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsforge.llm import classifier, collision_join, fingerprints, merge_automaton, packing, passages, quality_rules, secrets, signature_tree, suffixes, vector_codes as codes
from newsforge.llm.shared_folder import new_folder, stored
from newsforge.llm.token_files import read_token_files, write_token_files

#: Labelled documents that the quality classifier learns from, at most.
TRAINING_ROWS = 4000


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _shuffle_parts(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 35-word passages that stand more than once in the corpus, as a digest."""
    kept = passages.remove_repeated_passages(_documents(spark, folder), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def earlier_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 100-byte strings that already stood earlier in the corpus, as a digest."""
    left = suffixes.remove_earlier_strings(_documents(spark, folder), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by rule and all spans."""
    docs = _documents(spark, folder)
    found = secrets.find_secrets(docs, secrets.train_models(secrets.labelled_tokens(docs)))
    count = lambda kind: F.size(F.filter("spans", lambda span: span["rank"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    by_rule = F.filter("spans", lambda span: span["rank"] < secrets.KINDS.index("model"))
    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(secrets.as_text(by_rule), 256).alias("base_sha256"), secrets.as_text(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.apply_quality_rules(_documents(spark, folder))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    compared = fingerprints.edit_and_compare(_documents(spark, folder), _shuffle_parts(spark))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("fingerprint")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles are alike by 0.75 or more."""
    return signature_tree.join_similar(_documents(spark, folder)).drop("row_key", "component")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token-id files of all documents, written to the shared checkpoint folder and read back."""
    path = new_folder(spark, "token-files")
    write_token_files(_documents(spark, folder), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents outside the held-out fifth.

    Up to ``TRAINING_ROWS`` labelled documents are used, chosen by a hash of their id.
    """
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("doc_id is not null and quality is not null").where(~held_out)
    chosen = labels.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(TRAINING_ROWS)
    model = classifier.train(docs.join(F.broadcast(chosen), "doc_id").select("text", "label"))
    return classifier.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces of at most 1024 tokens with their places in packed sequences."""
    return pack_documents(spark, _documents(spark, folder))


def pack_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Cut ``docs`` into token pieces and pack them; ids are returned as a checksum."""
    pieces = packing.cut_tokens(docs, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return packing.pack(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token-pieces"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    both = merge_automaton.encode_and_decode(_documents(spark, folder), _tokenizer("word_bpe_49k.json"))
    return both.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings by codebooks learned from them, with their errors, alone and by label."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    books = codes.train_codebooks(table)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = codes.with_group_error(codes.encode_vectors(table, books, carry=("label",)), "label")
    return coded.select("vec_id", "code", "error", F.col("group_error").alias("label_error"), F.lit(books.digest()).alias("codebooks_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose two-word shingles are alike by 0.8 or more, and which of each group is kept."""
    return collision_join.near_duplicates(_documents(spark, folder))
