"""One job per task over a folder of tables: ``job(spark, folder)`` returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import (centroids, language, maxent, mixing, neardup, neighbours, packing, quality, rules,
                      secrets, tokenfiles, toxicity, whitening)
from eddy.llm.splits import id_remainder, with_label
from eddy.llm.tokens import share_tokenizer
from eddy.sources.tables import read_table


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, and shuffle the corpus."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge each document by its own counts and by how its host's documents do."""
    return rules.apply_rules(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, having learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", id_remainder(F.col("doc_id"), 5) == 0)
    model = language.fit_language(docs.where("not held_out"))
    scored = language.language_scorer(spark, model)("text")
    return docs.select("doc_id", "held_out", scored.alias("found")).select(
        "doc_id", "held_out", "found.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, having learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", id_remainder(F.col("doc_id"), 5) == 0)
    model = toxicity.fit_toxicity(with_label(
        docs.where("not held_out"), read_table(spark, folder, "labels"), "toxic"))
    scored = docs.select("doc_id", "held_out",
                         toxicity.toxicity_scorer(spark, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents and mark one of each group to keep."""
    return neardup.near_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, having learnt from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", id_remainder(F.col("doc_id"), 3) == 1)
    model = quality.fit_quality(with_label(
        docs.where("not held_out"), read_table(spark, folder, "labels"), "quality"))
    scored = docs.select("doc_id", "held_out",
                         quality.quality_scorer(spark, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by a language model of four fifths of the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = maxent.score_texts(docs, docs.where(id_remainder(F.col("doc_id"), 5) != 1))
    return scored.withColumn("held_out", id_remainder(F.col("doc_id"), 5) == 1)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as packed token files and list what they hold, document by document."""
    tokenizer = share_tokenizer(spark, "byte_bpe_50k.json")
    files = tokenfiles.write_token_files(read_table(spark, folder, "documents"), tokenizer, end_id=2)
    return tokenfiles.read_token_files(files)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2,048 tokens."""
    tokenizer = share_tokenizer(spark, "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(
        read_table(spark, folder, "documents"), tokenizer, end_id=0))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the secrets in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    find = secrets.secret_finder(spark, secrets.fit_secrets(docs))
    return docs.select("doc_id", find("text").alias("found")).select(
        "doc_id", "found.n_assign", "found.n_access", "found.n_hex",
        F.sha2(F.col("found.base").cast("binary"), 256).alias("base_sha256"), "found.spans")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group the embeddings around sixteen centroids, each named by a hash of its components."""
    found = centroids.cluster_vectors(read_table(spark, folder, "embeddings"))
    name = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.withColumn("centroid_sha256", name).drop("centroid")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the sixteen directions of most variance, at unit variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))
