"""The operators applied to the tables of a folder, each with its production settings.

Every function takes (spark, folder) and returns one row per document or vector, with short
digests in place of texts and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm import bpe, labelled, language, line_rules, mixing, ngram_join, quality, simhash, token_files, toxicity, vector_search
from waymark.llm.words import read_documents, word_count
from waymark.session import work_path


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    return line_rules.clean_lines(read_documents(spark, folder), keep_text=False).drop("clean_text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products for every 20th vector, against all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_search.top_k(vectors, F.col("vec_id") % 20 == 0)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return ngram_join.near_duplicates(read_documents(spark, folder))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, in hexadecimal, and the group that differs in at most three bits a step."""
    found = simhash.near_duplicates(read_documents(spark, folder))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    sized = read_documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix(sized, F.col("size")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two of three folds."""
    docs = read_documents(spark, folder)
    held_out = labelled.fold(F.col("doc_id"), 3) == 1
    found = language.identify(docs, language.language_samples(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


TOXIC_AT, GOOD_AT = 0.5, 0.3


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labels."""
    return scored_toxicity(spark, read_documents(spark, folder), folder)


def scored_toxicity(spark: SparkSession, docs: DataFrame, folder: str, most: int = 8_000) -> DataFrame:
    """Score ``docs`` with a model of at most ``most`` labelled documents of ``folder``."""
    labels = training_labels(spark, folder)
    model = toxicity.learn(read_documents(spark, folder), labelled.sample_labels(labels, "toxic", most))
    return with_verdict(toxicity.score(docs, model), TOXIC_AT)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from trusted good documents of four of five folds."""
    return scored_quality(spark, read_documents(spark, folder), folder)


def scored_quality(spark: SparkSession, docs: DataFrame, folder: str, most: int = 10_000) -> DataFrame:
    """Score ``docs`` with a model of at most ``most`` good and ``most`` unlabelled documents."""
    corpus = read_documents(spark, folder)
    good = labelled.sample_labels(training_labels(spark, folder).where("quality = 1"), "quality", most)
    mixed = corpus.select("doc_id").where(F.col("doc_id").isNotNull()).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(most)
    return with_verdict(quality.score(docs, quality.learn(corpus, good, mixed)), GOOD_AT)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").where(labelled.fold(F.col("doc_id"), 5) != 0)


def with_verdict(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", (labelled.fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents into Huffman-coded files and describe what is read back."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokens = token_files.tokenize(read_documents(spark, folder), file.read(), end_id=0)
    path = work_path(spark, "token_files")
    token_files.write_token_files(tokens, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode the ids again and return digests of both."""
    return encoded(read_documents(spark, folder)).drop("ids")


def encoded(docs: DataFrame) -> DataFrame:
    """The token ids of all documents, with digests of them and of the text they decode to."""
    ranks = bpe.load_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    decoded = bpe.encode_and_decode(docs, ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), "ids")
