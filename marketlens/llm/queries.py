"""The operators applied to the corpus tables of a folder.

Each function takes the session and the folder that holds ``documents``,
``labels``, ``embeddings`` and ``pages`` as Parquet tables.  Tokenizer files are
taken from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe, mixing, multi_index, quality_rules, sharding, shingle_join, token_files, toxicity, url_filter
from marketlens.llm.vector_search import quantise, top_k
from marketlens.session import fresh_folder
from marketlens.sources.tables import read_table

BYTE_RANKS, WORD_TOKENIZER = "byte_bpe_50k.tiktoken", "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by integer inner product."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", quantise("embedding").alias("vector"))
    return top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the 5 nearest vectors of every fiftieth embedding, by cosine."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return multi_index.nearest(vectors, F.col("vec_id") % 50 == 0, 5)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return sharding.shard_by_bytes(read_table(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token ids of every text, and the text decoded from them, as digests."""
    ranks = byte_bpe.read_ranks(spark, tokenizer_file(BYTE_RANKS))
    return byte_bpe.round_trip(read_table(spark, folder, "documents"), ranks, keep=["doc_id"]).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality_rules.judge_quality(read_table(spark, folder, "documents").select("doc_id", "lang", "text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *[f"quality.{name}" for name in names])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return shingle_join.group_similar(spark, read_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Word-level token files of all documents, read back as places and checksums."""
    path = fresh_folder(spark, "token_files")
    token_files.write_tokens(spark, read_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER), path, end_id=2)
    sums = token_files.checksums(spark.read.parquet(path))
    return token_files.read_starts(spark, path).join(sums, "place").select("doc_id", "start", "n_tokens", "ids_crc32")


def mixed_by_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with their place in a mix with tempered source, language and topic
    shares of byte-level tokens.  The mix reads the counts twice, so they are stored."""
    path = fresh_folder(spark, "token_counts")
    byte_bpe.count_tokens(docs, byte_bpe.read_ranks(spark, tokenizer_file(BYTE_RANKS))).write.parquet(path)
    return mixing.mix_documents(spark.read.parquet(path), tokens=F.col("n_tokens"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability in a mix with tempered source, language and topic shares."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    return mixed_by_tokens(spark, docs).select("doc_id", "source", "lang", "mix.*")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(spark, pages).select("page_id", "host", "path", "rule", "verdict")


def _in_fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Trained on the labelled documents outside the fold that is kept for measuring."""
    labels = read_table(spark, folder, "labels").where(~_in_fold())
    return toxicity.fit_on(read_table(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    scored = toxicity.score_toxicity(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder), keep=["doc_id"]
    )
    return scored.select(
        "doc_id", F.coalesce(_in_fold(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
