"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the session, the documents that its predecessor kept and the
folder of the source tables.  ``run`` writes each result as Parquet and reads it
back, so a stage starts from a finished table, whatever happens to executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe, quality_rules, queries, shingle_join, toxicity
from marketlens.session import fresh_folder
from marketlens.sources.tables import read_table


def _set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` without columns called like those that a stage adds, and a function
    that gives the stage's result the columns of ``docs`` with their own values."""
    hidden = {c: f"{c} of the documents" for c in docs.columns if c.lower() in names}

    def restored(found: DataFrame) -> DataFrame:
        return found.select(*[F.col(f"`{hidden.get(c, c)}`").alias(c) for c in docs.columns])

    return docs.withColumnsRenamed(hidden), restored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic.  The model is trained on the folder's labels."""
    docs, restored = _set_aside(docs, "toxicity")
    return restored(toxicity.score_toxicity(docs, queries.toxicity_model(spark, folder)).where("toxicity < 0.5"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    docs, restored = _set_aside(docs, "quality")
    return restored(quality_rules.judge_quality(docs).where("quality.kept"))


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of similar documents.

    Repeated rows count once; rows that share an id but not the text all stay with
    their id.  A row without an id is grouped under a number made from its text, above
    usual ids, so a similar document with an id stays in its place.
    """
    docs, restored = _set_aside(docs, "given_id")
    of_text = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND((1 << 62) - 1) + F.lit(1 << 62)
    docs = docs.withColumn("given_id", F.col("doc_id")).withColumn("doc_id", F.coalesce("doc_id", of_text))
    groups = shingle_join.group_similar(spark, docs).select("doc_id", "component_id").checkpoint()
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(shingle_join.for_scan(dropped), "doc_id", "left_anti")
    repeated = shingle_join.for_scan(repeated)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    kept = kept.join(repeated, "doc_id", "left_anti").unionByName(once)
    return restored(kept.withColumn("doc_id", F.col("given_id")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample with tempered source, language and topic shares."""
    docs, restored = _set_aside(docs, "n_tokens", "mix")
    return restored(queries.mixed_by_tokens(spark, docs).where("mix.sampled"))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Byte-level token ids of every document, and whether they decode to its exact text."""
    ranks = byte_bpe.read_ranks(spark, queries.tokenizer_file(queries.BYTE_RANKS))
    return byte_bpe.round_trip(docs, ranks, keep=["doc_id", "lang", "source", "text"]).select(
        "doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("exact"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good),
    ("similar documents", drop_similar),
    ("source mix", mix_sources),
    ("byte-level tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the last result."""
    rows, out = read_table(spark, folder, "documents"), fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, rows, folder).write.parquet(f"{out}/{number}")
        rows = spark.read.parquet(f"{out}/{number}")
    return rows
