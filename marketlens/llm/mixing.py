"""Sampling a corpus so that its token weights meet target shares.

Targets are marginal: a share for each source, each language and each topic.
Iterative proportional fitting scales the tokens of every occurring combination
of source, language and topic, a cell, until every marginal agrees.  The ratio of
fitted to actual tokens is the probability with which a document of that cell is
kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARGINS = ("source", "lang", "topic")
#: The fit ends after so many rounds, or when no probability changes by more than this.
ROUNDS, SETTLED = 200, 1e-9


def text_form(text: Column) -> Column:
    """A topic by the form of the text, for corpora without topic labels."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    return (
        F.when(F.regexp_count(text, F.lit(r"[|#*$%&<>{}=;]")) * 50 > size, "markup")
        .when(F.regexp_count(text, F.lit(r"[0-9]")) * 20 > size, "figures")
        .when(size < 500, "short prose").when(size < 5000, "prose").otherwise("long prose")
    )


def estimated_tokens(text: Column) -> Column:
    """About four bytes to a token, and one for the document's end."""
    return F.floor(F.coalesce(F.octet_length(text), F.lit(0)) / 4) + 1


def with_shares(cells: DataFrame, targets: dict[str, dict[str, float]], power: float) -> DataFrame:
    """``cells`` with the wanted share of each one's source, language and topic.

    Without targets these are the natural shares moved towards equal ones: a
    ``power`` of 1 keeps them, 0 makes all equal."""
    for margin in MARGINS:
        names = cells.groupBy(margin).agg(F.sum("n").alias("n"))
        if targets.get(margin):
            given = [(name, float(share)) for name, share in targets[margin].items()]
            wanted = cells.sparkSession.createDataFrame(given, f"{margin} string, weight double")
            names = names.join(wanted, margin, "left").select(margin, F.coalesce("weight", F.lit(0.0)).alias("weight"))
        else:
            names = names.select(margin, F.when(F.col("n") > 0, F.pow("n", F.lit(power))).otherwise(0.0).alias("weight"))
        whole = names.agg(F.sum("weight")).first()[0] or 1.0
        cells = cells.join(names.select(margin, (F.col("weight") / whole).alias(f"{margin}_share")), margin)
    return cells


def fit_in_memory(cells: DataFrame, wanted: float, keep: float) -> DataFrame:
    """The cells' names and keep probabilities, so that the kept tokens have the
    wanted marginal shares and add up to ``wanted``.  Where a cell has too few
    tokens, all of it is kept and the others make up for it."""
    table = cells.toArrow().combine_chunks()
    tokens, chance = table["n"].to_numpy(), np.full(len(table), keep)
    margins = [
        (table[m].combine_chunks().dictionary_encode().indices.to_numpy(), table[f"{m}_share"].to_numpy() * wanted) for m in MARGINS
    ]
    for _ in range(ROUNDS):
        before = chance
        for name, target in margins:
            held = np.bincount(name, tokens * chance)[name]
            chance = np.minimum(chance * np.divide(target, held, out=np.ones_like(held), where=held > 0), 1)
        if np.abs(chance - before).max() < SETTLED:
            break
    fitted = table.select(list(MARGINS)).append_column("probability", pa.array(chance))
    return F.broadcast(cells.sparkSession.createDataFrame(fitted))


def fit_in_spark(cells: DataFrame, wanted: float, keep: float) -> DataFrame:
    """The same as ``fit_in_memory``, for any number of cells."""
    chance = F.col("probability")
    fitted = cells.withColumn("probability", F.lit(keep))
    for _ in range(ROUNDS):
        fitted = fitted.withColumn("before", chance)
        for margin in MARGINS:
            held = fitted.groupBy(margin).agg(F.sum(F.col("n") * chance).alias("held"))
            scale = F.when(F.col("held") > 0, F.col(f"{margin}_share") * wanted / F.col("held")).otherwise(1.0)
            fitted = fitted.join(held, margin).withColumn("probability", F.least(chance * scale, F.lit(1.0))).drop("held")
        fitted = fitted.checkpoint()
        if fitted.agg(F.max(F.abs(chance - F.col("before")))).first()[0] < SETTLED:
            break
    return fitted.select(*MARGINS, "probability")


def mix_documents(
    docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, topic: Column | None = None,
    tokens: Column | None = None, keep: float = 0.7, power: float = 0.7, categories: int = 200_000, seed: int = 5,
) -> DataFrame:
    """``docs`` with the struct ``mix``: ``topic``, ``n_tokens``, ``probability``
    and ``sampled``.

    ``targets`` has shares by name for ``source``, ``lang`` or ``topic``; a name
    without one gets none.  A margin without targets gets its natural shares to the
    given ``power``.  Every name counts on its own, and missing values as one more.
    ``tokens`` counts a document's tokens; without it they are estimated from its
    bytes, which is uneven between languages.  Up to ``categories`` combinations
    of the three are fitted in memory, more by Spark, with the same result.
    ``keep`` is the share of all tokens to sample.  A document's draw depends on its
    id and text only, so copies are drawn alike and a repeated run samples the same
    rows.
    """
    text = F.col("text")
    names = {"source": F.col("source"), "lang": F.col("lang"), "topic": text_form(text) if topic is None else topic}
    rows = docs.withColumn("mix", F.struct(
        *[F.coalesce(names[m].cast("string"), F.lit("(none)")).alias(m) for m in MARGINS],
        (estimated_tokens(text) if tokens is None else tokens).cast("long").alias("n_tokens"),
    ))
    cells = rows.groupBy(*[F.col(f"mix.{m}").alias(m) for m in MARGINS]).agg(F.sum("mix.n_tokens").alias("n")).checkpoint()
    count, all_tokens = cells.agg(F.count("*"), F.sum("n")).first()
    if not count:
        return rows.withColumn("mix", F.struct("mix.topic", "mix.n_tokens", F.lit(0.0).alias("probability"), F.lit(False).alias("sampled")))
    fit = fit_in_memory if count <= categories else fit_in_spark
    fitted = fit(with_shares(cells, targets or {}, power).checkpoint(), keep * all_tokens, keep)

    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    rows = rows.withColumn("mix", F.struct("mix.*", draw.alias("draw"))).alias("rows")
    same = [F.col(f"rows.mix.{m}") == F.col(f"cell.{m}") for m in MARGINS]
    chance = F.col("cell.probability")
    mix = F.struct("rows.mix.topic", "rows.mix.n_tokens", chance.alias("probability"), (F.col("rows.mix.draw") < chance).alias("sampled"))
    return rows.join(fitted.alias("cell"), same, "left").select(
        *[mix.alias(c) if c == "mix" else F.col(f"rows.`{c}`") for c in rows.columns]
    )
