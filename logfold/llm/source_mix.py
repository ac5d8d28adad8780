"""Sample documents so that sources, languages and topics reach target shares of tokens.

Iterative proportional fitting (raking) scales the token weight of every combination of
source, language and topic until each of the three marginals meets its target. A
document's probability of being drawn follows from the weight of its combination. No
document is drawn twice, so the scarcest value limits how much can be drawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from logfold.llm.storage import read_table, stored
from logfold.operators.joins import join_small

MARGINS = ("source", "lang", "topic")
EVENNESS = {"source": 0.5, "lang": 0.3, "topic": 0.3}
SHARE = 0.7
DRAWS = 2**40


def text_form(text: Column) -> Column:
    """A topic for tables that carry none: the form of the text, by lines and words."""
    lines, words = F.regexp_count(text, F.lit("\n")) + 1, F.regexp_count(text, F.lit(r"\S+"))
    return (F.when(words < 60, "note").when(words / lines < 25, "list")
            .when(words < 600, "article").otherwise("long read"))


def even_targets(cells: DataFrame, margin: str, evenness: float) -> DataFrame:
    """Target shares between those of the data (evenness 0) and equal ones (evenness 1)."""
    sums = cells.groupBy(margin).agg(F.sum("tokens").alias("n")).where("n > 0")
    share = F.pow("n", F.lit(1 - evenness))
    everything = sums.agg(F.sum(share)).first()[0] or 1.0
    return sums.select(margin, (share / everything).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4,
         rounds: int = 30) -> DataFrame:
    """`cells` (one row per combination, with `tokens`) with a `weight` whose sums over
    each margin are proportional to the targets (margin, target).

    Stops when no share is further than `tolerance` from its target, or after `rounds`.
    A combination without tokens, or whose value has no target, gets weight 0."""
    for margin, target in targets.items():
        cells = cells.join(target.withColumnRenamed("target", f"{margin}_target"), margin, "left")
    cells = stored(cells.fillna(0, [f"{m}_target" for m in targets])
                   .withColumn("weight", F.col("tokens").cast("double")), "cells")
    for _ in range(rounds):
        gaps = []
        for margin in targets:
            total = F.sum("weight").over(Window.partitionBy(margin))
            cells = cells.withColumns({
                f"{margin}_gap": F.abs(total - F.col(f"{margin}_target")),
                "weight": F.when(total > 0, F.col("weight") * F.col(f"{margin}_target") / total).otherwise(0.0)})
            gaps.append(F.max(f"{margin}_gap"))
        cells = stored(cells, "cells")
        if (cells.agg(F.greatest(*gaps)).first()[0] or 0) <= tolerance:
            break
    return cells.drop(*(f"{m}_{x}" for m in targets for x in ("target", "gap")))


def draw_probabilities(cells: DataFrame, share: float, tolerance: float = 1e-3,
                       rounds: int = 24) -> DataFrame:
    """Raked cells with a `probability` that keeps each margin's shares of the drawn tokens
    within `tolerance` of those of the weights.

    `share` of all tokens is expected to be drawn, or less where a value hasn't enough tokens
    for its part of them. Combinations that would need a probability above 1 are held at 1,
    and the others are raked again. If that doesn't settle, so little is drawn that none
    needs to be held."""
    over = {m: Window.partitionBy(m) for m in MARGINS}
    usable = F.when(F.col("weight") > 0, F.col("tokens"))
    raked = stored(cells.withColumns({f"{m}_part": F.sum("weight").over(w) for m, w in over.items()} | {
        f"{m}_room": F.sum(usable).over(w) for m, w in over.items()}), "cells")
    total, room, unheld = raked.agg(
        F.sum("tokens"), F.min(F.least(*(F.col(f"{m}_room") / F.nullif(f"{m}_part", F.lit(0.0)) for m in MARGINS))),
        F.min(usable / F.nullif("weight", F.lit(0.0)))).first()
    if not room:
        return cells.withColumn("probability", F.lit(0.0))
    drawn, fitted = min(share * total, room), raked
    for _ in range(rounds):
        fitted = fitted.withColumn("weight", F.least("weight", F.col("tokens") / drawn))
        fitted = stored(fitted.withColumns({
            f"{m}_gap": F.abs(F.sum("weight").over(w) - F.col(f"{m}_part")) for m, w in over.items()}), "cells")
        if fitted.agg(F.max(F.greatest(*(f"{m}_gap" for m in MARGINS)))).first()[0] <= tolerance:
            break
        for m, w in over.items():
            held = F.sum("weight").over(w)
            fitted = fitted.withColumn("weight", F.when(
                held > 0, F.col("weight") * F.col(f"{m}_part") / held).otherwise(0.0))
    else:
        drawn, fitted = min(drawn, unheld), raked
    probability = F.when(F.col("tokens") > 0, F.least(F.lit(1.0), F.col("weight") * drawn / F.col("tokens")))
    return fitted.select(*cells.columns, F.coalesce(probability, F.lit(0.0)).alias("probability"))


def rated_documents(docs: DataFrame, targets: dict[str, DataFrame] | None = None,
                    share: float = SHARE, seed: int = 0) -> DataFrame:
    """Each row of `docs` as a struct `document`, with source, lang, topic, n_tokens, the
    probability that it is drawn and whether it is `sampled`.

    About `share` of all tokens is drawn, or as much as the targets allow. Tokens are words here. `targets` maps a margin to a DataFrame (margin, target);
    without one, shares are taken from the data and made more even. Null sources and
    languages are mixed as a value of their own, "unknown". A draw depends only on seed
    and doc_id, so repeated rows are drawn together; a text without words is never drawn."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.struct("*").alias("document"),
        *(F.coalesce(F.col(m).cast("string"), F.lit("unknown")).alias(m) for m in ("source", "lang")),
        text_form(text).alias("topic"), F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("n_tokens"))
    cells = stored(rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), "cells")
    targets = targets or {m: even_targets(cells, m, EVENNESS[m]) for m in MARGINS}
    rated = stored(draw_probabilities(rake(cells, targets), share).select(*MARGINS, "probability"), "cells")
    draw = F.pmod(F.xxhash64("document.doc_id", F.lit(seed)), F.lit(DRAWS)) / F.lit(float(DRAWS))
    return join_small(rows, rated, list(MARGINS)).withColumn(
        "sampled", (draw < F.col("probability")) & (F.col("n_tokens") > 0))


def sample(docs: DataFrame, share: float = SHARE, seed: int = 0) -> DataFrame:
    """The sampled rows of `docs`, with all their columns."""
    return rated_documents(docs, share=share, seed=seed).where("sampled").select("document.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    return rated_documents(read_table(spark, folder, "documents")).select(
        "document.doc_id", *MARGINS, "n_tokens", "probability", "sampled")
