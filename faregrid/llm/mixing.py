"""Mix sources to target weights by entropy balancing.

Every source gets a target number of words. Among all document rates that reach
the target, the one closest to "take each document once" (in relative entropy,
with rates capped) has the form ``min(cap, exp(tilt * size))``, with one tilt per
source. The tilts are found by Newton steps on the convex dual; a step is one
distributed aggregation over (source, size) counts. Rates are then rounded to
whole copies so that each source's words stay next to its target.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.sources.tables import ensure_checkpoint_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source and size are numbered within this many hashed parts.
PARTS = 256


def _source_key(column: str):
    """Sorts by code point, null last, and joins null with null."""
    return F.struct(F.col(column).isNull().alias("missing"), F.coalesce(F.col(column), F.lit("")).alias("name"))


def cyclic_weights(docs: DataFrame, cycle: list[float], source_col: str = "source") -> DataFrame:
    """(source, weight) for each source in code-point order, null last, with the weights of ``cycle`` repeating."""
    ordered = docs.select(F.col(source_col).cast("string").alias("source")).distinct().orderBy(F.asc_nulls_last("source"))
    numbered = ordered.rdd.zipWithIndex().map(lambda pair: (pair[0][0], float(cycle[pair[1] % len(cycle)])))
    return docs.sparkSession.createDataFrame(numbered, "source string, weight double")


def _share_out(sources: DataFrame, cap: float) -> DataFrame:
    """Add ``target``: all words shared by weight, no source above ``cap`` times its own words.

    Sources at their cap leave the rest to the others in proportion to weight, so the
    target is ``min(cap * words, level * weight)`` for one level, raised until all is shared.
    """
    level = 0.0
    while True:
        full = F.col("weight") * level >= F.col("words") * cap
        total, taken, open_weight = sources.agg(
            F.sum("words"), F.sum(F.when(full, F.col("words") * cap)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not total or not open_weight:
            break
        raised = (total - (taken or 0.0)) / open_weight
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(F.col("words") * cap, F.col("weight") * level).cast("double"))


def _solve_tilts(cells: DataFrame, targets: DataFrame, cap: float, tolerance: float, max_steps: int) -> DataFrame:
    """Newton steps, kept inside a shrinking bracket, until every source's expected words match its target."""
    # x is the size in units of the source's word-weighted mean size, which makes the first step well scaled.
    state = targets.select(
        "key", "words", "target", "unit",
        F.lit(0.0).alias("tilt"),
        (F.log(F.greatest(F.col("target") / F.col("words"), F.lit(1e-300))) * F.col("unit") / F.col("smallest") - 1).alias("low"),
        (math.log(cap) * F.col("unit") / F.col("smallest") + 1).alias("high"),
        F.lit(False).alias("settled"),
    ).where("words > 0").checkpoint()
    for _ in range(max_steps):
        x = F.col("size") / F.col("unit")
        rate = F.least(F.lit(float(cap)), F.exp(F.col("tilt") * x))
        words = F.col("n") * F.col("size")
        sums = (
            cells.join(state.where("NOT settled").select("key", "tilt", "unit"), "key")
            .groupBy("key")
            .agg(F.sum(words * rate).alias("got"), F.sum(F.when(rate < cap, words * x * rate).otherwise(0.0)).alias("slope"))
        )
        gap = F.col("target") - F.col("got")
        low = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") + gap / F.when(F.col("slope") > 0, F.col("slope"))
        step = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        settled = F.col("settled") | (F.abs(gap) <= tolerance * F.col("target")) | (high - low <= 1e-12)
        state = (
            state.join(sums, "key", "left")
            .select(
                "key", "words", "target", "unit",
                F.when(settled, F.col("tilt")).otherwise(step).alias("tilt"),
                F.when(F.col("settled"), F.col("low")).otherwise(low).alias("low"),
                F.when(F.col("settled"), F.col("high")).otherwise(high).alias("high"),
                F.coalesce(settled, F.lit(True)).alias("settled"),
            )
            .checkpoint()
        )
        if state.where("NOT settled").isEmpty():
            break
    # The last digits of distributed sums depend on task order; rounding them off keeps reruns equal.
    return state.withColumn("tilt", F.round("tilt", 8))


def _round_source(cap: float):
    """Whole copies for each size of one source, carrying the words still owed from larger to smaller sizes."""

    def rounded(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("size", ascending=False)
        size, n = cells["size"].to_numpy(np.float64), cells["n"].to_numpy(np.float64)
        rate = np.minimum(cap, np.exp(np.minimum(cells["tilt"].to_numpy() * size / cells["unit"].to_numpy(), 700.0)))
        owed, copies = 0.0, np.zeros(len(cells), np.int64)
        for i, words in enumerate(size * n * rate):
            owed += words
            copies[i] = min(max(math.floor(owed / size[i] + 0.5), 0), int(cap * n[i]))
            owed -= copies[i] * size[i]
        return pd.DataFrame({"missing": cells["missing"], "name": cells["name"], "size": cells["size"], "copies": copies, "n": cells["n"]})

    return rounded


def mixing_plan(
    docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    cap: int = 3, tolerance: float = 1e-6, max_steps: int = 60,
) -> DataFrame:
    """How many copies of every document the mix takes.

    ``weights`` has one row (source, weight > 0) per source; documents of a source without
    a weight are not taken. Returns doc_id, size (words in the text), source_size, target
    (words wanted of the source), copies (0 to ``cap``) and taken (copies times size).
    Null and blank texts have size 0 and take nothing; a null source is a source of its own.
    Which documents of one source and size get one copy more follows from a hash of the id,
    so reruns agree. One task rounds one source, over its distinct sizes.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        _source_key(source_col).alias("key"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64(id_col), F.lit(PARTS)).alias("part"),
    ).checkpoint()
    parts = sized.groupBy("key", "size", "part").agg(F.count("*").alias("n"))
    cells = parts.groupBy("key", "size").agg(F.sum("n").alias("n")).checkpoint()

    words = F.col("n") * F.col("size")
    sources = cells.groupBy("key").agg(
        F.sum(words).alias("words"),
        (F.sum(words * F.col("size")) / F.sum(words)).alias("unit"),
        F.min(F.when(F.col("size") > 0, F.col("size"))).alias("smallest"),
    )
    weighted = weights.select(_source_key("source").alias("key"), F.col("weight").cast("double").alias("weight"))
    targets = _share_out(sources.join(weighted, "key", "left").fillna(0.0, ["weight"]).checkpoint(), float(cap)).checkpoint()
    tilts = _solve_tilts(cells, targets, float(cap), tolerance, max_steps)

    copies = (
        cells.where("size > 0")
        .join(tilts.where("target > 0").select("key", "tilt", "unit"), "key")
        .select("key.missing", "key.name", "size", "n", "tilt", "unit")
        .groupBy("missing", "name")
        .applyInPandas(_round_source(float(cap)), "missing boolean, name string, size long, copies long, n long")
        .select(F.struct("missing", "name").alias("key"), "size", "copies", "n")
    )
    # A document's number within its source and size: the documents of earlier parts, then its place in its own.
    before = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n").join(copies, ["key", "size"], "left")
    place = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("doc_id"))
    taken = F.floor(F.col("copies") / F.col("n")) + F.when(F.col("place") + F.col("before") <= F.col("copies") % F.col("n"), 1).otherwise(0)
    return (
        sized.withColumn("place", place)
        .join(offsets, ["key", "size", "part"])
        .join(targets.select("key", F.col("words").alias("source_size"), "target"), "key")
        .withColumn("copies", F.coalesce(taken, F.lit(0)).cast("long"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mix_documents(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: each row of ``docs``, all columns, as often as ``mixing_plan`` takes its document."""
    plan = mixing_plan(docs, weights, id_col, **options).where("copies > 0")
    plan = plan.groupBy(F.col("doc_id").alias("mixed")).agg(F.max("copies").cast("int").alias("copies"))
    copies = plan.select("mixed", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return docs.join(copies, docs[id_col].eqNullSafe(copies["mixed"])).select(*[docs[c] for c in docs.columns])
