"""Exact duplicate removal that splits off the most repeated texts before the shuffle.

Texts are compared by SHA-256. A Misra-Gries pass (Spark's ``freqItems``) names
the digests that may hold more than ``support`` of all rows; one small
aggregation verifies them, and the verified groups are broadcast, so their rows
are decided where they lie. Only the remaining digests are shuffled, and none of
those is frequent enough to overload a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.sources.tables import ensure_checkpoint_dir


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.001) -> DataFrame:
    """Decide for every row of ``docs`` whether it stays.

    Returns doc_id, keep_id (largest id among rows with the same text), group_size,
    kept and text_sha256 (lowercase hex of the text in UTF-8). A null text counts as
    empty. Rows that share an id share its decision; a row without an id stays only if
    no row with the same text has one. Other columns of ``docs`` are not read.
    At most ``1 / support`` groups are broadcast.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        text_digest(F.col(text_col)).alias("text_sha256"),
    ).checkpoint()

    group = [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    frequent = rows.stat.freqItems(["text_sha256"], support).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    winners = rows.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256").agg(*group).checkpoint()

    heavy = rows.join(F.broadcast(winners), "text_sha256")
    same_text = Window.partitionBy("text_sha256")
    light = (
        rows.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
        .withColumn("keep_id", F.max("doc_id").over(same_text))
        .withColumn("group_size", F.count("*").over(same_text))
    )
    return heavy.unionByName(light).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.001) -> DataFrame:
    """The rows of ``docs``, all columns, without those that ``duplicate_groups`` drops.

    Other texts with the id of a dropped row, or without an id like it, stay.
    """
    groups = duplicate_groups(docs, id_col, text_col, support)
    dropped = groups.where("NOT kept").select(F.col("doc_id").alias("_dropped"), F.col("text_sha256").alias("_digest")).distinct()
    same_row = docs[id_col].eqNullSafe(dropped["_dropped"]) & (text_digest(docs[text_col]) == dropped["_digest"])
    return docs.join(dropped, same_row, "left_anti")
