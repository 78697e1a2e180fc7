"""A dense, global trip number that does not funnel the data through one task.

``row_number() over (order by ...)`` without a partition sends every row to
a single task. Instead rows are numbered inside minute buckets of the
pickup time and shifted by the number of rows in all earlier minutes:

1. count rows per (hour, minute) bucket - a map-side combined aggregate,
   checkpointed because every later step reads it;
2. offsets of each hour over all hours (one row per hour of the data's
   time span) and of each minute within its hour (partitioned by hour);
3. cut the minutes into contiguous parts holding about the same number of
   rows (exact, from the counts - no sampling pass), attach each row's part
   and the part's starting offset - broadcast when the minute table is below
   the broadcast limit, a shuffle join on the minute otherwise - and add
   ``row_number()`` within the part.

Each task holds contiguous stretches of time (a written table then gets
few files per month). The result equals the global numbering because the
part is a prefix of the sort order.

If one minute holds more rows than ``max_bucket_rows`` (a burst, or a
large group of identical rows), minute buckets would put it in one task.
The counts already show this, and then the rows are instead range-
partitioned on the full sort key plus a per-row sequence number (which
splits even identical rows), checkpointed, and numbered as the partition's
offset plus the row's position in its sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.sources.tables import ensure_checkpoint_dir

_EPOCH = "1970-01-01"
# The offset table holds two longs per minute that has trips (at most about
# 525,000 rows per year of data); up to this many rows it is broadcast.
MAX_OFFSET_BROADCAST_ROWS = 2_000_000
# Largest minute bucket numbered by one task; above it the full-key range path is used.
MAX_BUCKET_ROWS = 5_000_000
# Bucket of rows whose time is NULL: after every real minute.
_NULL_MINUTE = 2**62


def _minute_of(ts: str) -> Column:
    """Minutes since 1970-01-01 of a time without time zone (no zone shift, no DST)."""
    days = F.datediff(F.to_date(F.col(ts)), F.lit(_EPOCH).cast("date")).cast("long")
    value = days * 1440 + F.hour(ts).cast("long") * 60 + F.minute(ts).cast("long")
    return F.coalesce(value, F.lit(_NULL_MINUTE))


def with_row_number(
    df: DataFrame,
    time_col: str,
    order_cols: Sequence[str],
    id_col: str = "trip_id",
    max_broadcast_rows: int = MAX_OFFSET_BROADCAST_ROWS,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Add ``id_col`` = 1, 2, ... in the order of ``time_col`` then ``order_cols``, ascending, NULLs last.

    Rows with a NULL ``time_col`` are numbered after all others.
    """
    minute = "_fg_minute"
    hour = "_fg_hour"
    keyed = df.withColumn(minute, _minute_of(time_col)).withColumn(hour, F.floor(F.col(minute) / 60))

    # One row per minute that has rows; computed once and kept in the
    # checkpoint folder so the steps below do not rescan the input.
    ensure_checkpoint_dir(df.sparkSession)
    per_minute = keyed.groupBy(hour, minute).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    stats = per_minute.agg(
        F.max("_n").alias("hottest"),
        F.sum("_n").alias("total"),
        F.count(F.lit(1)).alias("minutes"),
        F.countDistinct(hour).alias("hours"),
    ).first()
    if not stats["total"]:
        return df.withColumn(id_col, F.lit(None).cast("long"))
    if stats["hottest"] > max_bucket_rows:
        return _number_by_full_key_range(df, time_col, order_cols, id_col)

    hour_order = Window.orderBy(F.col(hour).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    per_hour = per_minute.groupBy(hour).agg(F.sum("_n").alias("_hn"))
    hour_offsets = per_hour.select(hour, F.coalesce(F.sum("_hn").over(hour_order), F.lit(0)).alias("_ho"))
    if stats["hours"] <= max_broadcast_rows:
        hour_offsets = F.broadcast(hour_offsets)
    minute_order = (
        Window.partitionBy(hour).orderBy(F.col(minute).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    )
    minute_offsets = (
        per_minute.select(hour, minute, F.coalesce(F.sum("_n").over(minute_order), F.lit(0)).alias("_mo"))
        .join(hour_offsets, hour, "left")
        .select(minute, (F.col("_ho") + F.col("_mo")).alias("_offset"))
    )

    # Contiguous runs of minutes holding about the same number of rows: a
    # minute's part follows from its offset, and a part starts at the
    # offset of its first minute. Several parts per shuffle partition
    # even out the hashing of part numbers to partitions.
    parts = max(1, min(stats["minutes"], 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    part = F.floor(F.col("_offset") * F.lit(parts) / F.lit(stats["total"])).cast("long")
    placed = minute_offsets.withColumn("_part", part).withColumn(
        "_part_start", F.min("_offset").over(Window.partitionBy("_part"))
    ).select(minute, "_part", "_part_start")
    if stats["minutes"] <= max_broadcast_rows:
        placed = F.broadcast(placed)

    with_part = keyed.join(placed, minute, "left").repartition("_part")
    ordering = [F.col(time_col).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in order_cols]
    w = Window.partitionBy("_part").orderBy(*ordering)
    numbered = with_part.withColumn(id_col, F.col("_part_start") + F.row_number().over(w))
    return numbered.drop(minute, hour, "_part", "_part_start")


def _number_by_full_key_range(df: DataFrame, time_col: str, order_cols: Sequence[str], id_col: str) -> DataFrame:
    """Skew-proof numbering: range partitions on the full key, then partition offset + position.

    ``monotonically_increasing_id`` taken before the exchange is a stable
    per-row tiebreak (it depends only on the input partition and position),
    so identical rows can be spread over partitions. After the sorted
    partitions are checkpointed, the same function yields each row's
    position inside its partition (the low 33 bits), and a table of one
    offset per partition (collected: one number per partition) completes
    the id.
    """
    seq = "_fg_seq"
    ordering = [F.col(time_col).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in order_cols] + [F.col(seq).asc()]
    ranged = (
        df.withColumn(seq, F.monotonically_increasing_id())
        .repartitionByRange(*ordering)
        .sortWithinPartitions(*ordering)
        .checkpoint(eager=True)
    )
    counts = sorted(
        (r[0], r[1]) for r in ranged.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1))).collect()
    )
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    spark = df.sparkSession
    offset_table = spark.createDataFrame(offsets, "_fg_pid int, _fg_offset long")
    positioned = ranged.withColumn("_fg_pid", F.spark_partition_id()).withColumn("_fg_pos", F.monotonically_increasing_id())
    numbered = positioned.join(F.broadcast(offset_table), "_fg_pid", "left").withColumn(
        id_col, F.col("_fg_offset") + F.col("_fg_pos").bitwiseAND(F.lit((1 << 33) - 1)) + F.lit(1)
    )
    return numbered.drop(seq, "_fg_pid", "_fg_pos", "_fg_offset")
