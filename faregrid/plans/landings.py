"""Reports on trip files as they landed: late trips, and files that were published again.

Both read trips that carry the name of their file (``source_file``) and its landing time (``landed_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions.exact import pct
from faregrid.operators.broadcast import broadcast_if_small
from faregrid.schemas import RAW_TRIP_COLUMNS

MONTHLY_FILE = r"^fhvhv_tripdata_(\d{4}-(?:0[1-9]|1[0-2]))\.parquet\z"


def late_arrival_profile(filed: DataFrame) -> DataFrame:
    """Per pickup month: its trips, those that came in a later month's file, and when the last one landed.

    Only the first landing of each monthly file counts.
    """
    monthly = filed.where(F.col("source_file").rlike(MONTHLY_FILE)).select("source_file", "landed_at", "pickup_datetime")
    first = monthly.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    file_month = F.to_date(F.concat(F.regexp_extract("source_file", MONTHLY_FILE, 1), F.lit("-01")))
    late = file_month > F.col("pickup_month")
    return (
        monthly.join(broadcast_if_small(first), ["source_file", "landed_at"])
        .where("pickup_datetime IS NOT NULL")
        .withColumn("pickup_month", F.trunc(F.to_date("pickup_datetime"), "month"))
        .groupBy("pickup_month")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(late).alias("late_trips"),
            F.count_distinct(F.when(late, F.col("source_file"))).alias("late_files"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .select("pickup_month", "trips", "late_trips", pct("late_trips", "trips").alias("late_pct"), "late_files", "last_landed_at")
    )


def republished_file_changes(filed: DataFrame) -> DataFrame:
    """Trip rows kept, added and removed by each later landing of a file, against the file's first landing.

    Rows are equal when all trip columns are; copies are counted.
    """
    landings = filed.select("source_file", "landed_at").distinct()
    first = landings.groupBy("source_file").agg(F.min("landed_at").alias("first_at"))
    later = landings.join(first, "source_file").where("landed_at > first_at").withColumnRenamed("landed_at", "later_at")
    # The first landing's rows are compared with every later landing, a later landing's rows with its own.
    compared = filed.join(broadcast_if_small(later), "source_file").where("landed_at = first_at OR landed_at = later_at")
    copies = compared.groupBy("source_file", "later_at", *RAW_TRIP_COLUMNS).agg(
        F.count_if(F.col("landed_at") == F.col("first_at")).alias("before"), F.count_if(F.col("landed_at") == F.col("later_at")).alias("now")
    )
    none = F.lit(0)
    return copies.groupBy("source_file", F.col("later_at").alias("landed_at")).agg(
        F.sum(F.least("before", "now")).alias("rows_kept"),
        F.sum(F.greatest(F.col("now") - F.col("before"), none)).alias("rows_added"),
        F.sum(F.greatest(F.col("before") - F.col("now"), none)).alias("rows_removed"),
    )
