"""States of a record over time, from the files that delivered it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def record_states(rows: DataFrame, key: str) -> DataFrame:
    """``<key>, received_at, num_rows, state, before`` for every record of every file.

    A file is all rows with one ``received_at``.  ``state`` is the record's row
    there without key and landing time; of different rows, the one greatest in
    column order counts, NULL lowest.  ``before`` is its state in the latest
    earlier file that holds it, or NULL.  A record has at most one state a file,
    so the window never sees more rows of a key than there are files.
    """
    values = [c for c in rows.columns if c not in (key, "received_at")]
    states = rows.groupBy(key, "received_at").agg(
        F.count(F.lit(1)).alias("num_rows"), F.max(F.struct(*values)).alias("state"))
    return states.withColumn("before", F.lag("state").over(Window.partitionBy(key).orderBy("received_at")))


def record_versions(rows: DataFrame, key: str) -> DataFrame:
    """``<key>, version, valid_from, valid_to`` and the other columns, for each version of a record.

    Successive states that are equal form one version.  It is current from
    ``valid_from`` until just before ``valid_to``, which is NULL for the last.
    """
    in_time = Window.partitionBy(key).orderBy("received_at")
    changes = record_states(rows, key).where(~F.col("before").eqNullSafe(F.col("state")))
    return changes.select(key, F.row_number().over(in_time).alias("version"), F.col("received_at").alias("valid_from"),
                          F.lead("received_at").over(in_time).alias("valid_to"), "state.*")
