"""Dealing rows to tasks so that they can be grouped and then written by day without being moved again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.model import DAY

SLOT = "_slot"

# Files that a day is written as, at most.
SLOTS_PER_DAY = 16


def deal_by_day(rows: DataFrame, dims: Sequence[str]) -> DataFrame:
    """``rows`` with a slot from the hash of ``dims``; those of one day and slot share a task.

    A later ``groupBy`` of the slot, the day and any other columns needs no
    shuffle.  The number of tasks is fixed, as adaptive execution would merge
    them by the size of their input, which can be far below that of what
    they make.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn(SLOT, F.pmod(F.xxhash64(*dims), F.lit(SLOTS_PER_DAY))).repartition(tasks, DAY, SLOT)
