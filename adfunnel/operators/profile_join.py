"""Session-profile join: events matched to customer rows of their session.

An event counts once for every customer row with the same non-NULL session
id, on any day.  Computing that literally joins raw rows, and one placeholder
session holding a tenth of the log would put a tenth of all pairs into a
single task.  Instead both sides are first collapsed to counts per
(session, dimensions) with map-side partial aggregation, the counts are
joined on the session, and each output group sums the products of the two
counts.  The result equals counting the raw pairs.

A session can still have thousands of distinct dimension combinations on both
sides, and their product lands where the session does.  Each session is
therefore split by the size of its product: the counts of the side with more
of them are spread over as many parts as the product needs, and those of the
other side are repeated once per part.  There are never more parts than counts
to spread, so the repeated rows stay below the joined ones.

Cubes have nearly as many groups as the largest sessions have joined rows.
Moving these rows to their groups would cost far more than making them.  So
``profile_cube_counts`` sends such sessions' few customer counts to all tasks,
and joins them where the groups already are.  The largest session alone makes
most groups.  Its joined rows are distinct, so they are not grouped at all: what
other sessions add to them is put in first, and they are made last.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.model import SESSION
from adfunnel.operators.metrics import count_rows
from adfunnel.operators.slots import SLOT, deal_by_day

# Joined rows that one part of a session makes, about.
PART_ROWS = 50_000

# The most sessions, and the most of their customer counts, that are sent to all tasks.
HOT_SESSIONS, HOT_COUNTS = 100, 200_000


def session_counts(df: DataFrame, dims: Sequence[str], name: str, weight: str | None = None) -> DataFrame:
    """Rows per (non-NULL session, dims), as column ``name``; with ``weight``,
    the sum of that column instead (for inputs already collapsed to counts)."""
    measure = count_rows() if weight is None else F.sum(weight).cast("bigint")
    return (
        df.where(F.col(SESSION).isNotNull())
        .groupBy(SESSION, *dims)
        .agg(measure.alias(name))
    )


def split_sessions(e: DataFrame, c: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Sessions whose product needs more than one part: their number of ``_parts``, whether events are spread, and the customer counts.

    ``e`` and ``c`` have count columns ``_e`` and ``_c``.  Reading these keeps
    the columns of both aggregates as the join needs them, so that Spark reuses
    their shuffles and reads neither input twice.
    """
    events = e.groupBy(SESSION).agg(F.count_if(F.col("_e") > 0).alias("_ne"))
    customers = c.groupBy(SESSION).agg(F.count_if(F.col("_c") > 0).alias("_nc"))
    needed = F.ceil(F.col("_ne") * F.col("_nc") / F.lit(part_rows))
    return (
        events.join(customers, SESSION)
        .select(
            SESSION,
            F.least(needed, F.greatest("_ne", "_nc")).cast("int").alias("_parts"),
            (F.col("_ne") >= F.col("_nc")).alias("_spread_events"),
            "_nc",
        )
        .where("_parts > 1")
    )


def _in_parts(counts: DataFrame, split: DataFrame, dims: Sequence[str], spread: Column) -> DataFrame:
    """``counts`` with the ``_part`` each row belongs to; rows of a side that is not spread are in all parts."""
    own = F.pmod(F.xxhash64(SESSION, *dims), F.col("_parts")).cast("int")
    parts = (
        F.when(F.col("_parts").isNull(), F.array(F.lit(0)))
        .when(spread, F.array(own))
        .otherwise(F.sequence(F.lit(0), F.col("_parts") - 1))
    )
    return counts.join(split, SESSION, "left").withColumn("_part", F.explode(parts)).drop("_parts", "_spread_events", "_nc")


def pair_up(
    e: DataFrame,
    c: DataFrame,
    event_dims: Sequence[str],
    profile_dims: Sequence[str],
    part_rows: int = PART_ROWS,
    split: DataFrame | None = None,
) -> DataFrame:
    """Join event counts ``e`` and customer counts ``c`` on the session, in parts of about ``part_rows`` rows.

    The parts are dealt to a fixed number of tasks.  Adaptive execution would
    merge these, as it sees the small counts and not the rows they make.
    ``split`` has the sessions' parts, if they are known already.
    """
    split = split_sessions(e, c, part_rows) if split is None else split
    tasks = int(e.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    e = _in_parts(e, split, event_dims, F.col("_spread_events")).repartition(tasks, SESSION, "_part")
    c = _in_parts(c, split, profile_dims, ~F.col("_spread_events"))
    return e.join(c, [SESSION, "_part"])


def profile_pair_counts(
    events: DataFrame,
    customers: DataFrame,
    event_dims: Sequence[str],
    profile_dims: Sequence[str],
    name: str,
    customer_weight: str | None = None,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Pairs (event, customer row) with equal non-NULL session, counted per
    ``event_dims + profile_dims``.

    ``events`` must carry ``release_session`` and ``event_dims``;
    ``customers`` must carry ``release_session`` and ``profile_dims``.  The
    two lists must not share names.  Sessions match exactly (case and white
    space matter).  Events without a matching customer row produce nothing.
    ``customer_weight`` names a count column when ``customers`` is already
    collapsed (such as the stored profile index).
    """
    e = session_counts(events, event_dims, "_e")
    c = session_counts(customers, profile_dims, "_c", customer_weight)
    pairs = pair_up(e, c, event_dims, profile_dims, part_rows)
    return pairs.groupBy(*event_dims, *profile_dims).agg(
        F.sum(F.col("_e") * F.col("_c")).cast("bigint").alias(name)
    )


def hot_sessions(split: DataFrame) -> DataFrame:
    """Of the sessions that need more than one part, those with the most; few enough to send to all tasks.

    ``_largest`` marks the first of them.
    """
    largest = [F.desc("_parts"), SESSION]
    first, order = split.orderBy(*largest).limit(HOT_SESSIONS), Window.orderBy(*largest)
    ranked = first.select(SESSION, F.sum("_nc").over(order).alias("_sent"), (F.row_number().over(order) == 1).alias("_largest"))
    return ranked.where(F.col("_sent") <= HOT_COUNTS).select(SESSION, "_largest")


def _with_largest(counts: DataFrame, own: DataFrame, event_dims: Sequence[str], profile_dims: Sequence[str], name: str) -> DataFrame:
    """Add the largest session's pairs to ``counts``, which has its events in the rows marked ``_largest``.

    ``own`` has its customer counts ``_c``, numbered by ``_id``.  Rows of one
    combination of ``event_dims`` share a task.  For each, the counts that
    belong to a number of ``own`` are listed, and the list is filled up with all
    other numbers before it is laid out in rows.
    """
    same = reduce(Column.__and__, (F.col(d).eqNullSafe(F.col(f"_{d}")) for d in profile_dims))
    found = counts.join(F.broadcast(own.drop("_c")), ~F.col("_largest") & same, "left")
    listed = F.col("_largest") | F.col("_id").isNotNull()
    lists = (
        found.select(SLOT, *event_dims, "_largest", "_id", "_n", listed.alias("_listed"), *(F.when(~listed, F.col(d)).alias(d) for d in profile_dims))
        .groupBy(SLOT, *event_dims, "_listed", *profile_dims)
        .agg(
            F.max(F.when(F.col("_largest"), F.col("_n"))).alias("_e"),
            F.collect_list(F.when(~F.col("_largest"), F.struct("_id", "_n"))).alias("_counts"),
        )
    )
    ids = F.broadcast(own.agg(F.collect_list("_id").alias("_ids")))
    others = F.transform(F.array_except("_ids", F.col("_counts")["_id"]), lambda i: F.struct(i.alias("_id"), F.lit(0).cast("bigint").alias("_n")))
    full = F.when(F.col("_e").isNull(), F.col("_counts")).otherwise(F.concat("_counts", others))
    rows = lists.crossJoin(ids).select(*event_dims, *profile_dims, "_e", F.inline(full))
    dims = (F.when(F.col("_id").isNull(), F.col(d)).otherwise(F.col(f"_{d}")).alias(d) for d in profile_dims)
    total = F.col("_n") + F.coalesce(F.col("_e") * F.col("_c"), F.lit(0))
    return rows.join(F.broadcast(own), "_id", "left").select(*event_dims, *dims, total.cast("bigint").alias(name))


def profile_cube_counts(
    events: DataFrame,
    customers: DataFrame,
    event_dims: Sequence[str],
    profile_dims: Sequence[str],
    name: str,
    customer_weight: str | None = None,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """The same as ``profile_pair_counts``, for dimensions with many combinations; ``event_dims`` include the day.

    The result lies in few tasks a day, so that it can be written as it is.
    """
    e = session_counts(events, event_dims, "_e")
    c = session_counts(customers, profile_dims, "_c", customer_weight)
    split = split_sessions(e, c, part_rows)
    hot = F.broadcast(hot_sessions(split))
    rest = pair_up(e.join(hot, SESSION, "left_anti"), c.join(hot, SESSION, "left_anti"), event_dims, profile_dims, split=split)
    pairs = rest.groupBy(*event_dims, *profile_dims).agg(F.sum(F.col("_e") * F.col("_c")).alias("_e"))
    # Pairs are complete; a hot session's events still lack their customer rows.
    dealt = deal_by_day(pairs.unionByName(e.join(hot, SESSION), allowMissingColumns=True), event_dims)
    sent = c.join(hot, SESSION).select(SESSION, "_largest", "_c", *(F.col(d).alias(f"_{d}") for d in profile_dims))
    others = F.broadcast(sent.where(~F.col("_largest")).drop("_largest"))
    made = dealt.join(others, SESSION, "left")
    dims = (F.when(F.col(SESSION).isNull(), F.col(d)).otherwise(F.col(f"_{d}")).alias(d) for d in profile_dims)
    rows = made.select(SLOT, *event_dims, *dims, F.coalesce("_largest", F.lit(False)).alias("_largest"), (F.col("_e") * F.coalesce("_c", F.lit(1))).alias("_n"))
    counts = rows.groupBy(SLOT, *event_dims, *profile_dims, "_largest").agg(F.sum("_n").alias("_n"))
    own = sent.where("_largest").select("_c", *(f"_{d}" for d in profile_dims))
    own = own.withColumn("_id", F.row_number().over(Window.orderBy(*(f"_{d}" for d in profile_dims))))
    return _with_largest(counts, own, event_dims, profile_dims, name)
