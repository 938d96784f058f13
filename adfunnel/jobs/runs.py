"""Daily runs and backfills of all ten tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.jobs import inputs
from adfunnel.plans.runs import build_days, day_range, day_versions
from adfunnel.session import new_run_dir

# The day and the range these jobs process when run over a data folder.
DAILY_RUN_DAY = "20260309"
BACKFILL_BEGIN, BACKFILL_END = "20260305", "20260310"


class StopRequested(RuntimeError):
    """Raised by a progress callback to stop a run part-way."""


def run_days(spark: SparkSession, data_dir: str, warehouse: str, days: list[str], after_table=None) -> DataFrame:
    """Build all ten tables for ``days`` under ``warehouse``.

    Exposures and clicks are matched against customer rows of every log day
    plus history.  Days the warehouse's profile index lacks are indexed from
    the log once; in a warehouse kept between runs, later runs only index
    their own days and those whose input files have changed.  A stopped run
    goes on where it stopped when started again, unless the input has changed.
    """
    log = inputs.session_log(spark, data_dir)
    history = inputs.customer_history(spark, data_dir)
    return build_days(
        spark, log, history, warehouse, days,
        profile_source=inputs.customers(spark, data_dir), after_table=after_table,
        versions=day_versions(log, history),
    )


def daily_run(spark: SparkSession, data_dir: str, day: str = DAILY_RUN_DAY, warehouse: str | None = None) -> DataFrame:
    """The daily entry point: all four detail tables, then the six marts, for one day.

    Updates the tables under ``warehouse``; without one, builds them in a new folder.
    """
    return run_days(spark, data_dir, warehouse or new_run_dir(spark, "daily"), day_range(day, day))


def backfill_days(
    spark: SparkSession,
    data_dir: str,
    begin: str = BACKFILL_BEGIN,
    end: str = BACKFILL_END,
    warehouse: str | None = None,
) -> DataFrame:
    """Rebuild all ten tables for days ``begin`` up to but excluding ``end`` in one run.

    The range is validated before anything is written.  Updates the tables
    under ``warehouse``; without one, builds them in a new folder.
    """
    days = day_range(begin, end)
    return run_days(spark, data_dir, warehouse or new_run_dir(spark, "backfill"), days)


def resume_backfill_after_stop(
    spark: SparkSession, data_dir: str, begin: str = BACKFILL_BEGIN, end: str = BACKFILL_END, stop_after: int = 5
) -> DataFrame:
    """A backfill stopped after ``stop_after`` tables and started again with the
    same arguments; the restart skips the finished tables and completes the run."""
    days = day_range(begin, end)
    warehouse = new_run_dir(spark, "backfill")
    finished: list[str] = []

    def stop_part_way(table: str) -> None:
        finished.append(table)
        if len(finished) == stop_after:
            raise StopRequested(f"stopped after {table}")

    try:
        run_days(spark, data_dir, warehouse, days, after_table=stop_part_way)
    except StopRequested:
        pass
    return run_days(spark, data_dir, warehouse, days)
