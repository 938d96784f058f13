"""Warehouses that are kept between runs, in a folder or in named tables of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.jobs import inputs
from adfunnel.model import CUSTOMER_SCHEMA, LOG_SCHEMA
from adfunnel.plans.changes import apply_mart_changes, mart_changes_report, store_mart_changes
from adfunnel.plans.publishing import PUBLISHED_SCHEMAS, publish_checked
from adfunnel.plans.warehouse import follow_files, refresh, table_totals
from adfunnel.session import new_run_dir
from adfunnel.sources.releases import Releases
from adfunnel.sources.stores import FolderTables, NamedTables


def update_warehouse(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Bring the tables under ``warehouse`` up to date with the log and history of ``data_dir``.

    Only table days whose input has changed are rewritten, old cube days whose
    sessions gained or lost customer rows among them.  Returns rows and events
    per table and day.
    """
    tables = FolderTables(spark, warehouse)
    follow_files(tables, inputs.session_log(spark, data_dir), inputs.customer_history(spark, data_dir))
    return table_totals(tables)


def catalog_warehouse(spark: SparkSession, namespace: str) -> DataFrame:
    """Build all tables of a namespace from its ``session_log`` and ``customer_history``.

    Tables are read and written by name.  Those that exist keep their column
    order, and their rows of days that the log does not cover.  Returns rows
    and events per table and day.
    """
    tables = NamedTables(spark, namespace)
    refresh(tables, tables.read("session_log", LOG_SCHEMA), tables.read("customer_history", CUSTOMER_SCHEMA))
    return table_totals(tables)


def publish_warehouse(spark: SparkSession, data_dir: str, namespace: str, folder: str) -> DataFrame:
    """Rebuild all tables beside those that readers of ``namespace`` use, check them, and publish all of them.

    Raises ValueError with the mart and days at fault if a check fails; readers
    then keep the tables they had.  Files go under ``folder``.  Returns rows and
    events per table and day as readers find them.
    """
    releases = Releases(spark, namespace, folder, PUBLISHED_SCHEMAS)
    history, build = inputs.customer_history(spark, data_dir), releases.begin()
    refresh(build, inputs.session_log(spark, data_dir), history)
    faults = publish_checked(releases, build, history)
    if faults:
        raise ValueError(f"not published, as marts miscount detail rows: {faults}")
    return table_totals(releases.readers)


def update_mart_copy(spark: SparkSession, old: str, new: str, copy: str) -> DataFrame:
    """Bring ``copy``, a folder with the marts of warehouse ``old``, up to date with warehouse ``new``.

    Only the changes are stored and applied, and only their days are rewritten.
    Returns the changes of all marts.
    """
    changes = FolderTables(spark, new_run_dir(spark, "mart_changes"))
    store_mart_changes(FolderTables(spark, old), FolderTables(spark, new), changes)
    apply_mart_changes(FolderTables(spark, copy), changes)
    return mart_changes_report(changes)
