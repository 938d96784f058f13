"""What is stored about a person, to answer those who ask for their data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.functions.payload import with_payload_values
from adfunnel.model import CUSTOMER_SCHEMA, DAY, LOG_SCHEMA, SESSION
from adfunnel.plans.audience import names_someone, session_owners
from adfunnel.sources.sinks import align_to_schema
from adfunnel.sources.tables import read_table

_LOG_ONLY = [f for f in LOG_SCHEMA.fields if f.name not in CUSTOMER_SCHEMA.names]
_SHARED = [f for f in LOG_SCHEMA.fields if f.name in CUSTOMER_SCHEMA.names and f.name not in ("ct", DAY)]
_CUSTOMER_ONLY = [f for f in CUSTOMER_SCHEMA.fields if f.name not in LOG_SCHEMA.names]

EXPORT_SCHEMA = T.StructType(
    [T.StructField("person", T.StringType()), T.StructField("source_table", T.StringType())]
    + [*_SHARED, *_LOG_ONLY, *_CUSTOMER_ONLY, LOG_SCHEMA["ct"], LOG_SCHEMA[DAY]]
)

# Tasks among which the rows of one person or session are dealt.
KEY_PARTS = 32


def person_rows(log: DataFrame, history: DataFrame, people: DataFrame) -> DataFrame:
    """Every stored row about one of ``people`` (column ``idcard``), with the ``person`` it is about.

    A row is about the person whose id it has.  A row without an id is about the
    person of its session, if the session's other rows all name that one person.
    So rows of shared sessions reach nobody but those they name.  Ids match
    exactly; missing and placeholder ids are nobody's.  Repeated rows are kept.
    """
    named = with_payload_values(log, ["idcard"]).withColumnRenamed("idcard", "_named")
    stored = named.withColumn("source_table", F.lit("session_log")).unionByName(
        history.withColumns({"_named": F.col("idcard"), "source_table": F.lit("customer_history")}),
        allowMissingColumns=True,
    )
    people = people.where(names_someone("idcard")).select("idcard").distinct()
    owners = session_owners(stored.select(SESSION, F.col("_named").alias("idcard"))).join(people, "idcard")

    # Ids and sessions are looked up together, so that the rows are read and joined once.
    def key(kind: str, value: str):
        return F.concat(F.lit(kind), F.col(value))

    known = people.select(key("person:", "idcard").alias("_key"), F.col("idcard").alias("person")).unionAll(
        owners.select(key("session:", SESSION), "idcard")
    )
    looked_up = F.when(names_someone("_named"), key("person:", "_named")).otherwise(key("session:", SESSION))
    # A placeholder session can hold a tenth of all rows, so the rows of each key are dealt to several tasks.
    part = F.pmod(F.xxhash64(*stored.columns), F.lit(KEY_PARTS)).cast("int")
    known = known.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))))
    return align_to_schema(stored.withColumns({"_key": looked_up, "_part": part}).join(known, ["_key", "_part"]), EXPORT_SCHEMA)


def export_people(log: DataFrame, history: DataFrame, people: DataFrame, folder: str) -> DataFrame:
    """Write what is stored about each of ``people`` to a folder of its own, ``<folder>/person=<id>``; returns all of it.

    ``folder`` must be new, so that nothing is mixed with an earlier export.
    """
    rows = person_rows(log, history, people).hint("rebalance", "person")
    rows.write.partitionBy("person").parquet(folder)
    return read_table(log.sparkSession, folder, EXPORT_SCHEMA).select(EXPORT_SCHEMA.names)
