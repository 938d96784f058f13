"""Age banding, as a Column expression and as a SQL function.

Bands are generated from ``adfunnel.model.AGE_BANDS``.  The result is never
NULL: NULL, out-of-range ages and text that is not an optional sign followed by
digits all map to ``""``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.model import AGE_BANDS, NO_AGE_BAND

# Text accepted as an age: an optional sign and digits, nothing else.
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+\z"


def _band_of_int(age: Column) -> Column:
    expr = None
    for code, lo, hi in AGE_BANDS:
        cond = age.between(lo, hi)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(NO_AGE_BAND))


def age_band(age: Column | str, text_input: bool = False) -> Column:
    """Band of an integer age column; ``text_input`` guards string ages first."""
    c = F.col(age) if isinstance(age, str) else age
    if text_input:
        c = F.when(c.rlike(INTEGER_TEXT_PATTERN), c.try_cast(T.LongType()))
    return _band_of_int(c)


def age_band_sql(arg: str) -> str:
    """The banding as a SQL ``CASE`` over a string argument ``arg``."""
    as_int = f"CASE WHEN {arg} RLIKE r'{INTEGER_TEXT_PATTERN}' THEN try_cast({arg} AS BIGINT) END"
    whens = " ".join(
        f"WHEN ({as_int}) BETWEEN {lo} AND {hi} THEN '{code}'" for code, lo, hi in AGE_BANDS
    )
    return f"CASE {whens} ELSE '{NO_AGE_BAND}' END"


def register_age_band_function(spark: SparkSession, name: str = "age_band") -> str:
    """Register ``name(age)`` as a temporary SQL function in ``spark``.

    It is a SQL function (no Python worker): the body inlines into the calling
    query and compiles with it.  Integer arguments are cast to text and then
    parsed, so ``name(20)`` and ``name('20')`` agree.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(age STRING) RETURNS STRING "
        f"RETURN {age_band_sql('age')}"
    )
    return name
