"""JSON payload (``exts``) handling.

A payload value is the top-level key of ``exts``: a string as is, a number as
its text in the payload, a nested value as its JSON text.  It is NULL when
``exts`` is NULL, empty or not exactly one complete JSON object, or when the
key is absent or null.  A repeated key yields its first value.

Everything comes from one parse, as built-in expressions:

1. Numbers after a key are put in quotes, so Spark keeps their digits instead
   of rendering their value.  Those inside nested values then read as strings.
2. The payload is parsed as the only member of an outer object.  Text after the
   payload breaks that object, so junk is not accepted.
3. Spark also accepts single-quoted strings.  They are found by removing the
   double-quoted ones, only on the rare rows with a single quote at all.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A complete double-quoted JSON string, written with possessive quantifiers so
# long payloads cannot exhaust the regex engine's stack.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


# A number that is the value of a key; the first group is all before it.  Strings
# are passed as long as they are not the key of a number, which needs no way back.
_NUMBER = (
    r'\G((?:[^"]++|' + _JSON_STRING + r"(?!\s*+:\s*+-?[0-9]))*+" + _JSON_STRING + r"\s*+:\s*+)(-?[0-9][0-9.eE+-]*+)"
)
# What every text with such a number has; far quicker to look for.
_NUMBER_HINT = r'"\s*+:\s*+-?[0-9]'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_map(exts: Column | str) -> Column:
    """The payload's top-level keys and values in order, or NULL unless it is one valid JSON object.

    To read several keys, make this a column of its own first, so that the
    payload is parsed once.
    """
    e = _col(exts)
    plain = (F.instr(e, "'") == 0) | (F.instr(F.regexp_replace(e, _JSON_STRING, ""), "'") == 0)
    whole = e.rlike(r"^\s*\{") & (F.json_array_length(F.concat(F.lit("["), e, F.lit("]"))) == 1) & plain
    quoted = F.when(e.rlike(_NUMBER_HINT), F.regexp_replace(e, _NUMBER, '$1"$2"')).otherwise(e)
    outer = F.concat(F.lit('{"v":'), quoted, F.lit("}"))
    return F.when(whole, F.from_json(outer, "v map<string,string>")["v"])


def is_json_object(exts: Column | str) -> Column:
    """True when ``exts`` is exactly one complete, valid JSON object; white space around it is allowed."""
    return payload_map(exts).isNotNull()


def with_payload_values(rows: DataFrame, keys: Iterable[str]) -> DataFrame:
    """``rows`` with a column for each key of their ``exts``, parsed once.

    Payloads that name none of the keys are not parsed.  A key can also be
    written with escapes, so those with a backslash are.
    """
    keys = list(keys)
    named = reduce(Column.__or__, (F.contains("exts", F.lit(text)) for text in ["\\", *keys]))
    parsed = rows.withColumn("_payload", F.when(named, payload_map("exts")))
    return parsed.select(*rows.columns, *(F.try_element_at("_payload", F.lit(k)).alias(k) for k in keys))


def payload_form(exts: Column | str) -> Column:
    """Classify a payload as 'null', 'empty', 'invalid' or 'ok'."""
    e = _col(exts)
    return (
        F.when(e.isNull(), F.lit("null"))
        .when(e == "", F.lit("empty"))
        .when(~is_json_object(e), F.lit("invalid"))
        .otherwise(F.lit("ok"))
    )
