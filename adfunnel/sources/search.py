"""Tables stored so that a few rows are found without reading the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Small row groups, as a search reads each that may hold a match.
ROW_GROUP_BYTES = 16 << 20


def write_searchable(
    df: DataFrame, path: str, sort_by: str, find_by: Sequence[str] = (), row_group_bytes: int = ROW_GROUP_BYTES
) -> None:
    """Write ``df`` to a new Parquet folder in which single values of a few columns are found quickly.

    Rows are sorted by ``sort_by``, so a filter on it reads the row groups around
    the value.  The columns of ``find_by`` get Bloom filters, which rule out most
    row groups without the value; choose columns whose equal values lie in few
    sessions or whatever the table is sorted by.  A plain filter such as
    ``device_num = '...'`` makes use of both.  Rows with one value, however many,
    are shared among tasks.
    """
    # The hash spreads frequent values over several ranges.
    spread = F.xxhash64(*df.columns)
    rows = df.repartitionByRange(F.col(sort_by), spread).sortWithinPartitions(sort_by)
    writer = rows.write.option("parquet.block.size", int(row_group_bytes))
    for column in find_by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        # The filter's size follows the number of distinct values in a row group.
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
    writer.parquet(path)
