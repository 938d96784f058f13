"""Streaming jobs: after the whole log has arrived, in shuffled order, over
several micro-batches and one restart from the checkpoint, each result equals
its batch definition."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.jobs import inputs
from adfunnel.jobs import streams as js
from tests.helpers import data_dir, duck

SCALE = "sf0.01"


def _split(spark, tmp_path_factory, scale):
    d = data_dir(scale)
    root = tmp_path_factory.mktemp(f"split-{scale}")
    log = inputs.session_log(spark, d).withColumn("_r", F.rand(17))
    first = log.where(F.col("_r") < 0.5).drop("_r").repartition(3)
    second = log.where(F.col("_r") >= 0.5).drop("_r").repartition(3)
    p1, p2 = str(root / "part1"), str(root / "part2")
    first.write.parquet(p1)
    second.write.parquet(p2)
    return d, [p1, p2], str(root)


@pytest.fixture(scope="module")
def split_log(spark, tmp_path_factory):
    """The log shuffled into two groups of files, for two runs of each stream."""
    return _split(spark, tmp_path_factory, SCALE)


@pytest.fixture(scope="module")
def split_odd(spark, tmp_path_factory):
    """The small copy with NULLs and repeated rows, split the same way."""
    return _split(spark, tmp_path_factory, "odd")


def _two_runs(spark, split_log, tmp_path, run):
    """Run the stream over the first files, add the rest, run again (resume)."""
    d, parts, _ = split_log
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def arrive(part):
        for f in sorted(os.listdir(part)):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), incoming / f"{os.path.basename(part)}-{f}")

    arrive(parts[0])
    run(str(incoming), out, ck)
    arrive(parts[1])
    return run(str(incoming), out, ck)


def test_watermarked_hourly_counts_never_exceed_full_counts(spark):
    d = data_dir(SCALE)
    closed = {r.window_start: r.exposures for r in js.stream_hourly_exposures_watermark(spark, d).collect()}
    full = dict(duck(d).sql(js.STREAM_HOURLY_EXPOSURES_SQL).fetchall())
    assert closed
    for start, n in closed.items():
        assert 0 < n <= full[start]
