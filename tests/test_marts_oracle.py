"""Detail tables and marts against DuckDB reference SQL over the same tables."""

import pytest

from adfunnel.jobs import detail, marts
from tests.helpers import assert_same_rows, data_dir, duck

SCALE = "sf0.01"

CASES = [
    (detail.dw_customer, detail.CUSTOMER_DETAIL_SQL),
    (detail.dw_exposure, detail.EXPOSURE_DETAIL_SQL),
    (detail.dw_exposure_as_coded, detail.EXPOSURE_AS_CODED_SQL),
    (detail.dw_click, detail.CLICK_DETAIL_SQL),
    (detail.dw_register, detail.REGISTER_DETAIL_SQL),
    (marts.dm_customer_sources, marts.CUSTOMER_SOURCES_SQL),
    (marts.dm_customer_cube, marts.CUSTOMER_CUBE_SQL),
    (marts.dm_exposure_sources, marts.EXPOSURE_SOURCES_SQL),
    (marts.dm_exposure_cube, marts.EXPOSURE_CUBE_SQL),
    (marts.dm_register_users, marts.REGISTER_USERS_SQL),
    (marts.dm_click_cube, marts.CLICK_CUBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", [SCALE, "odd"])
def test_job_matches_reference_sql(spark, job, sql, scale):
    d = data_dir(scale)
    got = job(spark, d)
    want = duck(d).sql(sql).df()
    assert_same_rows(got, want)
