"""Jobs over the store tables compared with their reference SQL in DuckDB."""

import os

import pytest

from compare import duck, rows_of_df, rows_of_sql
from parley import jobs
from parley.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, path)
    want = rows_of_sql(duck(path), REFERENCE_SQL[name], df.columns)
    got = rows_of_df(df)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def test_report_lines_in_site_order(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    rows = jobs.site_report(spark, path).collect()
    sites = [r.site_id for r in rows]
    assert sites == sorted(sites)
    assert all(r.value.startswith(f"{r.site_id},messages=") for r in rows)
