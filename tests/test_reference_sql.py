"""Every job that ships an independent SQL statement of its result must match it,
on the regular sample and on the sample with NULLs, repeats and repeated keys."""

import pytest

from finpulse.jobs import reference_sql
from finpulse.jobs.registry import JOBS
from helpers import assert_same_rows, duck, duck_rows, spark_rows

WITH_SQL = sorted(name for name in JOBS if reference_sql(name))


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(spark, name, sample):
    from conftest import data_root

    data_dir = str(data_root() / sample)
    df = JOBS[name](spark, data_dir)
    got = spark_rows(df)
    want = duck_rows(duck(data_dir), reference_sql(name))
    assert got or want is not None
    assert_same_rows(got, want, df.columns)
