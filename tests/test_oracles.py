"""Every job with reference SQL equals it on DuckDB, on the small scale and on the odd-rows copy."""

import os

import duckdb
import pytest

from clickweave.plans import batch, streams
from clickweave.plans.sql import load, names
from tests.helpers import bag


def job(name):
    return getattr(streams, name, None) or getattr(batch, name)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", names())
def test_job_equals_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    df = job(name)(spark, folder)
    cols, expected = duck(folder, load(name))
    assert df.columns == cols
    assert bag(df.collect()) == bag(expected)
