"""Every query with reference SQL returns the same rows as DuckDB on that SQL."""

import os

import pytest

from tests.helpers import duck, rows
from tillstar.operators.sql import LOAD_SQL
from tillstar.plans import jobs
from tillstar.plans.sql import WAREHOUSE_SQL

REFERENCE = {**LOAD_SQL, **WAREHOUSE_SQL}
ORDERED = {"sales_outliers", "enriched_preview"}


def job(name):
    return getattr(jobs, name)


# "odd" is the small copy of the tables with NULLs, repeated rows and repeated keys.
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    got = job(name)(spark, folder).collect()
    want = duck(folder).execute(REFERENCE[name]).fetchall()
    assert rows(got) == rows(want)
    if name in ORDERED:
        # Sorted reports come out in the SQL's order of both sort keys.
        keys = (0, 2) if name == "sales_outliers" else (0,)
        assert [[r[k] for k in keys] for r in rows(got, ordered=True)] == [[r[k] for k in keys] for r in rows(want, ordered=True)]
