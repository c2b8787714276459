"""The command line runs a job and writes its result."""

import os

from tillstar import cli
from tillstar.plans import jobs
from tillstar.session import run_folder


def test_run_writes_job_result(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = f"{run_folder(spark, 'test-cli')}/top"
    cli.main(["run", "top_customers", "--root", root, "--out", out])
    written = spark.read.parquet(out)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, jobs.top_customers(spark, root).collect()))


def test_every_job_is_offered():
    names = cli.job_names()
    assert "warehouse_batch_load" in names and "supplier_sales_rollup" in names
    assert all(not n.startswith("_") for n in names)
