"""Complete versions of a warehouse that is loaded again and again.

A load writes its tables into folders of their own and then adds a release, a
small file that names the folders of every table. Nothing that readers use is
ever replaced: a load that stops part way adds no release, so the last one stays
readable, and earlier ones can still be read as they were.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tillstar.sources.schemas import WAREHOUSE_SCHEMAS

_FOLDER = "releases"
LEDGER_TABLE = "load_ledger"


@dataclass(frozen=True)
class Release:
    """``tables`` maps each table to its folders below the warehouse, ``notes``
    holds what the load wants to find again."""

    version: int
    tables: dict[str, list[str]]
    notes: dict = field(default_factory=dict)


def _store(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, folder: str) -> bool:
    store, path = _store(spark, folder)
    return store.exists(path)


def versions(spark: SparkSession, root: str) -> list[int]:
    """The versions of a warehouse, oldest first; none if no load added any."""
    store, folder = _store(spark, f"{root.rstrip('/')}/{_FOLDER}")
    if not store.exists(folder):
        return []
    names = [status.getPath().getName() for status in store.listStatus(folder)]
    return sorted(int(name[:-5]) for name in names if name.endswith(".json"))


def release(spark: SparkSession, root: str, version: int | None = None) -> Release | None:
    """One version of a warehouse, by default the last; None if there is none."""
    known = versions(spark, root)
    if version is None and not known:
        return None
    number = known[-1] if version is None else version
    if number not in known:
        raise ValueError(f"the warehouse has no version {number}")
    store, path = _store(spark, f"{root.rstrip('/')}/{_FOLDER}/{number:08d}.json")
    stream = store.open(path)
    try:
        return Release(number, **json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def current_tables(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The folders of every table that readers use now. A warehouse without
    releases has one for each table."""
    last = release(spark, root)
    if last:
        return dict(last.tables)
    names = [*WAREHOUSE_SCHEMAS, LEDGER_TABLE]
    return {name: [f"{name}.parquet"] for name in names if exists(spark, f"{root.rstrip('/')}/{name}.parquet")}


class LoadFolders:
    """Folders for the tables of one load. Those of one table lie side by side, so
    that Spark reads any number of them in one scan."""

    def __init__(self, root: str):
        self.root, self.id = root.rstrip("/"), uuid.uuid4().hex[:12]

    def name(self, table: str) -> str:
        """The folder below the warehouse, as releases list it."""
        return f"tables/{table}/load={self.id}"

    def path(self, table: str) -> str:
        return f"{self.root}/{self.name(table)}"


def publish(spark: SparkSession, root: str, before: Release | None, tables: dict[str, list[str]], **notes) -> Release:
    """Make the version after ``before`` current. The file appears whole or not at
    all; if another load was faster, this one fails and must start over."""
    number = before.version + 1 if before else 0
    folder = f"{root.rstrip('/')}/{_FOLDER}"
    store, unfinished = _store(spark, f"{folder}/_{uuid.uuid4().hex}")
    stream = store.create(unfinished)
    stream.write(bytearray(json.dumps({"tables": tables, "notes": notes}).encode()))
    stream.close()
    _, path = _store(spark, f"{folder}/{number:08d}.json")
    if store.exists(path) or not store.rename(unfinished, path):
        store.delete(unfinished, False)
        raise RuntimeError(f"version {number} of the warehouse was published by another load")
    return Release(number, tables, notes)
