"""Batch and incremental loads of the star warehouse.

Both loads read the feed once: every cleaned line is classified (matched or
not, issues, sale) and staged as Parquet under the shared checkpoint folder.
Staging cuts the lineage, so a lost executor re-reads staged files instead of
re-running the enrichment, and every table of the load is then derived from
the staged lines with column pruning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import DEFAULT_DATE_FORMATS
from tillstar.operators.cleanse import CLEAN_TRANSACTION_COLUMNS, clean_master_prices, clean_transactions
from tillstar.operators.dimensions import (
    calendar_for_dates,
    customer_dimension,
    order_dimension,
    product_dimension,
    store_dimension,
    supplier_dimension,
)
from tillstar.operators.enrich import ENRICHED_COLUMNS, choose_master
from tillstar.operators.fact import FACT_COLUMNS, number_lines, sales_fact
from tillstar.operators.merge import (
    extend_dates,
    insert_new_keys,
    merge_customers,
    merge_orders,
    merge_products,
    order_offsets,
)
from tillstar.operators.joins import bounded_broadcast, fits_broadcast
from tillstar.operators.quality import QUARANTINE_COLUMNS, classify_lines
from tillstar.plans import stored_views
from tillstar.session import run_folder
from tillstar.sources.files import (
    Warehouse,
    as_warehouse,
    read_folders,
    read_warehouse,
    table_path,
    write_concurrently,
    write_load_table,
    write_table,
    write_warehouse,
)
from tillstar.sources.releases import LEDGER_TABLE, LoadFolders, current_tables, publish, release
from tillstar.sources.schemas import WAREHOUSE_SCHEMAS

QUARANTINE_TABLE = "transaction_quarantine"


@dataclass(frozen=True)
class Load:
    """The cleaned and classified lines of one load and what derives from them."""

    lines: DataFrame  # every cleaned line with issues, rejected, _matched, sale, _exact_sale
    chosen: DataFrame
    master: DataFrame

    @property
    def clean(self) -> DataFrame:
        return self.lines.select(*CLEAN_TRANSACTION_COLUMNS)

    @property
    def enriched(self) -> DataFrame:
        return self.lines.where(F.col("_matched")).select(*ENRICHED_COLUMNS, "_exact_sale")

    @property
    def quarantine(self) -> DataFrame:
        return self.lines.where(F.size("issues") > 0).select(*QUARANTINE_COLUMNS)

    def fact_dates(self) -> DataFrame:
        """Valid order dates of the load's fact rows."""
        return self.enriched.where(F.col("order_id").isNotNull()).select("order_date")


def prepare_load(
    tx: DataFrame, master: DataFrame, formats: Sequence[str] = DEFAULT_DATE_FORMATS, staging: str | None = None
) -> Load:
    """Cleanse and classify a feed against master data, optionally staged to Parquet."""
    chosen = choose_master(clean_master_prices(master))
    # Chosen rows never outnumber master rows: master's row count bounds them.
    lines = classify_lines(clean_transactions(tx, formats), chosen, small=fits_broadcast(master))
    if staging is not None:
        lines.write.mode("overwrite").parquet(staging)
        lines = tx.sparkSession.read.parquet(staging)
    return Load(lines=lines, chosen=chosen, master=master)


def batch_warehouse(load: Load) -> Warehouse:
    """The seven star tables a batch load builds (lazy)."""
    fact = sales_fact(load.enriched)
    return Warehouse(
        date=calendar_for_dates(load.fact_dates()),
        order=order_dimension(load.clean),
        customer=customer_dimension(load.clean),
        product=product_dimension(load.chosen),
        store=store_dimension(load.master),
        supplier=supplier_dimension(load.master),
        fact=fact,
    )


def batch_load(
    spark: SparkSession,
    tx: DataFrame,
    master: DataFrame,
    out_root: str,
    formats: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> Warehouse:
    """Build a new warehouse under ``out_root``: dimensions, then the fact
    (partitioned by date_id), then the quarantine of excluded and flagged
    lines. Every table is replaced, so a rerun writes the same tables."""
    load = prepare_load(tx, master, formats, staging=f"{run_folder(spark, 'batch-staging')}/lines")
    wh = batch_warehouse(load)
    dims = wh.tables()
    fact = dims.pop("sales_fact")
    writes = [lambda n=name, d=df: write_table(d, out_root, n) for name, df in dims.items()]
    writes.append(lambda: load.quarantine.write.mode("overwrite").parquet(table_path(out_root, QUARANTINE_TABLE)))
    write_concurrently(writes)
    write_table(fact, out_root, "sales_fact")
    return read_warehouse(spark, out_root)


# --- incremental merge ---------------------------------------------------------------

def feed_fingerprint(tx: DataFrame) -> str:
    """A content id of a feed, independent of row order and file layout."""
    cols = tx.columns
    row = tx.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row['n']}-{row['h']}"


@dataclass(frozen=True)
class Merge:
    """The merged warehouse (lazy) and the new load's parts."""

    warehouse: Warehouse
    new_fact: DataFrame
    offsets: DataFrame


def merge_warehouse(existing: Warehouse, load: Load, offsets: DataFrame | None = None) -> Merge:
    """Merge one load into an existing warehouse (lazy).

    New fact rows are numbered after the largest line already stored for
    their order. When ``offsets`` recorded by an earlier run of the same load
    are given, they are used instead, and rows of that run already stored are
    not added again.
    """
    enriched = load.enriched
    orders = enriched.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    touched = existing.fact.join(bounded_broadcast(orders), "order_id", "left_semi")
    rerun = offsets is not None
    if not rerun:
        offsets = order_offsets(touched, orders)
    numbered = number_lines(enriched, offsets).select(*FACT_COLUMNS)
    # A rerun of a recorded load finds some or all of its rows stored already.
    new_fact = (
        numbered.join(touched.select("transaction_id", "order_id"), ["transaction_id", "order_id"], "left_anti")
        if rerun
        else numbered
    )
    wh = Warehouse(
        date=extend_dates(existing.date, load.fact_dates()),
        order=merge_orders(existing.order, numbered),
        customer=merge_customers(existing.customer, customer_dimension(load.clean)),
        product=merge_products(existing.product, load.chosen),
        store=insert_new_keys(existing.store, store_dimension(load.master), "store_id"),
        supplier=insert_new_keys(existing.supplier, supplier_dimension(load.master), "supplier_id"),
        fact=existing.fact.unionByName(new_fact),
    )
    return Merge(warehouse=wh, new_fact=new_fact, offsets=offsets)


def incremental_merge(
    spark: SparkSession,
    existing_root: str,
    tx: DataFrame,
    master: DataFrame,
    out_root: str,
    load_id: str | None = None,
    formats: Sequence[str] = DEFAULT_DATE_FORMATS,
    **notes: str,
) -> Warehouse:
    """Merge a feed into the warehouse at ``existing_root``, writing to ``out_root``.

    ``out_root`` may equal ``existing_root``. Such a merge writes new dimensions
    and new fact rows beside the old ones and then publishes them together, so
    one that stops part way leaves the warehouse as it was. The line offsets of
    each load are kept in a ledger keyed by ``load_id`` (default: the feed's
    content fingerprint), so rerunning a load adds only what is missing. A merge in
    place keeps ``notes`` with the version that it makes.
    """
    load = prepare_load(tx, master, formats, staging=f"{run_folder(spark, 'merge-staging')}/lines")
    return merge_load(spark, existing_root, load, out_root, load_id or feed_fingerprint(tx), **notes)


def merge_load(spark: SparkSession, existing_root: str, load: Load, out_root: str, load_id: str, **notes: str) -> Warehouse:
    """``incremental_merge`` of lines that are classified and staged already."""
    existing = read_warehouse(spark, existing_root)
    in_place = existing_root.rstrip("/") == out_root.rstrip("/")

    ledger = _read_ledger(spark, existing_root)
    recorded = None
    if ledger is not None:
        mine = ledger.where(F.col("load_id") == load_id)
        if mine.limit(1).count() > 0:
            recorded = mine.select("order_id", "line_offset")
    merge = merge_warehouse(existing, load, recorded)

    if in_place:
        return _publish_merge(spark, out_root, merge, None if recorded is not None else load_id, notes)

    # The ledger entry is written first: a rerun after a failure reuses its offsets.
    work = run_folder(spark, "merge-staging")
    ledger_path = table_path(out_root, LEDGER_TABLE)
    if recorded is None:
        entry = merge.offsets.select(F.lit(load_id).alias("load_id"), "order_id", "line_offset")
        entry.write.mode("overwrite").parquet(f"{work}/ledger")
        entry = spark.read.parquet(f"{work}/ledger")
        if ledger is not None:
            entry = ledger.unionByName(entry)
        entry.write.mode("overwrite").parquet(ledger_path)
    else:
        ledger.write.mode("overwrite").parquet(ledger_path)

    for name, df in merge.warehouse.tables().items():
        write_table(df, out_root, name)
    return read_warehouse(spark, out_root)


def found_warehouse(spark: SparkSession, warehouse: Warehouse, root: str) -> Warehouse:
    """Write ``warehouse`` as version 0 of a new one at ``root``, to be merged into."""
    load = LoadFolders(root)
    _write_load(warehouse, load)
    publish(spark, root, None, {table: [load.name(table)] for table in warehouse.tables()})
    return read_warehouse(spark, root)


def _write_load(warehouse: Warehouse, load: LoadFolders) -> None:
    """Write a load's tables into its own folders, dimensions before the fact."""
    dimensions = warehouse.tables()
    fact = dimensions.pop("sales_fact")
    write_concurrently([lambda n=n, d=d: write_load_table(d, n, load.path(n)) for n, d in dimensions.items()])
    write_load_table(fact, "sales_fact", load.path("sales_fact"))


def _publish_merge(spark: SparkSession, root: str, merge: Merge, load_id: str | None, notes: dict[str, str]) -> Warehouse:
    """Add the merged tables to the warehouse at ``root`` as its next version.
    Without a ``load_id``, the ledger has the load already."""
    before, load = release(spark, root), LoadFolders(root)
    old = current_tables(spark, root)
    tables = {table: [load.name(table)] for table in merge.warehouse.tables()}
    if load_id is not None:
        merge.offsets.select(F.lit(load_id).alias("load_id"), "order_id", "line_offset").write.parquet(load.path(LEDGER_TABLE))
        tables[LEDGER_TABLE] = [load.name(LEDGER_TABLE)]
    _write_load(merge.warehouse.replace(fact=merge.new_fact), load)
    if stored_views.are_stored(old):
        written = {name: read_folders(spark, WAREHOUSE_SCHEMAS[name], root, tables[name]) for name in merge.warehouse.tables()}
        tables |= stored_views.write_views(spark, load, old, as_warehouse(written))
    for table in ("sales_fact", LEDGER_TABLE):
        tables[table] = old.get(table, []) + tables.get(table, [])
    publish(spark, root, before, tables, **notes)
    return read_warehouse(spark, root)


def _read_ledger(spark: SparkSession, root: str) -> DataFrame | None:
    """The line offsets of earlier loads; None if the warehouse was never merged into."""
    folders = current_tables(spark, root).get(LEDGER_TABLE)
    if not folders:
        return None
    return read_folders(spark, "load_id string, order_id long, line_offset long", root, folders)


def round_trip(spark: SparkSession, tx: DataFrame, master: DataFrame, out_root: str) -> tuple[Warehouse, Warehouse]:
    """Write a batch load's seven tables under ``out_root`` and read them back.

    Returns (as computed, as read back with declared schemas).
    """
    load = prepare_load(tx, master, staging=f"{run_folder(spark, 'round-trip-staging')}/lines")
    built = batch_warehouse(load)
    write_warehouse(built, out_root)
    return built, read_warehouse(spark, out_root)


__all__ = [
    "Load",
    "Merge",
    "batch_load",
    "batch_warehouse",
    "found_warehouse",
    "incremental_merge",
    "merge_load",
    "merge_warehouse",
    "prepare_load",
    "round_trip",
]
