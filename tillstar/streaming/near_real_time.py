"""Load the streamed feed into a star warehouse that serves all reports.

Each chunk adds a complete version of the warehouse, in the layout that a batch
load writes. A feed line is in exactly one of three places:

* the fact, once its product has a master row. The row in force at that time
  decides for good; later prices don't change a loaded sale;
* the waiting lines, while its product has none. They are stored once, by
  product, and are only looked through in chunks in which products arrive;
* the quarantine, if it is matched but has no order number.

What a chunk needs to know of earlier ones is stored with their version, so a
restart goes on where the last complete chunk ended, and a chunk that is run
again after it was complete changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.cleanse import CLEAN_TRANSACTION_COLUMNS, clean_master_prices, clean_transactions
from tillstar.operators.dimensions import calendar_between, latest_line_key, order_dimension, product_dimension, store_dimension, supplier_dimension
from tillstar.operators.enrich import choose_master, exact_sale
from tillstar.operators.fact import number_lines
from tillstar.operators.joins import fits_broadcast
from tillstar.operators.quality import QUARANTINE_COLUMNS, with_issues
from tillstar.scratch import Scratch
from tillstar.sources.files import Warehouse, read_folders, read_warehouse, write_concurrently, write_load_table
from tillstar.sources.releases import LoadFolders, Release, publish, release
from tillstar.sources.schemas import TRANSACTION_SCHEMA
from tillstar.streaming.retry import choice_versions, resolve

QUARANTINE = "transaction_quarantine"
WAITING = "waiting_lines"
VERSIONS = "stream_master_versions"
#: Fact lines of each order in each chunk, by ranges of order numbers.
ORDER_LINES = "order_lines"
ORDERS_PER_RANGE = 1_000_000
#: Waiting lines are sorted by so many groups of products. A folder for each group
#: would hold a tiny file from every task of every chunk.
BUCKETS = 256

_ORDER_LINES = "order_id long, lines long, order_range long"
_WAITING = (
    "order_id long, order_date date, date_id int, product_id long, customer_id long, customer_name string, "
    "gender string, quantity int, received_at timestamp, date_valid boolean, bucket int"
)
_LATEST = "customer_id long, order_date date, received_at timestamp, customer_name string, gender string"
_DAYS = "order_date date"
_PRODUCTS = "product_id long"


class NearRealTimeLoader:
    """The ``foreachBatch`` body; ``read_master()`` gives the master rows that
    have arrived so far. It is called once for each chunk, and may lag behind the
    feed's clock only by rows that no line of the chunk needs."""

    def __init__(self, spark: SparkSession, read_master: Callable[[], DataFrame], root: str):
        self.spark, self.read_master, self.root = spark, read_master, root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = release(self.spark, self.root)
        if before is None or before.notes["batch"] < batch_id:
            self._load(clean_transactions(batch), before, batch_id)

    def load_waiting(self) -> None:
        """Load lines whose master rows have arrived since the last chunk."""
        before = release(self.spark, self.root)
        if before is not None:
            nothing = clean_transactions(self.spark.createDataFrame([], TRANSACTION_SCHEMA))
            self._load(nothing, before, before.notes["batch"])

    def _earlier(self, before: Release | None, table: str, schema) -> DataFrame:
        folders = before.tables[table] if before else []
        return read_folders(self.spark, schema, self.root, folders) if folders else self.spark.createDataFrame([], schema)

    def _load(self, lines: DataFrame, before: Release | None, batch_id: int) -> None:
        scratch = Scratch(self.spark, "chunk")
        # Lines and master data are read once, so that all tables tell the same.
        lines, master = scratch.keep(lines, "lines"), scratch.keep(self.read_master(), "master")
        versions, small = scratch.keep(choice_versions(master), "versions"), fits_broadcast(master)
        arrived = versions.select("product_id").distinct().join(self._earlier(before, VERSIONS, _PRODUCTS).distinct(), "product_id", "left_anti")
        candidates = lines.select(*CLEAN_TRANSACTION_COLUMNS).unionByName(self._waiting_for(arrived, before))
        matched, waiting = resolve(candidates, versions, small)
        matched = scratch.keep(matched.withColumns({"_matched": F.lit(True), "_exact_sale": exact_sale(F.col("quantity"), F.col("price"))}), "matched")
        loaded = matched.where("order_id is not null")

        load = LoadFolders(self.root)
        order_range = F.floor(F.col("order_id") / ORDERS_PER_RANGE)
        counts = loaded.groupBy("order_id").agg(F.count("*").alias("lines")).withColumn("order_range", order_range)
        chosen = choose_master(clean_master_prices(master))
        dimensions = {
            "date_dimension": self._calendar(loaded, before),
            "product_dimension": product_dimension(chosen),
            "store_dimension": store_dimension(master),
            "supplier_dimension": supplier_dimension(master),
            "order_dimension": order_dimension(lines).join(self._earlier(before, "order_dimension", "order_id long"), "order_id", "left_anti"),
        }
        others = {
            "customer_dimension": self._customers(lines, before),
            VERSIONS: versions.drop("first_loaded"),
            QUARANTINE: with_issues(matched).where(F.size("issues") > 0).select(*QUARANTINE_COLUMNS),
        }
        bucket = F.when(F.col("product_id").isNull(), -1).otherwise(F.pmod(F.hash("product_id"), F.lit(BUCKETS)))
        others[WAITING] = waiting.withColumn("bucket", bucket).hint("rebalance", "bucket").sortWithinPartitions("bucket")
        write_concurrently(
            [lambda n=n, d=d: write_load_table(d, n, load.path(n)) for n, d in dimensions.items()]
            + [lambda n=n, d=d: d.write.parquet(load.path(n)) for n, d in others.items()]
            + [lambda: counts.write.partitionBy("order_range").parquet(load.path(ORDER_LINES))]
        )
        write_load_table(number_lines(loaded, self._lines_before(counts, before)), "sales_fact", load.path("sales_fact"))

        tables = {table: [load.name(table)] for table in (*dimensions, *others)}
        for table in ("sales_fact", "order_dimension", QUARANTINE, WAITING, ORDER_LINES):
            tables[table] = (before.tables[table] if before else []) + [load.name(table)]
        publish(self.spark, self.root, before, tables, batch=batch_id)
        scratch.close()

    def _waiting_for(self, arrived: DataFrame, before: Release | None) -> DataFrame:
        """Waiting lines of products that have just got their first master row."""
        stored = self._earlier(before, WAITING, _WAITING)
        arrived = arrived.withColumn("bucket", F.pmod(F.hash("product_id"), F.lit(BUCKETS)))
        buckets = [row.bucket for row in arrived.select("bucket").distinct().collect()] if before else []
        return stored.where(F.col("bucket").isin(buckets)).join(arrived, ["bucket", "product_id"], "left_semi").select(*CLEAN_TRANSACTION_COLUMNS)

    def _lines_before(self, counts: DataFrame, before: Release | None) -> DataFrame:
        """Fact lines that earlier chunks had of this one's orders."""
        earlier = self._earlier(before, ORDER_LINES, _ORDER_LINES)
        own = earlier.join(counts.select("order_range", "order_id"), ["order_range", "order_id"], "left_semi")
        return own.groupBy("order_id").agg(F.sum("lines").alias("line_offset"))

    def _customers(self, lines: DataFrame, before: Release | None) -> DataFrame:
        """Each customer's latest line. Its time is kept beside the dimension's own
        columns, for the next chunk to compare with."""
        known = self._earlier(before, "customer_dimension", _LATEST)
        every = known.unionByName(lines.where("customer_id is not null").select(*known.columns))
        return every.groupBy("customer_id").agg(F.max(latest_line_key()).alias("latest")).select("customer_id", "latest.*")

    def _calendar(self, loaded: DataFrame, before: Release | None) -> DataFrame:
        days = loaded.select("order_date").unionByName(self._earlier(before, "date_dimension", _DAYS))
        return calendar_between(days.agg(F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day")))


def start(loader: NearRealTimeLoader, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load ``stream`` chunk by chunk. A checkpoint belongs to one warehouse."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(loader)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def waiting_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose product has no master row yet, or that name no product."""
    now = release(spark, root)
    known = read_folders(spark, _PRODUCTS, root, now.tables[VERSIONS]).distinct()
    return read_folders(spark, _WAITING, root, now.tables[WAITING]).join(known, "product_id", "left_anti").select(*CLEAN_TRANSACTION_COLUMNS)


def load_all(loader: NearRealTimeLoader, stream: DataFrame, checkpoint: str) -> Warehouse:
    """Load what has landed, then the waiting lines whose master rows are there."""
    query = start(loader, stream, checkpoint)
    query.awaitTermination()
    loader.load_waiting()
    return read_warehouse(loader.spark, loader.root)
