"""Near-real-time warehouse load: each chunk of the feed into the star tables.

Lines are cleaned and classified against master data as they stream, and each
chunk numbers its lines after those that earlier chunks had of the same order. Every
micro-batch then writes its rows under ``batch_id=N`` folders with overwrite,
so a replayed batch rewrites the same files and a restart from the
checkpoint neither loses nor doubles rows. Within a batch, new dimension rows
are written before fact rows.

Per batch, the loader keeps:

* ``customer_candidates``: the latest line of each customer in the batch; the
  customer dimension is the latest over all batches, reduced on read.
* ``order_candidates`` and ``fact_dates`` (first and last valid fact date);
  the order dimension and the calendar are reduced over all batches on read.
* ``sales_fact``, ``pending`` (lines without master data) and ``quarantine``.
* ``order_lines``: fact lines of each order in the batch, stored by ranges of
  order numbers, from which later batches number on.
* ``progress``: one row, written last; readers see completed batches only.

Product, store and supplier dimensions come from master data and are written
once when the job starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.cleanse import CLEAN_TRANSACTION_COLUMNS, clean_master_prices, clean_transactions
from tillstar.operators.dimensions import (
    calendar_between,
    latest_line_key,
    product_dimension,
    store_dimension,
    supplier_dimension,
)
from tillstar.operators.enrich import choose_master
from tillstar.operators.fact import FACT_COLUMNS, number_lines
from tillstar.operators.quality import QUARANTINE_COLUMNS, classify_lines
from tillstar.scratch import remove
from tillstar.session import checkpoint_root
from tillstar.sources.files import Warehouse, conform, write_concurrently
from tillstar.streaming.feed import run_to_end

#: Orders whose line counts share a folder.
ORDERS_PER_RANGE = 1_000_000
_ORDER_LINES = "order_id long, lines long, batch_id long, order_range long"


def _part(root: str, table: str, batch_id: int) -> str:
    return f"{root}/{table}/batch_id={batch_id}"


class WarehouseStreamLoader:
    """The ``foreachBatch`` body of the stream load; one instance per job."""

    def __init__(self, spark: SparkSession, master: DataFrame, root: str):
        self.spark = spark
        self.root = root
        checkpoint_root(spark)
        self.master = master.checkpoint()
        self.chosen = choose_master(clean_master_prices(self.master)).checkpoint()

    def write_master_dimensions(self) -> None:
        """Product, store and supplier dimensions, replaced whole."""
        dims = {
            "product_dimension": product_dimension(self.chosen),
            "store_dimension": store_dimension(self.master),
            "supplier_dimension": supplier_dimension(self.master),
        }
        for name, df in dims.items():
            conform(df, name).write.mode("overwrite").parquet(f"{self.root}/{name}")

    def classify(self, stream: DataFrame) -> DataFrame:
        """The stream's lines with what becomes of each."""
        return classify_lines(clean_transactions(stream), self.chosen)

    def _earlier_lines(self, orders: DataFrame, batch_id: int) -> DataFrame | None:
        """Fact lines that earlier batches had of ``orders``. A batch that is
        run again sees the same batches before it, so its numbers stay."""
        if not batch_id:
            return None
        earlier = self.spark.read.schema(_ORDER_LINES).parquet(f"{self.root}/order_lines").where(F.col("batch_id") < batch_id)
        of_chunk = orders.select("order_range", "order_id")
        return earlier.join(of_chunk, ["order_range", "order_id"]).groupBy("order_id").agg(F.sum("lines").alias("line_offset"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        root = self.root
        # Staged first, so that all tables come from the same lines.
        stage = _part(root, "_lines", batch_id)
        batch.write.mode("overwrite").parquet(stage)
        lines = spark.read.parquet(stage)
        clean = lines.select(*CLEAN_TRANSACTION_COLUMNS)
        fact_lines = lines.where(F.col("_matched") & F.col("order_id").isNotNull())
        counts = fact_lines.groupBy("order_id").agg(F.count("*").alias("lines"))
        counts = counts.withColumn("order_range", F.floor(F.col("order_id") / ORDERS_PER_RANGE))

        # Dimensions first (independent, so written concurrently).
        customers = (
            clean.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.max(latest_line_key()).alias("_l"))
            .select("customer_id", "_l.*")
        )
        orders = clean.select("order_id").where(F.col("order_id").isNotNull()).distinct()
        days = fact_lines.agg(F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"))
        write_concurrently(
            [
                lambda: customers.write.mode("overwrite").parquet(_part(root, "customer_candidates", batch_id)),
                lambda: orders.write.mode("overwrite").parquet(_part(root, "order_candidates", batch_id)),
                lambda: counts.write.mode("overwrite").partitionBy("order_range").parquet(
                    _part(root, "order_lines", batch_id)
                ),
                lambda: days.write.mode("overwrite").parquet(_part(root, "fact_dates", batch_id)),
            ]
        )

        # Then the facts, with the lines waiting for master data and the quarantine.
        fact = number_lines(fact_lines, self._earlier_lines(counts, batch_id))
        write_concurrently(
            [
                lambda: conform(fact, "sales_fact").write.mode("overwrite").parquet(
                    _part(root, "sales_fact", batch_id)
                ),
                lambda: lines.where(~F.col("_matched"))
                .select(*CLEAN_TRANSACTION_COLUMNS)
                .write.mode("overwrite")
                .parquet(_part(root, "pending", batch_id)),
                lambda: lines.where(F.size("issues") > 0)
                .select(*QUARANTINE_COLUMNS)
                .write.mode("overwrite")
                .parquet(_part(root, "quarantine", batch_id)),
            ]
        )
        # Written last: readers only see batches that finished.
        spark.range(1).select(F.lit(batch_id).alias("batch")).write.mode("overwrite").parquet(
            _part(root, "progress", batch_id)
        )
        remove(spark, stage)


def load_stream(
    spark: SparkSession,
    stream: DataFrame,
    master: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream load into ``root``; its progress is kept in ``checkpoint``."""
    loader = WarehouseStreamLoader(spark, master, root)
    loader.write_master_dimensions()
    writer = loader.classify(stream).writeStream.option("checkpointLocation", checkpoint).foreachBatch(loader)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The star tables as loaded by completed batches, with per-batch candidates reduced."""
    last = spark.read.parquet(f"{root}/progress").agg(F.max("batch_id")).first()[0]

    def done(table: str) -> DataFrame:
        rows = spark.read.parquet(f"{root}/{table}")
        return rows.where(F.col("batch_id") <= F.lit(-1 if last is None else last)).drop("batch_id")

    candidates = done("customer_candidates")
    customers = (
        candidates.groupBy("customer_id")
        .agg(F.max(latest_line_key()).alias("_l"))
        .select("customer_id", F.col("_l.customer_name").alias("customer_name"), F.col("_l.gender").alias("gender"))
    )
    orders = done("order_candidates").select("order_id").distinct()
    bounds = done("fact_dates").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )
    fact = done("sales_fact").select(*FACT_COLUMNS)
    return Warehouse(
        date=calendar_between(bounds),
        order=orders,
        customer=customers,
        product=spark.read.parquet(f"{root}/product_dimension"),
        store=spark.read.parquet(f"{root}/store_dimension"),
        supplier=spark.read.parquet(f"{root}/supplier_dimension"),
        fact=fact,
    )


def load_to_end(
    spark: SparkSession,
    stream: DataFrame,
    master: DataFrame,
    root: str,
    checkpoint: str,
) -> Warehouse:
    run_to_end(load_stream(spark, stream, master, root, checkpoint))
    return read_stream_warehouse(spark, root)
