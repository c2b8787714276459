"""Pending lines: keep streamed lines without master data and match them later.

Master data is re-read for every chunk. A master row counts from its
``loaded_at``: a line with cut-off ``t`` (the later of its ``received_at`` and
its product's first ``loaded_at``) is matched to the row the enrichment rule
chooses among the product's rows loaded by ``t``. Later re-prices never
change an earlier match.

The versions of a product's choice are computed once per chunk as a running
minimum over its master rows ordered by ``loaded_at``; each line then meets
exactly one version through an equi-join on product plus a validity range,
with the (catalogue-sized) versions broadcast behind a size check.

Lines whose product has no master row yet form the pending snapshot, written
per batch; it is the durable state a restart resumes from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.cleanse import CLEAN_TRANSACTION_COLUMNS, clean_master_prices, clean_transactions
from tillstar.operators.enrich import MASTER_ATTRIBUTES, choice_key, exact_sale, fitted_sale
from tillstar.operators.joins import bounded_broadcast, fits_broadcast
from tillstar.streaming.feed import run_to_end

RETRY_COLUMNS = CLEAN_TRANSACTION_COLUMNS + MASTER_ATTRIBUTES + ["sale", "matched_at"]

_PENDING_SCHEMA = (
    "order_id long, order_date date, date_id int, product_id long, customer_id long, customer_name string, "
    "gender string, quantity int, received_at timestamp, date_valid boolean"
)


def choice_versions(master: DataFrame) -> DataFrame:
    """Per product and load time, the chosen row among rows loaded so far.

    Columns: product_id, valid_from, valid_to (NULL for the current version),
    first_loaded and the chosen master attributes.
    """
    cm = clean_master_prices(master)
    so_far = Window.partitionBy("product_id").orderBy("loaded_at").rangeBetween(Window.unboundedPreceding, 0)
    running = cm.withColumn("_best", F.min(choice_key()).over(so_far))
    versions = running.groupBy("product_id", F.col("loaded_at").alias("valid_from")).agg(F.min("_best").alias("_best"))
    by_time = Window.partitionBy("product_id").orderBy("valid_from")
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(by_time)).withColumn(
        "first_loaded", F.min("valid_from").over(Window.partitionBy("product_id"))
    )
    return versions.select(
        "product_id",
        "valid_from",
        "valid_to",
        "first_loaded",
        *[F.col(f"_best.{c}").alias(c) for c in MASTER_ATTRIBUTES],
    )


def resolve(candidates: DataFrame, versions: DataFrame, small: bool | None = None) -> tuple[DataFrame, DataFrame]:
    """Split cleaned lines into (matched with matched_at, still pending).

    ``small`` says whether the versions are known to fit a broadcast (for
    instance because master data itself does); when None it is counted.
    """

    def side(df: DataFrame) -> DataFrame:
        if small is None:
            return bounded_broadcast(df)
        return F.broadcast(df) if small else df

    firsts = versions.select("product_id", "first_loaded").distinct()
    c = candidates.join(side(firsts), "product_id", "left")
    pending = c.where(F.col("first_loaded").isNull()).select(*CLEAN_TRANSACTION_COLUMNS)
    ready = c.where(F.col("first_loaded").isNotNull()).withColumn(
        "matched_at", F.greatest(F.col("received_at"), F.col("first_loaded"))
    )
    v = side(versions.drop("first_loaded")).alias("v")
    r = ready.alias("r")
    joined = r.join(
        v,
        (F.col("r.product_id") == F.col("v.product_id"))
        & (F.col("v.valid_from") <= F.col("r.matched_at"))
        & (F.col("v.valid_to").isNull() | (F.col("r.matched_at") < F.col("v.valid_to"))),
    )
    matched = joined.select(
        *[F.col(f"r.{c}").alias(c) for c in CLEAN_TRANSACTION_COLUMNS],
        *[F.col(f"v.{c}").alias(c) for c in MASTER_ATTRIBUTES],
        fitted_sale(exact_sale(F.col("r.quantity"), F.col("v.price"))).alias("sale"),
        F.col("r.matched_at").alias("matched_at"),
    )
    return matched, pending


def _last_batch(spark: SparkSession, root: str, before: int) -> int | None:
    """The last batch before ``before`` that completed (wrote its progress row)."""
    try:
        progress = spark.read.parquet(f"{root}/progress")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return progress.where(F.col("batch_id") < before).agg(F.max("batch_id")).first()[0]


def _latest_pending(spark: SparkSession, root: str, before: int) -> DataFrame | None:
    """The pending snapshot of the last completed batch before ``before``.

    Completion is read from the progress table, not from the snapshots, since
    a snapshot with no rows is as valid as any other.
    """
    last = _last_batch(spark, root, before)
    if last is None:
        return None
    return spark.read.parquet(f"{root}/pending/batch_id={last}", schema=_PENDING_SCHEMA)


class RetryLoader:
    """``foreachBatch`` body: match new and pending lines against fresh master data."""

    def __init__(self, spark: SparkSession, read_master, root: str):
        self.spark = spark
        self.read_master = read_master
        self.root = root
        self._last: int | None = None  # last completed batch seen by this instance

    def _pending_before(self, batch_id: int) -> DataFrame | None:
        if self._last is not None and self._last == batch_id - 1:
            return self.spark.read.parquet(f"{self.root}/pending/batch_id={self._last}", schema=_PENDING_SCHEMA)
        # First batch of this run, or a replay: ask the progress table.
        return _latest_pending(self.spark, self.root, batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        candidates = clean_transactions(batch)
        pending_before = self._pending_before(batch_id)
        if pending_before is not None:
            candidates = candidates.unionByName(pending_before.select(*CLEAN_TRANSACTION_COLUMNS))
        master = self.read_master()
        # Versions have at most one row per master row, so master's count bounds them.
        matched, pending = resolve(candidates, choice_versions(master), small=fits_broadcast(master))
        matched.write.mode("overwrite").parquet(f"{self.root}/matched/batch_id={batch_id}")
        pending.write.mode("overwrite").parquet(f"{self.root}/pending/batch_id={batch_id}")
        # Written last: marks the batch's snapshot as complete.
        self.spark.range(1).select(F.lit(batch_id).alias("batch")).write.mode("overwrite").parquet(
            f"{self.root}/progress/batch_id={batch_id}"
        )
        self._last = batch_id


def retry_stream(
    spark: SparkSession, stream: DataFrame, read_master, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the retrying enrichment; ``read_master()`` re-reads master data."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        RetryLoader(spark, read_master, root)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_retry_result(spark: SparkSession, root: str) -> DataFrame:
    """All matched lines plus the latest pending snapshot with NULL master columns."""
    last = _last_batch(spark, root, 1 << 62)
    matched = spark.read.parquet(f"{root}/matched")
    if last is None:
        return matched.where(F.lit(False)).select(*RETRY_COLUMNS)
    # Only completed batches: a batch cut short is replayed and rewritten.
    matched = matched.where(F.col("batch_id") <= last).select(*RETRY_COLUMNS)
    pending = _latest_pending(spark, root, last + 1)
    schema = dict(matched.dtypes)
    filler = [F.lit(None).cast(schema[c]).alias(c) for c in MASTER_ATTRIBUTES + ["sale", "matched_at"]]
    return matched.unionByName(pending.select(*CLEAN_TRANSACTION_COLUMNS, *filler))


def retry_to_end(spark: SparkSession, stream: DataFrame, read_master, root: str, checkpoint: str) -> DataFrame:
    run_to_end(retry_stream(spark, stream, read_master, root, checkpoint))
    return read_retry_result(spark, root)
