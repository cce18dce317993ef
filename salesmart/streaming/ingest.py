"""Streaming ingest of order headers and lines into allocated silver order lines.

Headers and lines are read as two file streams and merged into one stream of
typed rows. The ``foreachBatch`` sink stores the rows of each micro-batch, adds
the rows that earlier batches brought for the same orders, and runs the same
allocation as the batch load over these complete orders (distinct rows, every
line of the order, pro-rata tax and freight rounded once). Only orders that the
batch touches are computed and written again.

Both the stored rows and the result lie in folders named after the batch ID.
Replaying a batch after a failure overwrites the same folders and reads only
earlier ones: no loss, no duplicates. A line arriving before its header waits
among the stored rows and shows up when the header arrives; a late line
re-emits its order with new allocations. The current table is, per order, the
rows of the latest batch that emitted it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.plans import quality, silver
from salesmart.sources.schemas import ORDER_DETAIL, ORDER_HEADER, SourceTable
from salesmart.sources.store import read_table, remove_table, write_table

BATCH = "batch_id"


def _row_stream(spark: SparkSession, path: str, table: SourceTable, max_files: int | None) -> DataFrame:
    """Rows of one table as ``sales_order_id, header, line``, of which one struct is filled."""
    reader = spark.readStream.schema(table.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    row = F.struct(*table.column_names)
    return reader.parquet(path).select("sales_order_id", *[
        (row if table is kind else F.lit(None).cast(kind.schema)).alias(name)
        for name, kind in (("header", ORDER_HEADER), ("line", ORDER_DETAIL))])


def touched_rows(arrived: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """All rows of the orders in ``arrived``: its own, and those that ``earlier`` batches brought.

    Orders mostly arrive in the order of their IDs, so the range of IDs lets the reader skip most earlier files.
    """
    if earlier is None:
        return arrived
    low, high = arrived.agg(F.min("sales_order_id"), F.max("sales_order_id")).first()
    ids = arrived.select("sales_order_id").distinct()
    near = earlier.where(F.col("sales_order_id").between(low, high))
    return arrived.unionByName(near.join(ids, "sales_order_id", "left_semi").select(*arrived.columns))


def write_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store the rows of a micro-batch and write the complete lines of every order that it touches."""
    spark = batch.sparkSession
    stored = f"{root}/arrived/{BATCH}={batch_id}"
    write_table(batch, stored, mode="overwrite")
    earlier = None
    if batch_id > 0:
        earlier = spark.read.schema(batch.schema.add(BATCH, "long")).parquet(f"{root}/arrived").where(F.col(BATCH) < batch_id)
    rows = touched_rows(read_table(spark, stored), earlier)
    header = rows.where("header is not null").select("header.*")
    if quality.key_constraints(header, ORDER_HEADER).first()["conflicting_keys"]:
        raise ValueError("an order has two different headers")
    load_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    out = f"{root}/emitted/{BATCH}={batch_id}"
    write_table(silver.silver_sales_order(header, rows.where("line is not null").select("line.*"), load_time), out, mode="overwrite")
    twice = read_table(spark, out).groupBy("sales_order_detail_id").count().where("count > 1").head(1)
    if twice:
        remove_table(spark, out)
        raise ValueError(f"sales_order_detail_id {twice[0][0]} carries two different rows")


def start_ingest(spark: SparkSession, header_path: str, detail_path: str, root: str,
                 available_now: bool = True, max_files: int | None = None, processing_time: str | None = None):
    """Start the ingest query; its progress lies in ``root``/checkpoint."""
    rows = (_row_stream(spark, header_path, ORDER_HEADER, max_files)
            .unionByName(_row_stream(spark, detail_path, ORDER_DETAIL, max_files)))
    writer = (rows.writeStream
              .foreachBatch(lambda df, bid: write_batch(df, bid, root))
              .option("checkpointLocation", f"{root}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per order, the rows of the latest batch that emitted it; none before the first batch. Any other trouble is an error."""
    cols = silver.SALES_ORDER_COLUMNS + ["silver_load_date", "is_active", "valid_from", "valid_to"]
    try:
        emitted = spark.read.parquet(f"{root}/emitted")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        empty_h = spark.createDataFrame([], ORDER_HEADER.schema)
        empty_d = spark.createDataFrame([], ORDER_DETAIL.schema)
        return silver.silver_sales_order(empty_h, empty_d, dt.datetime(2000, 1, 1)).select(*cols)
    first, last = emitted.agg(F.min(BATCH), F.max(BATCH)).first()  # read from the folder names
    if first == last:
        return emitted.select(*cols)
    latest = F.max(BATCH).over(Window.partitionBy("sales_order_id"))
    return emitted.withColumn("__latest", latest).where(F.col(BATCH) == F.col("__latest")).select(*cols)
