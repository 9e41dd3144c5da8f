"""Stateful stream jobs over feed files arriving in a folder.

Each job reads a folder of Parquet files as a stream, keeps its state in the
checkpoint (so a restart resumes where it stopped) and writes its result
with an exactly-once sink: the file sink, or ``foreachBatch`` into
replace-on-replay outputs.  Runs use ``availableNow``: process what is
there, then stop.

The stored order of rows is (file name, row index within the file); files
are named so that name order is arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.cleaning import parse_wall_clock
from strata.functions.money import as_money
from strata.plans.orders_state import merge_orders, read_merged
from strata.sources import fs
from strata.sources.store import TableStore


def read_feed_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet feed files as a stream, with ``_pos`` = (file name, row index)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    stream = reader.parquet(folder)
    return stream.withColumn("_pos", F.struct(F.col("_metadata.file_name").alias("f"),
                                              F.col("_metadata.row_index").alias("i")))


def _run(writer, checkpoint: str, name: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).queryName(name).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---- keyed upsert -------------------------------------------------------------

def orders_upsert_stream(spark: SparkSession, folder: str, schema: StructType, target: str, checkpoint: str,
                         files_per_batch: int | None = None) -> None:
    """Keep the keyed current-orders table at ``target`` up to date from the stream.

    Each micro-batch's last row per order id replaces the target row or is
    inserted (``merge_orders``); replaying a batch after a crash repeats the
    same merge and changes nothing.
    """
    stream = read_feed_stream(spark, folder, schema, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_orders(batch.sparkSession, target, batch)

    _run(stream.writeStream.foreachBatch(merge), checkpoint, "orders_upsert")


def current_orders_table(spark: SparkSession, target: str) -> DataFrame:
    return read_merged(spark, target).drop("_pos")


def payments_upsert_stream(spark: SparkSession, folder: str, schema: StructType, target: str, checkpoint: str,
                           files_per_batch: int | None = None) -> None:
    """Keep one row per order and payment number at ``target``, from the payments feed read as a stream."""
    stream = read_feed_stream(spark, folder, schema, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("payment", F.concat_ws(":", "order_id", "payment_sequential"))
        merge_orders(batch.sparkSession, target, keyed, key="payment")

    _run(stream.writeStream.foreachBatch(merge), checkpoint, "payments_upsert")


def order_payment_status(spark: SparkSession, orders: str, payments: str) -> DataFrame:
    """Every order's latest status and the amount paid so far, from the tables that the two streams maintain.

    An order appears as soon as either feed names it.  Repeated payment rows
    add nothing, and amounts that are null or NaN are left out.
    """
    status = read_merged(spark, orders).select("order_id", "order_status", "order_purchase_timestamp")
    amount = F.when(~F.isnan("payment_value"), as_money("payment_value"))
    paid = read_merged(spark, payments).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(amount).cast("double").alias("paid_total"))
    return status.join(paid, "order_id", "full").select(
        "order_id", "order_status", "order_purchase_timestamp",
        F.coalesce("payments", F.lit(0).cast("long")).alias("payments"), "paid_total")


# ---- first row per key ---------------------------------------------------------

def first_per_key_stream(spark: SparkSession, folder: str, schema: StructType, key: str, output: str,
                         checkpoint: str, files_per_batch: int | None = None) -> None:
    """Append each key's first row (in stored order) to ``output`` once, dropping later repeats.

    A batch is folded to its first row per key, less the keys that earlier
    batches wrote.  Each batch has its own folder ``batch_id=<n>``, which a
    replay after a crash replaces, so the output itself is the memory of the
    keys seen and nothing appears twice.
    """
    stream = read_feed_stream(spark, folder, schema, files_per_batch).where(F.col(key).isNotNull())

    def append(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        firsts = batch.groupBy(key).agg(F.min_by(F.struct(*schema.fieldNames()), "_pos").alias("row")).select("row.*")
        if fs.list_dir(session, output):
            earlier = session.read.schema(f"{key} string, batch_id long").parquet(output).where(F.col("batch_id") < batch_id)
            firsts = firsts.join(earlier.select(key), key, "left_anti").select(*schema.fieldNames())
        firsts.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    _run(stream.writeStream.foreachBatch(append), checkpoint, f"first_{key}")


def first_rows(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """The rows that ``first_per_key_stream`` has appended so far."""
    return spark.read.schema(schema).parquet(output).select(*schema.fieldNames())


# ---- running aggregates ----------------------------------------------------------

def _publish_complete(store: TableStore, layer: str, name: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, layer, name)

    return publish


def review_scores_daily_stream(spark: SparkSession, folder: str, schema: StructType, store: TableStore,
                               checkpoint: str, files_per_batch: int | None = None) -> None:
    """Maintain per-day review counts, mean score and low scores as ``gold.review_scores_daily``.

    The event day comes from the answer time text; rows with an invalid time
    or no score are ignored.  There is no watermark, so rows arriving after
    later days still update their day; the state holds one row per calendar
    day.  Each batch publishes the complete result as a new table version.
    """
    stream = read_feed_stream(spark, folder, schema, files_per_batch)
    answered = parse_wall_clock("review_answer_timestamp")
    # A date without a time of day is no answer time.
    timed = F.col("review_answer_timestamp").rlike(r"\d\d:\d\d:\d\d$")
    scored = stream.where(timed).select(F.to_date(answered).alias("day"), "review_score").where(
        F.col("day").isNotNull() & F.col("review_score").isNotNull())
    daily = scored.groupBy("day").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("mean_score"),
        F.count(F.when(F.col("review_score") <= 2, 1)).alias("low_scores"))
    writer = daily.writeStream.outputMode("complete").foreachBatch(
        _publish_complete(store, "gold", "review_scores_daily"))
    _run(writer, checkpoint, "review_scores_daily")


def review_answer_backlog_stream(spark: SparkSession, folder: str, schema: StructType, store: TableStore,
                                  checkpoint: str, files_per_batch: int | None = None) -> None:
    """Maintain reviews created, answered and still unanswered per day as ``gold.review_answer_backlog``.

    A review row counts once per distinct (review id, order id, creation
    time, answer time): exact repeats are dropped with streaming state, so a
    repeat in a later batch or after a restart does not count again.  Each
    row adds one to its creation day and, when answered, one to its answer
    day.  The streaming state is keyed by event day (one row per calendar
    day); each batch publishes the complete per-day counts with the backlog
    at the end of every day, a running sum over days computed in that batch.
    Rows without a review id or a valid creation time are ignored.
    """
    stream = read_feed_stream(spark, folder, schema, files_per_batch).where(F.col("review_id").isNotNull())
    parsed = stream.select(
        "review_id", "order_id",
        parse_wall_clock("review_creation_date").alias("created"),
        parse_wall_clock("review_answer_timestamp").alias("answered"),
    ).where(F.col("created").isNotNull())
    once = parsed.dropDuplicates(["review_id", "order_id", "created", "answered"])
    events = once.select(F.explode(F.array(
        F.struct(F.to_date("created").alias("day"), F.lit(1).alias("c"), F.lit(0).alias("a")),
        F.struct(F.to_date("answered").alias("day"), F.lit(0).alias("c"), F.lit(1).alias("a")),
    )).alias("e")).select("e.*").where(F.col("day").isNotNull())
    daily = events.groupBy("day").agg(F.sum("c").cast("bigint").alias("created"),
                                      F.sum("a").cast("bigint").alias("answered"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # One row per calendar day: the running sum's single window
        # partition is bounded by the calendar, not by the data.
        to_date = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        backlog = F.sum(F.col("created") - F.col("answered")).over(to_date)
        store.write(batch.select("day", "created", "answered", backlog.alias("backlog")), "gold",
                    "review_answer_backlog")

    _run(daily.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, "review_answer_backlog")


def orders_hourly_stream(spark: SparkSession, folder: str, schema: StructType, store: TableStore,
                         checkpoint: str, files_per_batch: int | None = None) -> None:
    """Maintain distinct orders purchased per clock hour as ``gold.orders_hourly``.

    Pairs of order id and hour are deduplicated with streaming state, so
    repeats and later versions of an order count once in each hour that they
    name; without a watermark rows out of time order still count.
    """
    stream = read_feed_stream(spark, folder, schema, files_per_batch)
    hour = F.date_trunc("hour", "order_purchase_timestamp").alias("hour_start")
    once = stream.select("order_id", hour).dropDuplicates(["order_id", "hour_start"])
    hourly = once.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("orders"))
    writer = hourly.writeStream.outputMode("complete").foreachBatch(_publish_complete(store, "gold", "orders_hourly"))
    _run(writer, checkpoint, "orders_hourly")


def has_files(spark: SparkSession, folder: str) -> bool:
    return bool(fs.data_files(spark, folder))
