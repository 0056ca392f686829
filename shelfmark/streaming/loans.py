"""Structured Streaming jobs over the loan feed and borrow requests.

Every job reads its source as a file stream under the declared schema, keeps
a checkpoint so a restart resumes where it stopped, and writes so that a
replayed micro-batch changes nothing:

* ``daily_loans_per_library_stream`` is a streaming aggregation in update
  mode; each micro-batch's updated counts go to a folder named after the
  batch id, overwritten on replay, and the current count of a day is the one
  from the latest batch.
* ``dedup_loan_feed_stream`` keeps the loan ids seen so far in the state
  store, and overwrites its own batch folder on replay.
* ``admit_loans_stream`` and ``borrow_books_stream`` judge each micro-batch
  against the loans accepted in earlier batches (read back from the output
  folders of batches with a smaller id) and overwrite their own batch
  folder, so a replay recomputes the same decisions from the same state.
  Members have few accepted loans, so this table does not grow with the feed.

Sources deliver rows in arrival order across micro-batches (a file stream
takes files in modification-time order), so the earlier batches hold exactly
the rows that arrived before the current one. A micro-batch takes files up to
``BATCH_BYTES``: what each one costs whatever its size (planning, state
commits, reading earlier loans) is paid per gigabyte of the feed and not for
every file of it.
A stream with a new checkpoint does not start on a table that a stream has
filled, because its batches would replace the earlier ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfmark.plans.admission import LOAN_COLUMNS, admit_loans
from shelfmark.operators.ordering import LOAN_ARRIVAL_COLUMNS
from shelfmark.plans.lending import LOAN_LIMIT, judge_requests
from shelfmark.sources.batches import BATCH, batch_folder, read_batches, require_own_batches
from shelfmark.sources.catalog import Tables, feed_schema
from shelfmark.sources.steps import written


# Files of about this size together make a micro-batch; a larger file makes one by itself.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, table: str, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A file stream of ``table`` rows from ``source`` (a folder or a glob of Parquet files)."""
    return (spark.readStream.schema(feed_schema(table)).option("maxBytesPerTrigger", batch_bytes)
            .parquet(source))


# State on local disk: in memory, that of a large feed does not fit into the executors.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the rows of the state would look up every key again before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(writer: DataStreamWriter, spark: SparkSession, checkpoint: str) -> StreamingQuery:
    """Start a stream over what its source holds now; it keeps its state on disk, whatever the session's setting."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------------------------
_LOAN_SCHEMA = feed_schema("book_loans")


def dedup_loan_feed_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                           batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Stream the loan feed into ``output`` keeping only each loan id's first row.

    The ids seen so far are kept in Spark's state store, with the times of the
    first and the last micro-batch that held them. A micro-batch only looks up
    its own ids, however long the history, and writes those it is the first to
    hold. Spark logs the time of a micro-batch before it runs, so a replay
    comes to the same result.
    """
    require_own_batches(spark, output, checkpoint)
    feed = read_stream(spark, "book_loans", source, batch_bytes)
    # Rows of one loan id compare by the other columns in arrival order; in a struct NULLs come first.
    others = [c for c in LOAN_ARRIVAL_COLUMNS if c != "loan_id"]
    firsts = (feed.withColumn("_at", F.current_timestamp())
              .groupBy("loan_id").agg(F.min(F.struct(*others)).alias("_first"),
                                      F.min("_at").alias("_since"), F.max("_at").alias("_latest")))

    def write_new(batch: DataFrame, batch_id: int) -> None:
        (batch.filter(F.col("_since") == F.col("_latest"))
         .select("loan_id", *[F.col("_first")[c].alias(c) for c in others]).select(*LOAN_COLUMNS)
         .write.mode("overwrite").parquet(batch_folder(output, batch_id)))

    return start(firsts.writeStream.outputMode("update").foreachBatch(write_new), spark, checkpoint)


def read_first_loans(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, _LOAN_SCHEMA)


# --------------------------------------------------------------------------
# The state keeps the counts of so many days in a row under one key.
SPAN_DAYS = 8
_DAILY_SCHEMA = T.StructType([T.StructField("library_id", T.LongType()),
                              T.StructField("loan_date", T.DateType()),
                              T.StructField("loans", T.LongType())])


def daily_loans_per_library_stream(spark: SparkSession, source: str, t: Tables, output: str,
                                   checkpoint: str, batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Running loan counts per (branch, loan day); late rows update their own day.

    No watermark: a row months late still counts. The state holds one row per
    branch and ``SPAN_DAYS`` days, a size bounded by the calendar: looking up a
    key costs far more than counting in it. A micro-batch writes all days of the
    spans that it updates.
    """
    require_own_batches(spark, output, checkpoint)
    copies = (t.book_instances.select("instance_id", "library_id")
              .filter(F.col("library_id").isNotNull()))
    # Copies are the smaller side; with them hashed, the feed needs no sorting.
    loans = read_stream(spark, "book_loans", source, batch_bytes).join(copies.hint("shuffle_hash"), "instance_id")
    day = F.unix_date("loan_date")
    place = F.coalesce(F.pmod(day, F.lit(SPAN_DAYS)), F.lit(0))    # loans without a date have a span of their own
    counts = (loans.groupBy("library_id", F.floor(day / SPAN_DAYS).cast("int").alias("_span"))
              .agg(*[F.count(F.when(place == i, 1)).alias(f"_{i}") for i in range(SPAN_DAYS)]))
    days = F.array(*[F.struct(F.date_from_unix_date(F.col("_span") * SPAN_DAYS + i).alias("loan_date"),
                              F.col(f"_{i}").alias("loans")) for i in range(SPAN_DAYS)])

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select("library_id", F.inline(days)).filter("loans > 0")
         .write.mode("overwrite").parquet(batch_folder(output, batch_id)))

    return start(counts.writeStream.outputMode("update").foreachBatch(write), spark, checkpoint)


def read_daily_loans(spark: SparkSession, output: str) -> DataFrame:
    """Current count per (branch, day): the value from the latest batch that updated it."""
    schema = T.StructType(_DAILY_SCHEMA.fields + [T.StructField(BATCH, T.LongType())])
    try:
        rows = spark.read.schema(schema).parquet(output)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _DAILY_SCHEMA)
    latest = (rows.groupBy("library_id", "loan_date")
              .agg(F.max_by("loans", BATCH).alias("loans")))
    return latest.select(*_DAILY_SCHEMA.fieldNames())


# --------------------------------------------------------------------------
def admit_loans_stream(spark: SparkSession, source: str, t: Tables, loan_table: str,
                       quarantine: str, checkpoint: str,
                       limit: int = LOAN_LIMIT, batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Admit the loan feed as it arrives, with the rules of batch admission."""

    require_own_batches(spark, loan_table, checkpoint)

    def admit(batch: DataFrame, batch_id: int) -> None:
        prior = read_batches(spark, loan_table, _LOAN_SCHEMA, before=batch_id)
        decided = admit_loans(t, limit, feed=batch, prior=prior).checkpoint(eager=True)
        (decided.filter(F.col("accepted")).select(*LOAN_COLUMNS)
         .write.mode("overwrite").parquet(batch_folder(loan_table, batch_id)))
        (decided.filter(~F.col("accepted")).select(*LOAN_COLUMNS, "reason")
         .write.mode("overwrite").parquet(batch_folder(quarantine, batch_id)))

    return start(read_stream(spark, "book_loans", source, batch_bytes).writeStream.foreachBatch(admit), spark, checkpoint)


# --------------------------------------------------------------------------
_DECISION_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("loan_id", T.LongType()),
    T.StructField("instance_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("loan_date", T.DateType()), T.StructField("due_date", T.DateType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("reason", T.StringType())])
_MEMBER = T.StructType([T.StructField("user_id", T.LongType())])


def borrow_books_stream(spark: SparkSession, source: str, t: Tables, decisions: str,
                        loan_table: str, checkpoint: str,
                        limit: int = LOAN_LIMIT, batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Judge borrow requests as they arrive; retries of a handled request are ignored.

    Requests seen so far are kept by id in the state store. Numbering continues
    from their number, which the footers of the decisions' files hold, and each
    member's quota from the accepted loans, ``limit`` per member at most. So a
    micro-batch reads no earlier requests, however many there were.
    """

    require_own_batches(spark, decisions, checkpoint)

    def judge(batch: DataFrame, batch_id: int) -> None:
        batch = written(batch)    # read several times below, and each time would go through the state again
        handled = read_batches(spark, decisions, _DECISION_SCHEMA, before=batch_id).count()
        prior_loans = (read_batches(spark, loan_table, _MEMBER, before=batch_id)
                       .join(batch.select("user_id").distinct(), "user_id", "left_semi")
                       .groupBy("user_id").agg(F.count(F.lit(1)).alias("loans")))
        decided = (judge_requests(batch, t, limit, prior_loans, first_number=handled + 1)
                   .drop("seq").checkpoint(eager=True))
        decided.write.mode("overwrite").parquet(batch_folder(decisions, batch_id))
        (decided.filter(F.col("accepted"))
         .select("loan_id", "instance_id", "user_id", "loan_date", "due_date")
         .write.mode("overwrite").parquet(batch_folder(loan_table, batch_id)))

    requests = read_stream(spark, "borrow_requests", source, batch_bytes).dropDuplicates(["request_id"])
    return start(requests.writeStream.foreachBatch(judge), spark, checkpoint)


def read_decisions(spark: SparkSession, decisions: str) -> DataFrame:
    return read_batches(spark, decisions, _DECISION_SCHEMA)


def read_loan_table(spark: SparkSession, loan_table: str) -> DataFrame:
    return read_batches(spark, loan_table, _LOAN_SCHEMA)
