"""The current status of every copy, kept up to date from the feeds of loans and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfmark.sources.batches import batch_folder, latest_batch, read_batches, require_own_batches
from shelfmark.sources.catalog import Tables
from shelfmark.sources.steps import written
from shelfmark.streaming.loans import BATCH_BYTES, read_stream, start

COPY_STATUS_SQL = """
WITH last AS (
  SELECT instance_id, loan_id, loan_date FROM book_loans
  QUALIFY row_number() OVER (PARTITION BY instance_id
                             ORDER BY loan_date DESC, received_at DESC, loan_id DESC) = 1),
back AS (SELECT loan_id, MIN(returned_on) AS returned_on FROM loan_returns GROUP BY loan_id)
SELECT bi.instance_id, last.loan_id, last.loan_date, back.returned_on,
       last.loan_id IS NOT NULL AND back.returned_on IS NULL AS is_out
FROM book_instances bi LEFT JOIN last ON last.instance_id = bi.instance_id
LEFT JOIN back ON back.loan_id = last.loan_id
"""

_LAST = T.StructType([T.StructField("loan_date", T.DateType()), T.StructField("received_at", T.TimestampType()),
                      T.StructField("loan_id", T.LongType())])
_STATUS = T.StructType([T.StructField("instance_id", T.LongType()), T.StructField("last", _LAST),
                        T.StructField("returned_on", T.DateType())])


def _news(kind: str, key: str, last=None, returned_on=None) -> F.Column:
    return F.struct(F.lit(kind).alias("kind"), F.col(key).alias("key"),
                    (F.lit(None) if last is None else last).cast(_LAST).alias("last"),
                    (F.lit(None) if returned_on is None else returned_on).cast("date").alias("returned_on"))


def _merged(before: DataFrame, news: DataFrame) -> DataFrame:
    """The status table after a micro-batch.

    ``news`` has the last loan of each copy that was lent and the first return of
    each loan that was lent or returned, both over the whole stream so far. So a
    copy's new last loan always comes with its return, even one that arrived long
    before it, and where ``news`` has no return the earlier one still holds.
    """
    copies = news.filter("kind = 'copy'").select(F.col("key").alias("instance_id"), F.col("last").alias("new_last"))
    returns = news.filter("kind = 'loan'").select(F.col("key").alias("loan_id"), F.col("returned_on").alias("new_return"))
    rows = (before.join(copies, "instance_id", "full_outer")
            .withColumn("same", F.col("new_last").isNull() | (F.col("new_last.loan_id") == F.col("last.loan_id")))
            .withColumn("last", F.coalesce("new_last", "last")).withColumn("loan_id", F.col("last.loan_id")))
    return (rows.join(returns, "loan_id", "left")
            .select("instance_id", "last",
                    F.coalesce("new_return", F.when(F.col("same"), F.col("returned_on"))).alias("returned_on")))


def copy_status_stream(spark: SparkSession, loans: str, returns: str, output: str, checkpoint: str,
                       batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Keep the last loan of every lent copy, and its return, in the table at ``output``.

    The state store holds one row per copy and one per loan id, whatever order rows
    come in. Each micro-batch reads the table as the one before left it and writes
    it anew to its own folder, so its cost follows the number of copies and not the
    length of the history, and a replay overwrites only its own result. Folders
    before the last two are not read again and may be deleted.
    """
    require_own_batches(spark, output, checkpoint)
    last = F.struct("loan_date", "received_at", "loan_id")
    lent = (read_stream(spark, "book_loans", loans, batch_bytes)
            .select(F.explode(F.array(_news("copy", "instance_id", last=last), _news("loan", "loan_id"))).alias("news")))
    back = (read_stream(spark, "loan_returns", returns, batch_bytes)
            .select(_news("loan", "loan_id", returned_on=F.col("returned_on")).alias("news")))
    news = (lent.unionByName(back).select("news.*").filter(F.col("key").isNotNull())
            .groupBy("kind", "key").agg(F.max("last").alias("last"), F.min("returned_on").alias("returned_on")))

    def update(batch: DataFrame, batch_id: int) -> None:
        before = read_batches(spark, output, _STATUS, before=batch_id, after=batch_id - 2)
        _merged(before, written(batch)).write.mode("overwrite").parquet(batch_folder(output, batch_id))

    return start(news.writeStream.outputMode("update").foreachBatch(update), spark, checkpoint)


def read_copy_status(t: Tables, output: str) -> DataFrame:
    """Every copy of the catalogue with its last loan and whether it is out; NULLs if never lent."""
    latest = latest_batch(t.spark, output)
    status = read_batches(t.spark, output, _STATUS, before=latest + 1, after=latest - 1)
    return (t.book_instances.select("instance_id").join(status, "instance_id", "left")
            .select("instance_id", "last.loan_id", "last.loan_date", "returned_on",
                    (F.col("last").isNotNull() & F.col("returned_on").isNull()).alias("is_out")))
