"""Borrowing: turn borrow requests into numbered loans under the loan rules.

A request for (copy, member) at ``requested_at`` becomes a loan starting on
the request's UTC date and due twenty days later. Requests are judged in
order of ``requested_at, request_id`` against a loan table that starts
empty, with the rules checked in this order:

1. ``loan_limit``       - the member already has three accepted loans;
2. ``unknown_instance`` - the copy has no row;
3. ``unknown_user``     - the member has no row.

Every request gets a number in that order, rejected ones included; an
accepted request's number is its loan id.

The limit looks sequential but is not: rules 2 and 3 do not depend on
earlier decisions, so the accepted loans of a member are exactly its first
three requests passing them. Each member's third such request is found
with a partial window group limit (three rows per member per task, however
busy the account), and every later request of that member breaks the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfmark.functions.lending import LOAN_DAYS, is_weekend, late_fee_rate, utc_date
from shelfmark.operators.numbering import number_in_order
from shelfmark.plans.described import reading_material_copies
from shelfmark.sources.batches import batch_folder, new_batch_id, read_batches
from shelfmark.sources.catalog import Tables, feed_schema

LOAN_LIMIT = 3
REQUEST_ORDER = ["requested_at", "request_id"]
DECISION_COLUMNS = ["request_id", "loan_id", "instance_id", "user_id", "loan_date", "due_date",
                    "accepted", "reason"]
NOTICE_PREFIX = "The book is successfully loaned. ID of loan: "


def distinct_requests(t: Tables) -> DataFrame:
    """Borrow requests with client retries (identical repeats of a request id) removed."""
    return t.borrow_requests.dropDuplicates(["request_id"])


def reading_material_flags(t: Tables) -> DataFrame:
    """Per request: whether its copy belongs to a reading-material book."""
    return (distinct_requests(t).join(reading_material_copies(t), "instance_id", "left")
            .select("request_id", "instance_id",
                    F.coalesce("is_reading_material", F.lit(False)).alias("is_reading_material")))


READING_MATERIAL_FLAGS_SQL = """
SELECT DISTINCT r.request_id, r.instance_id, COALESCE(b.book_type_id = 1, FALSE) AS is_reading_material
FROM borrow_requests r LEFT JOIN book_instances bi ON bi.instance_id = r.instance_id
LEFT JOIN books b ON b.book_id = bi.book_id
"""


def late_fee_rates(t: Tables) -> DataFrame:
    """Per request: the daily late-fee rate of its request date under the full tariff."""
    day = utc_date("requested_at")
    return (distinct_requests(t).join(reading_material_copies(t), "instance_id", "left")
            .select("request_id", day.alias("loan_date"),
                    F.coalesce("is_reading_material", F.lit(False)).alias("is_reading_material"))
            .select("request_id", "loan_date", "is_reading_material",
                    is_weekend("loan_date").alias("is_weekend"),
                    late_fee_rate(F.col("loan_date"), F.col("is_reading_material"))
                    .alias("late_fee_per_day")))


_TARIFF_SQL = """CASE WHEN month({d}) BETWEEN 6 AND 9
            THEN CASE WHEN dayofweek({d}) IN (0, 6) THEN 20 ELSE 30 END
            WHEN {rm} THEN 50 WHEN dayofweek({d}) IN (0, 6) THEN 20 ELSE 40 END"""

LATE_FEE_RATES_SQL = f"""
WITH r AS (
  SELECT DISTINCT q.request_id, CAST(q.requested_at AT TIME ZONE 'UTC' AS DATE) AS loan_date,
         COALESCE(b.book_type_id = 1, FALSE) AS rm
  FROM borrow_requests q LEFT JOIN book_instances bi ON bi.instance_id = q.instance_id
  LEFT JOIN books b ON b.book_id = bi.book_id)
SELECT request_id, loan_date, rm AS is_reading_material,
       dayofweek(loan_date) IN (0, 6) AS is_weekend,
       CAST({_TARIFF_SQL.format(d="loan_date", rm="rm")} AS INTEGER) AS late_fee_per_day
FROM r
"""


def numbered_requests(requests: DataFrame, t: Tables, first_number: int = 1) -> DataFrame:
    """Distinct requests with their number, their loan dates and whether copy and member are known."""
    numbered = number_in_order(requests, REQUEST_ORDER, "seq", start=first_number)
    copies = t.book_instances.select("instance_id", F.lit(True).alias("_copy"))
    users = t.users.select("user_id", F.lit(True).alias("_user"))
    return (numbered.join(copies, "instance_id", "left").join(users, "user_id", "left")
            .withColumn("known_instance", F.col("instance_id").isNull()
                        | F.coalesce("_copy", F.lit(False)))
            .withColumn("known_user", F.col("user_id").isNull()
                        | F.coalesce("_user", F.lit(False)))
            .withColumn("loan_date", utc_date("requested_at"))
            .withColumn("due_date", F.date_add("loan_date", LOAN_DAYS)))


def _decisions(judged: DataFrame, over_limit: F.Column) -> DataFrame:
    reason = (F.when(over_limit, F.lit("loan_limit"))
              .when(~F.col("known_instance"), F.lit("unknown_instance"))
              .when(~F.col("known_user"), F.lit("unknown_user")))
    return (judged.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .withColumn("loan_id", F.when(F.col("accepted"), F.col("seq")))
            .select(*DECISION_COLUMNS, "seq"))


def judge_requests(requests: DataFrame, t: Tables, limit: int = LOAN_LIMIT,
                   prior_loans: DataFrame | None = None, first_number: int = 1) -> DataFrame:
    """Number and judge distinct requests; one row per request with the decision.

    ``prior_loans`` (user_id, loans) holds loans already accepted per member
    before these requests, so the same rules can continue an earlier run.
    """
    judged = numbered_requests(requests, t, first_number)
    candidates = judged.filter(F.col("known_instance") & F.col("known_user")
                               & F.col("user_id").isNotNull())
    cutoff = member_cutoffs(candidates, limit, prior_loans)
    decided = judged.join(cutoff, "user_id", "left")
    over_limit = F.col("user_id").isNotNull() & F.col("cutoff").isNotNull() & \
        (F.col("seq") > F.col("cutoff"))
    return _decisions(decided, over_limit)


def member_cutoffs(candidates: DataFrame, limit: int,
                   prior_loans: DataFrame | None = None) -> DataFrame:
    """(user_id, cutoff): the seq of the request that fills each member's quota.

    A member with p prior loans has room for limit - p more; the cutoff is
    its (limit - p)-th candidate, or 0 when it has no room left. Members that
    never fill their quota get no row. Ranking keeps ``limit`` rows per member
    per task (a partial window group limit) before anything is shuffled.
    """
    w = Window.partitionBy("user_id").orderBy("seq")
    ranked = (candidates.select("user_id", "seq")
              .withColumn("_place", F.row_number().over(w))
              .filter(F.col("_place") <= limit))
    if prior_loans is None:
        return ranked.filter(F.col("_place") == limit).select("user_id", F.col("seq").alias("cutoff"))
    room = prior_loans.select("user_id", F.greatest(F.lit(0), F.lit(limit) - F.col("loans"))
                              .alias("_room"))
    filled = (ranked.join(room, "user_id", "left")
              .filter(F.col("_place") == F.coalesce("_room", F.lit(limit)))
              .select("user_id", F.col("seq").alias("cutoff")))
    full = room.filter(F.col("_room") == 0).select("user_id", F.lit(0).cast("long").alias("cutoff"))
    return filled.unionByName(full)


def borrow_books(t: Tables, limit: int = LOAN_LIMIT) -> DataFrame:
    """Decisions for every distinct borrow request against an empty loan table."""
    return judge_requests(distinct_requests(t), t, limit).drop("seq")


BORROW_BOOKS_SQL = """
WITH r AS (SELECT DISTINCT * FROM borrow_requests),
n AS (SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS seq,
             CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS loan_date FROM r),
f AS (SELECT n.*,
        (instance_id IS NULL OR instance_id IN (SELECT instance_id FROM book_instances)) AS ki,
        (user_id IS NULL OR user_id IN (SELECT user_id FROM users)) AS ku FROM n),
c AS (SELECT f.*, CASE WHEN user_id IS NOT NULL THEN
        COALESCE(SUM(CASE WHEN ki AND ku THEN 1 ELSE 0 END) OVER (
          PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        END AS prior FROM f),
d AS (SELECT c.*, CASE WHEN prior >= 3 THEN 'loan_limit' WHEN NOT ki THEN 'unknown_instance'
                       WHEN NOT ku THEN 'unknown_user' END AS reason FROM c)
SELECT request_id, CASE WHEN reason IS NULL THEN seq END AS loan_id, instance_id, user_id,
       loan_date, CAST(loan_date + INTERVAL 20 DAY AS DATE) AS due_date,
       reason IS NULL AS accepted, reason
FROM d
"""


def loan_receipts(t: Tables, decisions: DataFrame | None = None) -> DataFrame:
    """A receipt per accepted request: id, dates, genre flag, daily rate and notice text."""
    decisions = borrow_books(t) if decisions is None else decisions
    notice = F.concat(F.lit(NOTICE_PREFIX), F.col("loan_id").cast("string"),
                      F.lit(", Start date: "), F.date_format("loan_date", "yyyy-MM-dd"),
                      F.lit(", Due date: "), F.date_format("due_date", "yyyy-MM-dd"))
    return (decisions.filter(F.col("accepted"))
            .join(reading_material_copies(t), "instance_id", "left")
            .select("request_id", "loan_id", "loan_date", "due_date",
                    F.coalesce("is_reading_material", F.lit(False)).alias("is_reading_material"))
            .withColumn("late_fee_per_day",
                        late_fee_rate(F.col("loan_date"), F.col("is_reading_material")))
            .withColumn("notice", notice))


LOAN_RECEIPTS_SQL = f"""
WITH d AS ({BORROW_BOOKS_SQL}),
a AS (
  SELECT d.request_id, d.loan_id, d.loan_date, d.due_date,
         COALESCE(b.book_type_id = 1, FALSE) AS rm
  FROM d LEFT JOIN book_instances bi ON bi.instance_id = d.instance_id
  LEFT JOIN books b ON b.book_id = bi.book_id WHERE d.accepted)
SELECT request_id, loan_id, loan_date, due_date, rm AS is_reading_material,
       CAST({_TARIFF_SQL.format(d="loan_date", rm="rm")} AS INTEGER) AS late_fee_per_day,
       'The book is successfully loaned. ID of loan: ' || CAST(loan_id AS VARCHAR) ||
       ', Start date: ' || strftime(loan_date, '%Y-%m-%d') ||
       ', Due date: ' || strftime(due_date, '%Y-%m-%d') AS notice
FROM a
"""


def run_borrow_books(t: Tables, loan_table: str, rejected_path: str,
                     limit: int = LOAN_LIMIT) -> DataFrame:
    """Judge the requests, append accepted loans to ``loan_table`` and write rejects.

    Decisions are checkpointed once so the loan table, the reject folder and
    the returned result all come from the same evaluation.
    """
    return _write_decisions(borrow_books(t, limit), loan_table, rejected_path)


def _write_decisions(decisions: DataFrame, loan_table: str, rejected_path: str) -> DataFrame:
    """Loans are written last: a run that broke off has lent nothing and can be repeated."""
    decisions, batch = decisions.checkpoint(eager=True), new_batch_id()
    (decisions.filter(~F.col("accepted"))
     .write.parquet(batch_folder(rejected_path, batch)))
    (decisions.filter(F.col("accepted"))
     .select("loan_id", "instance_id", "user_id", "loan_date", "due_date")
     .write.parquet(batch_folder(loan_table, batch)))
    return decisions


# --------------------------------------------------------------------------
# Borrowing against a loan table in use, with a limit on loans open at once.

def _open_loans(days: DataFrame, loans: DataFrame) -> DataFrame:
    """``days`` (user_id, loan_date, wanted) with ``loans``, how many loans the member has open that day.

    Loans with the same member and dates are counted before anything else, and
    then reduced to changes per member and day. So a shared account counts as
    many rows as the calendar has days, however many loans it has.
    """
    held = (loans.filter(F.col("loan_date") <= F.col("due_date"))
            .groupBy("user_id", "loan_date", "due_date").agg(F.count(F.lit(1)).alias("n"))
            # An inner join: Spark would move a semi-join before the count.
            .join(days.select("user_id").distinct(), "user_id"))
    change = lambda day, n: F.struct(day.alias("loan_date"), n.alias("change"))
    changes = (held.select("user_id", F.explode(F.array(
                   change(F.col("loan_date"), F.col("n")), change(F.date_add("due_date", 1), -F.col("n")))).alias("at"))
               .groupBy("user_id", "at.loan_date").agg(F.sum("at.change").alias("change")))
    so_far = Window.partitionBy("user_id").orderBy("loan_date")
    return (changes.join(days, ["user_id", "loan_date"], "full")
            .withColumn("loans", F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("int"))
            .filter(F.col("wanted").isNotNull()).select("user_id", "loan_date", "wanted", "loans"))


def _room_per_day(days: DataFrame, limit: int) -> DataFrame:
    """(user_id, loan_date, room): how many more loans each member may open that day.

    Members' days are taken in order, carrying the days of the loans that
    these requests opened and that are still open.
    """
    start = F.expr("struct(cast(array() AS array<date>) AS lent, "
                   "cast(array() AS array<struct<loan_date: date, room: int>>) AS rooms)")

    def next_day(state, day):
        lent = F.filter(state["lent"], lambda d: F.date_add(d, LOAN_DAYS) >= day["loan_date"])
        room = F.greatest(F.lit(0), F.lit(limit) - day["loans"] - F.size(lent))
        opened = F.array_repeat(day["loan_date"], F.least(room, day["wanted"]))
        today = F.struct(day["loan_date"].alias("loan_date"), room.alias("room"))
        return F.struct(F.concat(lent, opened).alias("lent"),
                        F.concat(state["rooms"], F.array(today)).alias("rooms"))

    return (days.groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("loan_date", "loans", "wanted"))).alias("days"))
            .select("user_id", F.explode(F.aggregate("days", start, next_day, lambda s: s["rooms"])).alias("day"))
            .select("user_id", "day.*"))


def borrow_against_loans(t: Tables, loans: DataFrame, limit: int = LOAN_LIMIT) -> DataFrame:
    """Decisions for every distinct request when ``loans`` are already in the loan table.

    A member may have ``limit`` loans open at once, earlier ones included;
    loan ids continue after the largest one taken. All requests of a member on
    one day face the same open loans, so the first that fit are accepted, and
    only their number has to be carried from day to day.
    """
    last = loans.agg(F.max("loan_id")).first()[0] or 0
    judged = numbered_requests(distinct_requests(t), t, last + 1).checkpoint(eager=True)
    members = judged.filter(F.col("user_id").isNotNull())
    candidate = F.col("known_instance") & F.col("known_user")
    days = members.groupBy("user_id", "loan_date").agg(F.count(F.when(candidate, 1)).cast("int").alias("wanted"))
    room = _room_per_day(_open_loans(days, loans), limit)
    in_turn = Window.partitionBy("user_id", "loan_date").orderBy("seq")
    filled = (members.filter(candidate).select("user_id", "loan_date", "seq")
              .withColumn("place", F.row_number().over(in_turn)).filter(F.col("place") <= limit)
              .join(room, ["user_id", "loan_date"]).filter(F.col("place") == F.col("room"))
              .select("user_id", "loan_date", F.col("seq").alias("last_fitting")))
    decided = (judged.join(room, ["user_id", "loan_date"], "left")
               .join(filled, ["user_id", "loan_date"], "left"))
    over_limit = F.coalesce((F.col("room") == 0) | (F.col("seq") > F.col("last_fitting")), F.lit(False))
    return _decisions(decided, over_limit).drop("seq")


def borrow_into(t: Tables, loan_table: str, rejected_path: str, limit: int = LOAN_LIMIT) -> DataFrame:
    """Judge the requests against the loans in ``loan_table`` and add the accepted ones to it."""
    loans = read_batches(t.spark, loan_table, feed_schema("book_loans"))
    return _write_decisions(borrow_against_loans(t, loans, limit), loan_table, rejected_path)


LENDING_FUNCS = {
    "reading_material_flags": reading_material_flags,
    "late_fee_rates": late_fee_rates,
    "borrow_books": borrow_books,
    "loan_receipts": loan_receipts,
}

LENDING_SQLS = {
    "reading_material_flags": READING_MATERIAL_FLAGS_SQL,
    "late_fee_rates": LATE_FEE_RATES_SQL,
    "borrow_books": BORROW_BOOKS_SQL,
    "loan_receipts": LOAN_RECEIPTS_SQL,
}
