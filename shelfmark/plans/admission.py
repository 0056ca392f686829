"""Loan admission: apply the loan table's rules to the raw loan feed.

Rows of the feed are inserted in arrival order (``received_at``, then
``loan_id, instance_id, user_id, loan_date, due_date``, NULLs first), each
judged against the rows accepted before it. Rules, in the order a rejected
row reports them:

1. ``due_before_loan``  - due date earlier than loan date;
2. ``loan_limit``       - the member is already at the limit;
3. ``missing_value``    - loan or due date missing;
4. ``duplicate_id``     - an accepted row already has this loan id;
5. ``unknown_instance`` - the copy has no row;
6. ``unknown_user``     - the member has no row.

The limit is three loans ever (:func:`admit_loans`) or three loans open at
once (:func:`admit_loans_concurrent`). The sequential parts are decided by
:mod:`shelfmark.operators.admission`; everything else is column logic and
joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfmark.operators.admission import decide_concurrent, decide_lifetime, mark_shared_loan_ids
from shelfmark.operators.ordering import LOAN_ARRIVAL_COLUMNS, ROW_ID, nulls_first_key, with_arrival_key
from shelfmark.sources.batches import batch_folder, new_batch_id, read_batches
from shelfmark.sources.catalog import Tables, feed_schema
from shelfmark.sources.steps import written

LOAN_LIMIT = 3
LOAN_COLUMNS = ["loan_id", "instance_id", "user_id", "loan_date", "due_date", "received_at"]
DECISION_COLUMNS = LOAN_COLUMNS + ["accepted", "reason"]


def _unknown(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that name no row of ``parent``: few, so that finding them in ``rows`` moves little."""
    return written(rows.select(key).distinct().filter(F.col(key).isNotNull())
                   .join(parent.select(key), key, "left_anti"))


def flag_unknown(feed: DataFrame, t: Tables) -> DataFrame:
    """Feed rows with the rules that look at other tables: whether their copy or their member has no row."""
    copies = _unknown(feed, t.book_instances, "instance_id").withColumn("unknown_instance", F.lit(True))
    users = _unknown(feed, t.users, "user_id").withColumn("unknown_user", F.lit(True))
    extra = [c for c in feed.columns if c == "_prior"]
    return (feed.select(*LOAN_COLUMNS, *extra).join(copies, "instance_id", "left").join(users, "user_id", "left")
            .fillna(False, ["unknown_instance", "unknown_user"]))


def in_arrival_order(rows: DataFrame) -> DataFrame:
    """Write rows in arrival order, numbered by it; earlier accepted loans come first.

    The number is row id and arrival key in one: it grows with the partition,
    and within it with the row. So the feed is put in order once, and all later
    steps compare, sort and join by one number.
    """
    order = [F.col(c).asc_nulls_first() for c in LOAN_ARRIVAL_COLUMNS]
    if "_prior" in rows.columns:
        # The time leads, as it tells nearly all rows apart; earlier loans go before the feed by having none.
        order = [F.when(~F.col("_prior"), F.col("received_at")).asc_nulls_first(), F.col("_prior").desc(), *order]
    return written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn(ROW_ID, F.monotonically_increasing_id()))


def flag_order_independent_rules(rows: DataFrame) -> DataFrame:
    """Rows of :func:`flag_unknown` with all rules that ignore earlier rows.

    Earlier accepted loans pass them, as they did then.
    """
    judged = ~F.col("_prior") if "_prior" in rows.columns else F.lit(True)
    return (rows.withColumn("due_before", judged & F.coalesce(F.col("due_date") < F.col("loan_date"), F.lit(False)))
            .withColumn("missing", judged & (F.col("loan_date").isNull() | F.col("due_date").isNull()))
            .withColumn("unknown_instance", judged & F.col("unknown_instance"))
            .withColumn("unknown_user", judged & F.col("unknown_user"))
            .withColumn("candidate", ~(F.col("due_before") | F.col("missing")
                                       | F.col("unknown_instance") | F.col("unknown_user"))))


def _other_reason(taken_before: F.Column) -> F.Column:
    """The first rule that a row breaks, the limit aside."""
    return (F.when(F.col("due_before"), F.lit("due_before_loan"))
            .when(F.col("missing"), F.lit("missing_value"))
            .when(taken_before, F.lit("duplicate_id"))
            .when(F.col("unknown_instance"), F.lit("unknown_instance"))
            .when(F.col("unknown_user"), F.lit("unknown_user")))


def _with_shared(flagged: DataFrame) -> DataFrame:
    """Rows whose loan id matters, narrow, with ``shared``: whether another of them carries it."""
    return mark_shared_loan_ids(flagged.filter(~F.col("due_before") & ~F.col("missing"))
                                .select(ROW_ID, "user_id", "loan_id", "loan_date", "due_date", "candidate",
                                        "unknown_user"))


def _decide(flagged: DataFrame, marked: DataFrame, taken: DataFrame, limits: DataFrame, on: str,
            limited: F.Column) -> DataFrame:
    """The decisions: ``limits``, joined by ``on``, tells with ``limited`` which rows are over the limit."""
    late = written(marked.filter("shared").select(ROW_ID, "loan_id").join(taken, "loan_id")
                   .filter(F.col("_taken_at") < F.col(ROW_ID)).select(ROW_ID))
    rows = flagged.filter(~F.col("_prior")) if "_prior" in flagged.columns else flagged
    rows = (rows.join(late.withColumn("_late", F.lit(True)), ROW_ID, "left")
            .select(*LOAN_COLUMNS, ROW_ID, _other_reason(F.col("_late").isNotNull()).alias("_other"))
            .join(limits, on, "left"))
    # Only a due date before the loan date comes before the limit.
    over = F.coalesce(limited, F.lit(False)) & ~F.col("_other").eqNullSafe("due_before_loan")
    return (rows.withColumn("reason", F.when(over, F.lit("loan_limit")).otherwise(F.col("_other")))
            .select(*LOAN_COLUMNS, F.col("reason").isNull().alias("accepted"), "reason"))


def with_prior_loans(feed: DataFrame, prior: DataFrame | None) -> DataFrame:
    """The feed plus the earlier accepted loans that can affect its decisions.

    Those are the earlier loans of the feed's members and the earlier loans
    holding one of its loan ids, marked ``_prior``. Every one of them arrived
    before the feed's rows.
    """
    rows = feed.select(*LOAN_COLUMNS).withColumn("_prior", F.lit(False))
    if prior is None:
        return rows
    prior = prior.select(*LOAN_COLUMNS)
    relevant = (prior.join(feed.select("user_id").distinct(), "user_id", "left_semi")
                .unionByName(prior.join(feed.select("loan_id").distinct(), "loan_id",
                                        "left_semi"))
                .distinct())
    return rows.unionByName(written(relevant).withColumn("_prior", F.lit(True)))


def admit_loans(t: Tables, limit: int = LOAN_LIMIT, feed: DataFrame | None = None,
                prior: DataFrame | None = None) -> DataFrame:
    """One decision per feed row, repeats included, under the lifetime limit.

    ``prior`` holds loans accepted before the feed (a loan table being
    extended); decisions then continue from it.
    """
    rows = with_prior_loans(t.book_loans if feed is None else feed, prior)
    flagged = flag_order_independent_rules(in_arrival_order(flag_unknown(rows, t)))
    marked = _with_shared(flagged)
    full_at, taken = decide_lifetime(marked.filter("candidate").select(ROW_ID, "user_id", "loan_id", "shared"), limit)
    # A row per member at most: with these hashed, a busy member's loans are not sorted, which would spill.
    return _decide(flagged, marked, taken, full_at.hint("shuffle_hash"), "user_id", F.col(ROW_ID) > F.col("_full_at"))


def admit_loans_concurrent(t: Tables, limit: int = LOAN_LIMIT,
                           feed: DataFrame | None = None) -> DataFrame:
    """One decision per feed row, repeats included, limiting loans open at once."""
    flagged = flag_order_independent_rules(in_arrival_order(flag_unknown(t.book_loans if feed is None else feed, t)))
    marked = _with_shared(flagged)
    # The limit comes before a missing due date, which needs no look at loan ids.
    undated = (flagged.filter(F.col("loan_date").isNotNull() & F.col("due_date").isNull())
               .select(*marked.drop("shared").columns).withColumn("shared", F.lit(False)))
    # Members without a row never get a loan, so they never reach the limit.
    judged = marked.unionByName(undated).filter(~F.col("unknown_user")).drop("unknown_user")
    over, taken = decide_concurrent(judged, limit)
    return _decide(flagged, marked, taken, over.withColumn("_over", F.lit(True)), ROW_ID, F.col("_over"))


def admit_feed(t: Tables, feed: DataFrame, loan_table: str, quarantine: str,
               limit: int = LOAN_LIMIT) -> DataFrame:
    """Admit ``feed`` into a loan table that may already hold loans; returns the decisions."""
    prior = read_batches(t.spark, loan_table, feed_schema("book_loans"))
    return run_admission(admit_loans(t, limit, feed=feed, prior=prior), loan_table, quarantine)


def run_admission(decisions: DataFrame, loan_table: str, quarantine: str) -> DataFrame:
    """Add accepted rows to ``loan_table``, and rejected rows with their reason to ``quarantine``.

    Both tables have the batch folders that the loan streams read and write.

    The decisions are written first so both outputs, and the returned
    frame, come from one evaluation. Loans are written last: a run that broke
    off has admitted nothing and can be repeated, and its quarantine folder has
    no counterpart in the loan table.
    """
    decided, batch = written(decisions), new_batch_id()
    (decided.filter(~F.col("accepted")).select(*LOAN_COLUMNS, "reason")
     .write.parquet(batch_folder(quarantine, batch)))
    (decided.filter(F.col("accepted")).select(*LOAN_COLUMNS)
     .write.parquet(batch_folder(loan_table, batch)))
    return decided


# --------------------------------------------------------------------------
# Open-loan limit in loan-date order.

CONCURRENT_ORDER = ["loan_date", "received_at", "loan_id", "instance_id", "due_date"]


def _open_before_days(days: DataFrame, limit: int) -> DataFrame:
    """(user_id, loan_day, open_before): loans open at the start of each of a member's days.

    ``days`` has user_id, loan_day and dues: when the day's first ``limit`` loans
    that stay open are due, in turn. Days are taken in order, carrying the due
    days of open loans, ``limit`` at most.
    """
    start = F.expr("struct(cast(array() AS array<int>) AS dues, "
                   "cast(array() AS array<struct<loan_day: int, open_before: int>>) AS days)")

    def next_day(state, day):
        still = F.filter(state["dues"], lambda due: due >= day["loan_day"])
        fits = F.slice(day["dues"], F.lit(1), F.greatest(F.lit(limit) - F.size(still), F.lit(0)))
        today = F.struct(day["loan_day"].alias("loan_day"), F.size(still).alias("open_before"))
        return F.struct(F.concat(still, fits).alias("dues"),
                        F.concat(state["days"], F.array(today)).alias("days"))

    return (days.groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("loan_day", "dues"))).alias("days"))
            .select("user_id", F.explode(F.aggregate("days", start, next_day, lambda s: s["days"])).alias("day"))
            .select("user_id", "day.*"))


def concurrent_loan_limit(t: Tables, limit: int = LOAN_LIMIT) -> DataFrame:
    """Loan rows rejected because the member already had ``limit`` loans open.

    Rows of each member are taken by loan date; a row is rejected when at
    least ``limit`` earlier accepted rows are due on or after its loan date.

    Within one member-day every row shares the loan date, so the day's
    decisions depend only on the loans open at the start of the day and on
    the day's first ``limit`` rows that are due on or after it: once those
    are accepted the member is full for the rest of the day. Those rows are
    cut to ``limit`` per member-day in every task before the shuffle, and the
    fold across days runs over at most ``limit + 1`` rows per member-day, a
    size bounded by the calendar rather than by the member's loan count.
    """
    rows = (with_arrival_key(t.book_loans.select(*LOAN_COLUMNS), "arrival")
            .filter(F.col("user_id").isNotNull() & F.col("due_date").isNotNull()))
    rows = rows.withColumn("order", nulls_first_key(rows, CONCURRENT_ORDER))
    rows = rows.withColumn("loan_day", F.unix_date("loan_date"))
    opens = rows.filter(F.col("due_date") >= F.col("loan_date"))
    w = Window.partitionBy("user_id", "loan_day").orderBy("order")
    firsts = (opens.select("user_id", "loan_day", "order", F.unix_date("due_date").alias("due_day"))
              .withColumn("_place", F.row_number().over(w))
              .filter(F.col("_place") <= limit))
    days = (rows.select("user_id", "loan_day").distinct()
            .select("user_id", "loan_day", F.lit(None).cast("struct<place: int, due: int>").alias("due")))
    marked = firsts.select("user_id", "loan_day", F.struct(F.col("_place").alias("place"), F.col("due_day").alias("due"))
                           .alias("due"))
    by_day = (marked.unionByName(days).groupBy("user_id", "loan_day")
              .agg(F.sort_array(F.collect_list("due"))["due"].alias("dues")))
    open_before = _open_before_days(by_day, limit)
    cut = (firsts.join(open_before, ["user_id", "loan_day"])
           .filter(F.col("_place") == F.lit(limit) - F.col("open_before"))
           .select("user_id", "loan_day", F.col("order").alias("_cut")))
    judged = (rows.join(open_before, ["user_id", "loan_day"])
              .join(cut, ["user_id", "loan_day"], "left"))
    rejected = ((F.col("open_before") >= limit)
                | (F.col("_cut").isNotNull() & (F.col("order") > F.col("_cut"))))
    return (judged.filter(rejected)
            .select(*LOAN_COLUMNS, F.lit("loan_limit").alias("violation")))
