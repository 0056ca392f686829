"""Sequential admission of loan rows, decided with set operations and bounded folds.

Loan rows are inserted one at a time in arrival order, each judged against
the rows accepted before it: a member may hold a limited number of loans
(three ever, or three open at once) and a loan id may be taken only once.
Taken literally that is a single sequential loop over the feed. Here it is
decomposed so that Spark does almost all of the work in parallel:

* Rows failing a rule that does not depend on earlier decisions (a bad date,
  a missing value, an unknown copy or member) can never be accepted and
  never change the state; they are classified with plain column
  expressions.
* The remaining *candidates* interact only through their member and their
  loan id. Candidates whose loan id occurs once depend only on their member.
* Each member's candidates are folded in arrival order by ``mapInPandas``
  over partitions sorted by member (state: the member's accepted loans). A candidate sharing its loan id
  with another member's earlier, still undecided candidate waits for the
  next round, and its member's later rows with it; they take the member's
  state along, so that a round reads only undecided rows. Every round decides
  at least the globally earliest undecided row, so the loop ends. Shared loan
  ids are rare, so the rows that wait soon become few; then one task takes
  them all in arrival order, and no row has to wait for another.

Rows are told apart and put in arrival order by one number, ``row_id``. Only
the columns that a step compares are shuffled for it.

The per-member fold only sees the rows that can still matter. For the
lifetime limit those are bounded: everything after a member's third
candidate with an unshared loan id is certainly over the limit.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shelfmark.operators.ordering import ROW_ID, kth_key_per_group
from shelfmark.sources.steps import written

LIFETIME = "lifetime"
CONCURRENT = "concurrent"

ACCEPTED, OVER_LIMIT, DUPLICATE, NOT_CANDIDATE, UNDECIDED = "A", "L", "D", "N", "U"

GROUP_NULL, GROUP_ID = "_g_null", "_g_id"

# Undecided rows up to which one task decides them all; it holds their members and loan ids.
ONE_PASS_ROWS = 50_000
# Rows of a member up to which one task folds them all; of a busier member it gets a few per loan date.
BUSY_ROWS = 100_000

# What a row needs in a round. `held` lists when its member's open loans are due, once the row has waited; it is
# text because arrays are slow on their way to and from Python.
_ROUND_SCHEMA = T.StructType([
    T.StructField(ROW_ID, T.LongType()), T.StructField(GROUP_NULL, T.BooleanType()),
    T.StructField(GROUP_ID, T.LongType()), T.StructField("loan_id", T.LongType()),
    T.StructField("loan_day", T.IntegerType()), T.StructField("due_day", T.IntegerType()),
    T.StructField("candidate", T.BooleanType()), T.StructField("shared", T.BooleanType()),
    T.StructField("held", T.StringType())])
_FOLD_SCHEMA = T.StructType([*_ROUND_SCHEMA.fields, T.StructField("status", T.StringType())])


class _Group:
    """What the fold knows of a member: accepted loans, and whether a row waits for another member's."""

    def __init__(self, held):
        self.dues = [int(day) for day in held.split()] if held else []    # the largest, at most `limit`
        self.stopped = False


def _fold_factory(rule: str, limit: int, one_pass: bool):
    """The fold over rows sorted by (group, arrival), or by arrival alone in ``one_pass``.

    It runs under ``mapInPandas``, walking the Arrow batches of a partition in
    order and keeping its state across batch boundaries; no Python call is made
    per group. Sorted by group, it holds one group at a time, so memory stays
    bounded by a batch. In one pass it holds all groups and loan ids.
    """

    def fold(batches):
        current = group = None
        groups: dict[tuple[bool, int], _Group] = {}
        taken: set = set()
        for pdf in batches:
            # Python lists: the loop takes single values, which are slow to get from arrays.
            g_null, g_id = pdf[GROUP_NULL].tolist(), pdf[GROUP_ID].tolist()
            loan_ids, shared = pdf["loan_id"].tolist(), pdf["shared"].tolist()
            loan_days, due_days = pdf["loan_day"].tolist(), pdf["due_day"].tolist()
            candidate, held = pdf["candidate"].tolist(), pdf["held"].tolist()
            taken_before, pending_before = pdf["taken_before"].tolist(), pdf["pending_before"].tolist()
            status, now_held = [UNDECIDED] * len(pdf), [None] * len(pdf)
            for i in range(len(pdf)):
                key = (g_null[i], g_id[i])
                if key != current:
                    if not one_pass:
                        groups.clear()
                        taken.clear()
                    if key not in groups:
                        groups[key] = _Group(held[i])
                    current, group = key, groups[key]
                if group.stopped:
                    now_held[i] = " ".join(map(str, group.dues))
                    continue
                limited = (not key[0] and len(group.dues) >= limit
                           and (rule == LIFETIME or group.dues[0] >= loan_days[i]))
                if limited:
                    status[i] = OVER_LIMIT
                elif not candidate[i]:
                    status[i] = NOT_CANDIDATE
                elif shared[i] and (taken_before[i] or loan_ids[i] in taken):
                    status[i] = DUPLICATE
                elif shared[i] and pending_before[i] and not one_pass:
                    group.stopped, now_held[i] = True, " ".join(map(str, group.dues))
                else:
                    status[i] = ACCEPTED
                    group.dues = sorted([*group.dues, due_days[i]])[-limit:]
                    if shared[i]:
                        taken.add(loan_ids[i])
            # Of a decided row only its status and a shared loan id are read again; equal values take no space.
            waits = np.array(status, dtype=object) == UNDECIDED
            yield pdf.assign(status=status, held=now_held, **{
                name: np.where(waits, pdf[name], 0).astype(pdf[name].dtype)
                for name in (GROUP_ID, "loan_day", "due_day")})[_FOLD_SCHEMA.fieldNames()]

    return fold


def fold_partitions(df: DataFrame, group_cols: list[str], order_cols: list[str], fold,
                    schema: T.StructType, partitions: int | None = None) -> DataFrame:
    """Run ``fold`` over ``df`` hash-partitioned by group and sorted by (group, order).

    An explicit partition count keeps adaptive execution from merging the
    fold into one task; it defaults to the session's shuffle partitions.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartition(n, *group_cols)
            .sortWithinPartitions(*group_cols, *order_cols)
            .mapInPandas(fold, schema))


def _with_loan_id_state(rows: DataFrame, taken: DataFrame) -> DataFrame:
    """Undecided rows, and whether their loan id is taken or awaited by an earlier row of another group.

    Only rows with shared loan ids are looked up.
    """
    shared = rows.filter("shared")
    waiting = (shared.filter("candidate").groupBy("loan_id", GROUP_NULL, GROUP_ID)
               .agg(F.min(ROW_ID).alias("_first")))
    first = (waiting.groupBy("loan_id")
             .agg(F.min(F.struct("_first", GROUP_NULL, GROUP_ID)).alias("_w1")))
    other = ((F.col(GROUP_NULL) != F.col("_w1")[GROUP_NULL]) | (F.col(GROUP_ID) != F.col("_w1")[GROUP_ID]))
    second = (waiting.join(first, "loan_id").filter(other)
              .groupBy("loan_id").agg(F.min("_first").alias("_w2")))
    known = (shared.join(first, "loan_id", "left").join(second, "loan_id", "left").join(taken, "loan_id", "left")
             .withColumn("taken_before", F.coalesce(F.col("_taken_at") < F.col(ROW_ID), F.lit(False)))
             .withColumn("pending_before", F.coalesce(
                 F.when(other, F.col("_w1")["_first"]).otherwise(F.col("_w2")) < F.col(ROW_ID), F.lit(False)))
             .drop("_w1", "_w2", "_taken_at"))
    return known.unionByName(rows.filter(~F.col("shared")).withColumn("taken_before", F.lit(False))
                             .withColumn("pending_before", F.lit(False)))


def resolve_in_rounds(rows: DataFrame, rule: str, limit: int) -> DataFrame:
    """Decide every row of ``rows``; returns (row_id, status, loan_id, shared), with the loan id if it is shared.

    ``rows`` has: row_id (which grows with arrival), _g_null/_g_id (the fold
    group: a member, or a single member-less row), loan_id (0 unless shared),
    loan_day, due_day, candidate (passes the order-independent rules) and
    shared (its loan id is carried by another row too). A round takes on only
    undecided rows, and what earlier rounds accepted under shared loan ids. Once
    ``ONE_PASS_ROWS`` rows or fewer are left, one task decides the rest.
    """
    current = rows.withColumn("held", F.lit(None).cast("string")).select(*_ROUND_SCHEMA.fieldNames())
    taken = rows.limit(0).select("loan_id", F.col(ROW_ID).alias("_taken_at"))
    settled = []
    while True:
        one_pass = bool(settled) and current.count() <= ONE_PASS_ROWS
        active = _with_loan_id_state(current, taken)
        fold = _fold_factory(rule, limit, one_pass)
        decided = written(active.repartition(1).sortWithinPartitions(ROW_ID).mapInPandas(fold, _FOLD_SCHEMA) if one_pass
                          else fold_partitions(active, [GROUP_NULL, GROUP_ID], [ROW_ID], fold, _FOLD_SCHEMA))
        done = decided.filter(F.col("status") != UNDECIDED).select(ROW_ID, "status", "loan_id", "shared")
        settled.append(done)
        current = decided.filter(F.col("status") == UNDECIDED).drop("status")
        if one_pass or current.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        taken = taken.unionByName(taken_loan_ids(done))


def taken_loan_ids(decided: DataFrame) -> DataFrame:
    """(loan_id, _taken_at): the row that took each shared loan id."""
    return (decided.filter((F.col("status") == ACCEPTED) & F.col("shared"))
            .select("loan_id", F.col(ROW_ID).alias("_taken_at")))


def group_columns(user_col: str = "user_id") -> list:
    """Fold group of a row: its member, or the row alone when it has no member."""
    return [F.col(user_col).isNull().alias(GROUP_NULL),
            F.coalesce(F.col(user_col), F.col(ROW_ID)).alias(GROUP_ID)]


def mark_shared_loan_ids(rows: DataFrame) -> DataFrame:
    """``rows`` with ``shared``: whether another of them carries the same loan id.

    Nearly every id is new, so that counting them before the shuffle only fills
    memory; an explicit partition count keeps adaptive execution from merging them.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = written(rows.select("loan_id").repartition(n, "loan_id").groupBy("loan_id").agg(F.count(F.lit(1)).alias("_n"))
                  .filter(F.col("_n") > 1).select("loan_id"))
    return (rows.join(ids.withColumn("shared", F.lit(True)), "loan_id", "left")
            .withColumn("shared", F.coalesce("shared", F.lit(False))))


def decide_lifetime(rows: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Decisions under "at most ``limit`` loans per member ever" and unique loan ids.

    ``rows``: row_id, user_id, loan_id, shared, for every candidate. Returns
    (user_id, _full_at), the row with which a member reached the limit, and the
    shared loan ids taken, as :func:`taken_loan_ids` does.
    """
    # Past its limit-th unshared candidate a member is certainly full.
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(ROW_ID))
    firsts = written(rows.filter(~F.col("shared") & F.col("user_id").isNotNull()).select(ROW_ID, "user_id")
                     .withColumn("_place", place).filter(F.col("_place") <= limit))
    cutoff = firsts.filter(F.col("_place") == limit).select("user_id", F.col(ROW_ID).alias("_cutoff"))
    # Of a member's rows sharing one loan id only the first can ever be accepted.
    shared = written(rows.filter("shared").join(cutoff, "user_id", "left")
                     .filter(F.col("_cutoff").isNull() | (F.col(ROW_ID) <= F.col("_cutoff")))
                     .select(ROW_ID, "loan_id", *group_columns())
                     .groupBy("loan_id", GROUP_NULL, GROUP_ID).agg(F.min(ROW_ID).alias(ROW_ID)))
    contested = shared.filter(~F.col(GROUP_NULL)).select(F.col(GROUP_ID).alias("user_id")).distinct()
    folded = (shared.withColumn("shared", F.lit(True))
              .unionByName(firsts.join(contested, "user_id", "left_semi")
                           .select(ROW_ID, *group_columns(), F.lit(0).cast("long").alias("loan_id"),
                                   F.lit(False).alias("shared")))
              .withColumn("candidate", F.lit(True))
              .withColumn("loan_day", F.lit(0)).withColumn("due_day", F.lit(0)))
    decided = resolve_in_rounds(folded, LIFETIME, limit)
    accepted = (folded.filter(~F.col(GROUP_NULL)).select(ROW_ID, F.col(GROUP_ID).alias("user_id"))
                .join(decided.filter(F.col("status") == ACCEPTED), ROW_ID, "left_semi")
                .unionByName(firsts.join(contested, "user_id", "left_anti").select(ROW_ID, "user_id")))
    return kth_key_per_group(accepted, "user_id", ROW_ID, limit, "_full_at"), taken_loan_ids(decided)


def decide_concurrent(rows: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Decisions under "at most ``limit`` open loans per member" and unique loan ids.

    ``rows``: row_id, user_id, loan_id, loan_date, due_date, candidate, shared,
    for every row that the limit or another row's loan id can reject. Returns
    the ids of rows over the limit, and the shared loan ids taken, as
    :func:`taken_loan_ids` does.

    Let T be the ``limit``-th largest due date among a member's accepted
    loans; a row is over the limit when its loan date is not after T. T
    never falls, and every accepted loan is due on or after its loan date,
    so a member's rows of one loan date are accepted only as a prefix: once
    ``limit`` of them with unshared loan ids are in, T has reached that date.
    Rows after a member-date's ``limit``-th unshared candidate are therefore
    over the limit. Of members with more than ``BUSY_ROWS`` rows the sequential
    fold sees only the rows up to there, a size bounded by the calendar rather
    than by the member's loan count.
    """
    busy = written(rows.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
                   .filter(F.col("_n") > BUSY_ROWS).select("user_id"))
    of_busy = rows.join(busy, "user_id", "left_semi")
    cutoff = kth_key_per_group(of_busy.filter(F.col("candidate") & ~F.col("shared")), ["user_id", "loan_date"],
                               ROW_ID, limit)
    of_busy = of_busy.join(cutoff, ["user_id", "loan_date"], "left")
    beyond = F.coalesce(F.col(ROW_ID) > F.col("cutoff"), F.lit(False))
    # A row without member is accepted unless another one has its loan id.
    others = rows.join(busy, "user_id", "left_anti").filter(F.col("user_id").isNotNull() | F.col("shared"))
    folded = (others.unionByName(of_busy.filter(~beyond).drop("cutoff"))
              .select(ROW_ID, *group_columns(), F.when(F.col("shared"), F.col("loan_id")).otherwise(0).alias("loan_id"),
                      F.unix_date("loan_date").alias("loan_day"),
                      F.coalesce(F.unix_date("due_date"), F.lit(0)).alias("due_day"), "candidate", "shared"))
    decided = resolve_in_rounds(folded, CONCURRENT, limit)
    over = written(decided.filter(F.col("status") == OVER_LIMIT).select(ROW_ID)
                   .unionByName(of_busy.filter(beyond).select(ROW_ID)))
    return over, taken_loan_ids(decided)
