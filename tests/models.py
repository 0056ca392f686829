"""Row-at-a-time models of the sequential loan rules, used as test oracles.

They loop over rows in plain Python exactly as the rules read, so they are
only fit for small inputs.
"""

from __future__ import annotations

import datetime as dt

LOAN_COLUMNS = ["loan_id", "instance_id", "user_id", "loan_date", "due_date", "received_at"]


def _nulls_first(values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


def arrival_order(rows: list[dict]) -> list[dict]:
    def key(r):
        return (r["received_at"], r["loan_id"]) + _nulls_first(
            [r["instance_id"], r["user_id"], r["loan_date"], r["due_date"]])
    return sorted(rows, key=key)


def admit(rows: list[dict], copies: set, users: set, limit: int = 3,
          concurrent: bool = False) -> list[tuple]:
    """Insert rows one by one; returns (six values, accepted, reason) per row."""
    accepted: list[dict] = []
    taken: set = set()
    out = []
    for r in arrival_order(rows):
        u, d, due = r["user_id"], r["loan_date"], r["due_date"]
        mine = [a for a in accepted if u is not None and a["user_id"] == u]
        if concurrent:
            limited = u is not None and d is not None and \
                sum(1 for a in mine if a["due_date"] >= d) >= limit
        else:
            limited = u is not None and len(mine) >= limit
        if due is not None and d is not None and due < d:
            reason = "due_before_loan"
        elif limited:
            reason = "loan_limit"
        elif d is None or due is None:
            reason = "missing_value"
        elif r["loan_id"] in taken:
            reason = "duplicate_id"
        elif r["instance_id"] is not None and r["instance_id"] not in copies:
            reason = "unknown_instance"
        elif u is not None and u not in users:
            reason = "unknown_user"
        else:
            reason = None
            accepted.append(r)
            taken.add(r["loan_id"])
        out.append(tuple(r[c] for c in LOAN_COLUMNS) + (reason is None, reason))
    return out


def concurrent_rejections(rows: list[dict], limit: int = 3) -> list[tuple]:
    """Rows rejected by the open-loan limit, taking each member's rows by loan date."""
    part = [r for r in rows if r["user_id"] is not None and r["due_date"] is not None]

    def key(r):
        return (r["user_id"], r["loan_date"], r["received_at"], r["loan_id"]) + \
            _nulls_first([r["instance_id"], r["due_date"]])
    accepted: dict = {}
    out = []
    for r in sorted(part, key=key):
        mine = accepted.setdefault(r["user_id"], [])
        if sum(1 for due in mine if due >= r["loan_date"]) >= limit:
            out.append(tuple(r[c] for c in LOAN_COLUMNS) + ("loan_limit",))
        else:
            mine.append(r["due_date"])
    return out


def borrow(requests: list[dict], loans: list[dict], copies: set, users: set, limit: int = 3) -> list[tuple]:
    """Judge requests one by one against a loan table in use; (request_id, loan_id, reason) per request."""
    held: dict = {}
    for r in loans:
        if r["due_date"] is not None:
            held.setdefault(r["user_id"], []).append((r["loan_date"], r["due_date"]))
    number = max((r["loan_id"] for r in loans), default=0)
    distinct = {r["request_id"]: r for r in requests}.values()
    out = []
    for r in sorted(distinct, key=lambda r: (r["requested_at"], r["request_id"])):
        number += 1
        user, lent = r["user_id"], r["requested_at"].date()
        mine = held.setdefault(user, [])
        if user is not None and sum(a <= lent <= b for a, b in mine) >= limit:
            reason = "loan_limit"
        elif r["instance_id"] is not None and r["instance_id"] not in copies:
            reason = "unknown_instance"
        elif user is not None and user not in users:
            reason = "unknown_user"
        else:
            reason = None
            mine.append((lent, lent + dt.timedelta(20)))
        out.append((r["request_id"], None if reason else number, reason))
    return out


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
