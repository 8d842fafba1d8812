"""Comparing Spark rows with DuckDB rows as multisets of normalised values.

Non-float values must match exactly.  Floats are compared with a relative
tolerance, since engines may sum in different orders.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

_EPOCH = dt.datetime(1970, 1, 1)
_FLOAT = "<float>"


def norm(v):
    """A hashable, engine-independent form of a value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", (v - _EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v).hex())
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return float("nan") if math.isnan(v) else (int(v) if v.is_integer() and abs(v) < 2**53 else v)
    if isinstance(v, dict):
        return ("map", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return ("map", tuple(sorted((norm(k), norm(x)) for k, x in v)))
        return ("list", tuple(norm(x) for x in v))
    return v


class Rows:
    """Rows grouped by their exact (non-float) part."""

    def __init__(self, rows):
        self.groups: dict[tuple, list[tuple]] = defaultdict(list)
        self.n = 0
        for r in rows:
            vals = [norm(x) for x in r]
            key = tuple(_FLOAT if isinstance(x, float) else x for x in vals)
            self.groups[key].append(tuple(x for x in vals if isinstance(x, float)))
            self.n += 1
        for k in self.groups:
            self.groups[k].sort()

    def __eq__(self, other) -> bool:
        if self.groups.keys() != other.groups.keys():
            return False
        for k, a in self.groups.items():
            b = other.groups[k]
            if len(a) != len(b):
                return False
            for x, y in zip(a, b):
                if not all(math.isclose(p, q, rel_tol=1e-6, abs_tol=1e-9) for p, q in zip(x, y)):
                    return False
        return True


def rows_of_spark(df) -> Rows:
    return Rows(df.collect())


def rows_of_duckdb(con, sql: str) -> Rows:
    return Rows(con.execute(sql).fetchall())


def diff(a: Rows, b: Rows, limit: int = 5) -> str:
    only_a = [k for k in a.groups if k not in b.groups or len(a.groups[k]) != len(b.groups[k])][:limit]
    only_b = [k for k in b.groups if k not in a.groups or len(a.groups.get(k, [])) != len(b.groups[k])][:limit]
    return f"rows spark={a.n} sql={b.n}\nonly or more in spark: {only_a}\nonly or more in sql: {only_b}"
