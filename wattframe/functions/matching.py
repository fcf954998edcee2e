"""Value-list and wildcard predicates on dimension columns.

Predicates are built as ``Column`` objects (never SQL strings), so names with spaces
and values with quotes need no escaping, and Catalyst can fold and push them down.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WILDCARDS = ("*", "?")


def has_wildcard(value) -> bool:
    return isinstance(value, str) and any(w in value for w in WILDCARDS)


def wildcard_to_like(pattern: str) -> str:
    """``*`` -> ``%``, ``?`` -> ``_``; every other character is literal.

    LIKE's own metacharacters ``%``, ``_`` and the escape character ``\\`` are escaped.
    """
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in ("%", "_", "\\"):
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def matches_any(c: Column | str, values, *, ignore_case: bool = True,
                wildcards: bool = True) -> Column | None:
    """OR of the entries of ``values`` against column ``c``.

    Text entries compare after lower-casing both sides (when ``ignore_case``); an
    entry with ``*`` or ``?`` is a whole-value wildcard; ``None`` matches null; other
    entries compare exactly. Returns ``None`` for an empty list (no filter).
    """
    col = F.col(c) if isinstance(c, str) else c
    values = list(values or [])
    if not values:
        return None
    terms: list[Column] = []
    plain_text, plain_other = [], []
    for v in values:
        if v is None:
            terms.append(col.isNull())
        elif isinstance(v, str) and wildcards and has_wildcard(v):
            target = F.lower(col) if ignore_case else col
            pattern = v.lower() if ignore_case else v
            terms.append(F.like(target, F.lit(wildcard_to_like(pattern)), F.lit("\\")))
        elif isinstance(v, str):
            plain_text.append(v.lower() if ignore_case else v)
        else:
            plain_other.append(v)
    if plain_text:
        target = F.lower(col) if ignore_case else col
        terms.append(target.isin(plain_text))
    if plain_other:
        terms.append(col.isin(plain_other))
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def all_filters(filters: dict, **kwargs) -> Column | None:
    """AND of :func:`matches_any` over a mapping of column name to value list."""
    conds = [matches_any(c, vals, **kwargs) for c, vals in (filters or {}).items()]
    conds = [c for c in conds if c is not None]
    if not conds:
        return None
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
