"""IPv4 text handling as Spark column expressions."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# One octet, 0-255, leading zeros allowed up to three digits.
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_DOTTED = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def ipv4_num(ip: Column) -> Column:
    """Numeric value a*2^24 + b*2^16 + c*2^8 + d of trimmed dotted IPv4 text.

    Anything that is not four octets of 0-255 gives NULL. The text is checked
    by one regular expression and split once; the octets are folded into the
    number, so the expression stays small wherever it is inlined.
    """
    s = F.trim(ip)
    value = F.aggregate(F.split(s, r"\."), F.lit(0).cast("long"), lambda acc, x: acc * 256 + x.cast("long"))
    return F.when(s.rlike(_DOTTED), value)


def _range_bounds(first: str, prefix: int) -> tuple[int, int]:
    a, b, c, d = (int(x) for x in first.split("."))
    base = (a << 24) | (b << 16) | (c << 8) | d
    size = 1 << (32 - prefix)
    base &= ~(size - 1) & 0xFFFFFFFF
    return base, base + size - 1


def in_ranges(ip: Column, ranges: tuple[tuple[str, int], ...]) -> Column:
    """True when the address is valid and inside one of the CIDR ranges.

    NULL when the text is not a valid address, false otherwise. The address
    is converted once and bound to a lambda variable for all range tests.
    """
    bounds = [_range_bounds(first, prefix) for first, prefix in ranges]

    def inside(n: Column) -> Column:
        cond = F.lit(False)
        for lo, hi in bounds:
            cond = cond | n.between(lo, hi)
        return F.when(n.isNotNull(), cond)

    return F.element_at(F.transform(F.array(ipv4_num(ip)), inside), 1)


def not_private(ip: Column, ranges: tuple[tuple[str, int], ...]) -> Column:
    """Gate predicate: keep rows not sent from a private or loopback address."""
    return ~F.coalesce(in_ranges(ip, ranges), F.lit(False))


@lru_cache(maxsize=256)
def _named(app_id: str, kind: str, column: str, ranges: tuple[tuple[str, int], ...]) -> Column:
    if kind == "num":
        return ipv4_num(F.col(column))
    if kind == "public":
        return not_private(F.col(column), ranges)
    return in_ranges(F.col(column), ranges)


def named_expr(spark, kind: str, column: str, ranges: tuple[tuple[str, int], ...] = ()) -> Column:
    """The IPv4 expression ``kind`` ('num', 'public' or 'private') over a named column.

    Building these expressions costs many calls into the JVM (they contain
    lambda functions), and an unresolved expression can be reused by any
    plan of the same application, so they are built once per column name.
    """
    return _named(spark.sparkContext.applicationId, kind, column, tuple(ranges))
