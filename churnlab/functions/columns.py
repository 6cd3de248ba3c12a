"""Column expressions: null-safe clamps, rounding, lookups, seeded draws, UTC dates."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that it is skipped by counts and means and never compares true."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


#: Amounts below the limit with at most four decimals are summed as whole numbers; a long holds billions of them.
_WHOLE, _WHOLE_BELOW = 10_000.0, 100_000.0


def exact_sum(amount: Column, over: WindowSpec | None = None) -> Column:
    """Sum of a double column in exact arithmetic, so that it does not depend on the order of rows; NaN is skipped.

    Amounts are taken to nine decimals. Everyday amounts are added as whole
    ten-thousandths, which is much faster than decimals and gives the same sum;
    all others are added as decimals. A group with an infinite amount, or one
    of 19 digits or more, is summed in floating point. With ``over`` the sum
    runs over that window instead of a group.
    """
    known = nan_to_null(amount)
    units = F.rint(known.cast("double") * F.lit(_WHOLE))
    whole = (F.abs(known) < F.lit(_WHOLE_BELOW)) & (units / F.lit(_WHOLE) == known)
    other = F.when(~whole, known)
    exact = other.try_cast("decimal(28,9)")
    found = [F.count(known), F.count(other), F.count(exact), F.sum(F.when(whole, units.cast("long"))), F.sum(exact), F.sum(known)]
    n, n_other, n_exact, units, exact, plain = found if over is None else [c.over(over) for c in found]
    units = units.cast("decimal(19,0)") * F.lit(Decimal(1) / int(_WHOLE))
    total = F.coalesce(units, F.lit(0)) + F.coalesce(exact.cast("decimal(37,9)"), F.lit(0))
    return F.when(n_other != n_exact, plain).when(n > 0, total.cast("double"))


def clean_number(c: Column) -> Column:
    """NULL, NaN and +-infinity become 0."""
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")), F.lit(0.0)).otherwise(c)


def clamp(c: Column, lo, hi) -> Column:
    """Bound ``c`` to [lo, hi]; NULL stays NULL (``greatest``/``least`` would skip it)."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def round_half_even(c: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves to even on the scaled value (as numpy does)."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column, default: float = 0.0) -> Column:
    """num / den, or ``default`` when den is 0 or NULL."""
    return F.coalesce(F.try_divide(num, den), F.lit(default))


def lookup(key: Column, table: Mapping, default) -> Column:
    """Literal lookup as a ``when`` chain; unknown keys give ``default``."""
    expr = None
    for k, v in table.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def draw(seed: int, purpose: str, *keys: Column) -> Column:
    """Uniform number in [0, 1) from a hash of (seed, purpose, keys).

    Unlike ``rand(seed)`` it does not depend on partitioning or row order, so
    reruns and retried tasks give the same value for the same row.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def draw_int(seed: int, purpose: str, lo: int, hi: int, *keys: Column) -> Column:
    """Whole number in [lo, hi], uniform, seeded as :func:`draw`."""
    u = draw(seed, purpose, *keys)
    return (F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))).cast("long")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end`` (timestamps), rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000)).cast("long")
