"""Column expressions shared by the jobs. All are Spark built-ins, so they run inside codegen.

Ratios are computed from exact integers rather than from doubles: a double quotient such as
57/800 sits just below its decimal midpoint and would round the wrong way.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from statlake.specs import CATEGORY_RULES, OTHER_CATEGORY

_INT38 = DecimalType(38, 0)

# Java regex classes in Unicode mode: \S is any character that is not Unicode white space,
# which counts tab and no-break space as white space.
NON_BLANK = r"(?U)\S"
EDGE_BLANKS = r"(?U)^\s+|\s+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_to_zero(c: str | Column) -> Column:
    """NULL becomes 0, any other value is kept."""
    return F.coalesce(col_(c), F.lit(0))


def _floor_div(n: Column, d: Column) -> Column:
    """Exact floor of n / d for non-negative integral decimals, d > 0."""
    return ((n - n % d) / d).cast(_INT38)


def rounded_ratio(
    num: str | Column, den: str | Column, digits: int = 4, half_even: bool = False
) -> Column:
    """num / den rounded to ``digits`` decimals from the exact quotient, as a double.

    Both inputs must hold whole numbers (integers, or decimals already scaled to units).
    Ties round half away from zero, or half to even when ``half_even`` is set. A NULL or zero
    divisor gives NULL, never an error.
    """
    n = col_(num).cast(_INT38)
    d = col_(den).cast(_INT38)
    scale = 10**digits
    an = F.abs(n) * F.lit(scale).cast(_INT38)
    ad = F.abs(d)
    if half_even:
        q0 = _floor_div(an, ad)
        twice_rest = (an - q0 * ad) * 2
        bump = (
            F.when(twice_rest > ad, 1)
            .when((twice_rest == ad) & (q0 % 2 == 1), 1)
            .otherwise(0)
        )
        q = q0 + bump
    else:
        q = _floor_div(an * 2 + ad, ad * 2)
    sign = F.signum(n) * F.signum(d)
    return F.when(d != 0, sign * q.cast("double") / F.lit(float(scale)))


def money_units(c: str | Column, scale: int = 2) -> Column:
    """A decimal money amount as a whole number of its smallest unit (cents by default)."""
    return (col_(c) * F.lit(10**scale)).cast(_INT38)


def percent_of(part: str | Column, whole: str | Column, digits: int = 1, scale: int = 2) -> Column:
    """100 * part / whole for money decimals, rounded half to even from the exact quotient."""
    return rounded_ratio(money_units(part, scale) * 100, money_units(whole, scale), digits, True)


def is_present(c: str | Column) -> Column:
    """True when a tag value is non-NULL and holds a character that is not white space."""
    return F.coalesce(col_(c).rlike(NON_BLANK), F.lit(False))


def strip_blanks(c: str | Column) -> Column:
    """Remove surrounding Unicode white space (including tab and no-break space)."""
    return F.regexp_replace(col_(c), EDGE_BLANKS, "")


def tag_or_untagged(c: str | Column, untagged: str = "UNTAGGED") -> Column:
    """A tag value with surrounding white space removed; NULL or blank becomes ``untagged``."""
    return F.when(is_present(c), strip_blanks(c)).otherwise(F.lit(untagged))


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(col_(c), "month")


def category(
    service: str | Column = "service",
    usage_type: str | Column = "usage_type",
    rules: Iterable[tuple[str, tuple[str, ...], str | None]] = CATEGORY_RULES,
) -> Column:
    """Spend category of a ledger line: the first rule matching service and usage prefix."""
    svc, usage = col_(service), col_(usage_type)
    expr = None
    for name, services, prefix in rules:
        cond = svc.isin(*services)
        if prefix is not None:
            cond = cond & usage.startswith(prefix)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(OTHER_CATEGORY) if expr is not None else F.lit(OTHER_CATEGORY)


def out_of_range(c: str | Column, low: int, high: int) -> Column:
    """True for a non-NULL value outside [low, high]; NULL values are never flagged."""
    v = col_(c)
    return v.isNotNull() & ~v.between(low, high)


def all_present(cols: Iterable[str]) -> Column:
    """True when none of the columns is NULL (an empty string is not NULL)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def utc_day_start(d: str | Column) -> Column:
    """The instant a calendar date starts in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(col_(d)).cast("long") * 86400)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / 86_400_000_000).cast("int"))


def money_percent(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as a double, NULL when whole is NULL or zero (no rounding)."""
    w = col_(whole).cast("double")
    return F.when(w != 0, F.lit(100.0) * col_(part).cast("double") / w)
