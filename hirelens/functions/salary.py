"""Column expressions that read salary text: currency, period, amounts, annual figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions import rules as R

_U = "(?U)"


def _blank(raw: Column) -> Column:
    return raw.isNull() | (raw == "")


def salary_currency(raw: Column) -> Column:
    """INR, USD or GBP by ordered substring tests; '' when none or no text."""
    low = F.lower(raw)
    expr = F.lit("")
    for needles, code in reversed(R.CURRENCY_RULES):
        hit = None
        for needle in needles:
            test = low.contains(needle)
            hit = test if hit is None else (hit | test)
        expr = F.when(hit, code).otherwise(expr)
    return F.when(_blank(raw), "").otherwise(expr)


def _lpa_shape(raw: Column) -> Column:
    low = F.lower(raw)
    return low.rlike(_U + R.LPA_RANGE_PATTERN) | low.rlike(_U + R.LPA_SINGLE_PATTERN)


def salary_period(raw: Column) -> Column:
    """'hourly', 'monthly' or 'annual'; LPA amounts force 'annual'; '' for no text."""
    low = F.lower(raw)
    return (F.when(_blank(raw), "")
            .when(_lpa_shape(raw), "annual")
            .when(low.rlike(_U + R.HOURLY_PATTERN), "hourly")
            .when(low.rlike(_U + R.MONTHLY_PATTERN), "monthly")
            .otherwise("annual"))


def _number(text: Column, pattern: str, group: int, strip_commas: bool) -> Column:
    captured = F.regexp_extract(text, _U + pattern, group)
    if strip_commas:
        captured = F.regexp_replace(captured, ",", "")
    return captured.try_cast("double")


def salary_amounts(raw: Column) -> tuple[Column, Column]:
    """(min, max) from the first amount shape found anywhere in the text.

    Shapes: an LPA range, a single LPA figure (both in lakhs), a plain range,
    then the first number.  If the deciding shape captures an invalid number
    (a bare comma, '1.2.3'), both amounts are NULL.
    """
    low = F.lower(raw)
    shapes = [
        (low, R.LPA_RANGE_PATTERN, 2, False, R.LAKH),
        (low, R.LPA_SINGLE_PATTERN, 1, False, R.LAKH),
        (raw, R.RANGE_PATTERN, 2, True, 1),
        (raw, R.SINGLE_PATTERN, 1, True, 1),
    ]
    lo: Column = F.lit(None).cast("double")
    hi: Column = F.lit(None).cast("double")
    for text, pattern, groups, commas, scale in reversed(shapes):
        a = _number(text, pattern, 1, commas)
        b = _number(text, pattern, groups, commas)
        valid = a.isNotNull() & b.isNotNull()
        found = text.rlike(_U + pattern)
        lo = F.when(found, F.when(valid, a * scale)).otherwise(lo)
        hi = F.when(found, F.when(valid, b * scale)).otherwise(hi)
    null = F.lit(None).cast("double")
    return (F.when(_blank(raw), null).otherwise(lo),
            F.when(_blank(raw), null).otherwise(hi))


def annual_factor(period: Column) -> Column:
    """Multiplier that turns an amount of the given period into a yearly one."""
    return (F.when(period == "monthly", F.lit(R.MONTHS_PER_YEAR))
            .when(period == "hourly", F.lit(R.HOURS_PER_YEAR))
            .otherwise(F.lit(1)))


def rupee_label(value: Column) -> Column:
    """'₹<lakhs>L' (half-even, no decimals) from 100,000 up, else '₹' and the
    truncated amount with thousands commas."""
    lakhs = F.concat(F.lit("₹"), F.bround(value / R.LAKH, 0).cast("long").cast("string"),
                     F.lit("L"))
    small = F.concat(F.lit("₹"), F.format_number(F.floor(value).cast("long"), 0))
    return F.when(value.isNull(), None).when(value >= R.LAKH, lakhs).otherwise(small)
