"""Currency and salary arithmetic as native column expressions.

All conversions stay in binary double, as the reports define them: a floor
of a double product can differ by one rouble from the decimal result.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from salarium.settings import BASE_CURRENCY, FIXED_CURRENCIES


def _code_map(values) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in values))


def currency_label(code: Column) -> Column:
    """Russian label of a fixed-dictionary code; null for other codes."""
    return F.try_element_at(_code_map((c, label) for c, label, _ in FIXED_CURRENCIES), code)


def fixed_rate(code: Column) -> Column:
    """Fixed roubles per unit of a dictionary code, as double; null otherwise."""
    return F.try_element_at(_code_map((c, rate) for c, _, rate in FIXED_CURRENCIES), code)


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(c: Column) -> Column:
    """A double column with NaN turned into null."""
    return F.when(~F.isnan(c), c)


def text_to_double(c: Column) -> Column:
    """Trimmed text as a double; null if it is not a finite number.

    The pattern keeps out what a cast would take as well, such as the type
    suffix of ``100d``.
    """
    text = F.trim(c)
    x = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def parse_decimal_comma(c: Column) -> Column:
    """Number text with a decimal comma ('20,5000') as a double."""
    return text_to_double(F.translate(c, ",", "."))


def to_roubles(value: Column, nominal: Column, amount: Column | float = 1.0) -> Column:
    """amount x value / nominal; null if the nominal is 0 or an input is null."""
    amt = amount if isinstance(amount, Column) else F.lit(float(amount))
    return F.try_divide(amt * value, F.when(nominal != 0, nominal))


def floor_div(total: Column, n: Column) -> Column:
    """Exact integer floor of total / n for integral columns (Python's //)."""
    return F.call_function("div", total - F.pmod(total, n), n)


def salary_strict(lo: Column, hi: Column, rate: Column) -> Column:
    """floor(rate x (lo + hi) / 2) in double; null if any part is null."""
    return F.floor(rate * (lo + hi) / F.lit(2.0))


def salary_midpoint(lo: Column, hi: Column) -> Column:
    """Mean of the bounds that are present; null if neither is."""
    return F.coalesce((lo + hi) / F.lit(2.0), lo, hi)


def salary_frame(lo: Column, hi: Column, rate: Column) -> Column:
    """Monthly-rate salary: floor of the converted midpoint with two bounds,
    the converted single bound truncated toward zero with one, else null.

    ``lo`` and ``hi`` must already have NaN turned into null.  A value
    outside the bigint range gives null rather than failing the job.
    """
    both = F.floor(rate * (lo + hi) / F.lit(2.0))
    one = (rate * F.coalesce(lo, hi)).try_cast("long")
    return F.when(rate.isNull(), None).when(lo.isNotNull() & hi.isNotNull(), both).otherwise(one)


def to_single(c: Column) -> Column:
    """Round a double to single precision and widen it back to double."""
    return c.cast("float").cast("double")


def salary_sql(lo: Column, hi: Column, rate: Column) -> Column:
    """Database-path salary: bounds, midpoint and rate through single
    precision, then midpoint x rate in double truncated toward zero."""
    mid = to_single(salary_midpoint(to_single(lo), to_single(hi)))
    return (mid * to_single(rate)).try_cast("long")


def base_or_rate(code: Column, looked_up: Column) -> Column:
    """1.0 for the home currency in any month, else the looked-up rate."""
    return F.when(code == F.lit(BASE_CURRENCY), F.lit(1.0)).otherwise(looked_up)
