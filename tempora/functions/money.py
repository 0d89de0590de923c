"""Currency conversion as Spark column expressions.

Rates are RMB per 100 units of a currency, as whole numbers. A converted
amount is `amount * rate / 100`, multiplied exactly in BIGINT, divided with
SQL `div` (integral, truncating toward zero, so -99 at 114 gives -112 where
`floor` would give -113), and cast back to INT. Under ANSI mode the cast
raises when a result leaves the INT range instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rates are quoted per this many units of the currency.
RATE_UNIT = 100

# Rate used by the fallback conversion when no usable rate exists; it is
# 1 RMB per 100 units, not parity (pass 100 to keep amounts at face value).
DEFAULT_FALLBACK_RATE = 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def convert_amount(amount: Column | str, rate: Column | str) -> Column:
    """INT amount times INT rate per 100, truncated toward zero; NULL if a factor is NULL.

    A result outside the INT range raises an error whether or not the
    session runs in ANSI mode, instead of wrapping or turning NULL.
    """
    product = _col(amount).cast("bigint") * _col(rate).cast("bigint")
    quotient = F.call_function("div", product, F.lit(RATE_UNIT))
    in_range = quotient.isNull() | ((quotient >= F.lit(INT_MIN)) & (quotient <= F.lit(INT_MAX)))
    overflow = F.raise_error(F.lit("converted amount outside the INT range")).cast("int")
    return F.when(in_range, quotient.cast("int")).otherwise(overflow)


def convert_total(total: Column | str, rate: Column | str) -> Column:
    """Like `convert_amount` for a sum of amounts: BIGINT in and out, exact in between."""
    product = _col(total).cast("decimal(20,0)") * _col(rate).cast("decimal(10,0)")
    return F.call_function("div", product, F.lit(RATE_UNIT).cast("decimal(3,0)"))


def convert_with_fallback(
    amount: Column | str, rate: Column | str, fallback: int = DEFAULT_FALLBACK_RATE
) -> Column:
    """`convert_amount` with `fallback` standing in for a NULL or missing rate."""
    return convert_amount(amount, F.coalesce(_col(rate), F.lit(fallback)))
