"""Scalar column expressions.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sector names given to unlisted instruments, by symbol shape.
INDEX_SECTOR = "Market Indexes"
FUND_SECTOR = "ETF"
COIN_SECTOR = "Crypto"
# Fund symbols that get the fund sector.
FUND_TICKERS = ["VOO", "SPY"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_name(name: str) -> str:
    """Lower-case a column name and turn spaces into underscores; hyphens stay."""
    return name.lower().replace(" ", "_")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number, which would
    corrupt comparisons such as close > open."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def clean_ticker(c: str | Column) -> Column:
    """Share-class dots become hyphens: ``ABC.B`` -> ``ABC-B``."""
    return F.translate(col(c), ".", "-")


def leading_year(c: str | Column) -> Column:
    """First four characters as a year when they are four digits, else NULL:
    ``2013 (1888)`` -> 2013, ``c. 1850`` -> NULL."""
    head = F.substring(col(c), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("bigint"))


def last_location(c: str | Column) -> Column:
    """Text after the last ``", "``, or all of it: ``Springfield, Ohio`` -> ``Ohio``."""
    return F.substring_index(col(c), ", ", -1)


def empty_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(c != "", c)


def is_blank(c: str | Column) -> Column:
    """NULL, empty or only white space."""
    c = col(c)
    return c.isNull() | c.rlike(r"^\s*$")


def format_date(c: str | Column) -> Column:
    return F.date_format(col(c), "yyyy-MM-dd")


def parse_date(c: str | Column, strict: bool = False) -> Column:
    """ISO text to a date.  ``strict`` fails the job on bad text (ANSI
    mode); otherwise bad text becomes NULL."""
    c = col(c)
    return F.to_date(c, "yyyy-MM-dd") if strict else c.try_cast("date")


def calendar_year(c: str | Column) -> Column:
    return F.year(col(c)).cast("bigint")


def iso_week(c: str | Column) -> Column:
    """ISO-8601 week: weeks start on Monday and week 1 holds the first Thursday."""
    return F.weekofyear(col(c)).cast("int")


def fill_sector(sector: str | Column, ticker: str | Column) -> Column:
    """Fill a NULL sector from the symbol's shape, first match wins.

    Index symbols start with ``^``, two fund symbols are named, coin pairs end
    with ``-USD``.  A blank (non-NULL) sector is left as it is.
    """
    t = col(ticker)
    rule = (
        F.when(t.startswith("^"), F.lit(INDEX_SECTOR))
        .when(t.isin(*FUND_TICKERS), F.lit(FUND_SECTOR))
        .when(t.endswith("-USD"), F.lit(COIN_SECTOR))
    )
    return F.coalesce(col(sector), rule)


def significant_digits(c: str | Column, digits: int = 6) -> Column:
    """Round to ``digits`` significant digits, halves to even, like ``%g``:
    123456789 -> 123457000, 1234565 -> 1234560, 100.0625 -> 100.062.

    The value is scaled by a power of ten so the digits to keep sit left of
    the point, rounded half-even to an integer and scaled back.  Powers of ten
    up to 1e22 are exact doubles, so ties such as 100.0625 stay exact ties.
    """
    x = col(c)
    shift = F.lit(digits - 1) - F.floor(F.log10(F.abs(x)))
    up = F.pow(F.lit(10.0), shift)
    down = F.pow(F.lit(10.0), -shift)
    scaled = F.when(shift >= 0, x * up).otherwise(x / down)
    rounded = F.bround(scaled, 0)
    back = F.when(shift >= 0, rounded / up).otherwise(rounded * down)
    return F.when(x.isNull() | F.isnan(x) | (x == 0), x).otherwise(back)
