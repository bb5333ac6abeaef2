"""Reading raw metric text as numbers and fitting numbers to the stored column types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number, optionally signed and with an exponent, surrounded by white space.
NUMBER = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def number_text(text) -> Column:
    """The numeric part of raw text, or '' when the text is not a number."""
    s = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract(s, NUMBER, 1)


def parse_number(text) -> Column:
    """Raw metric text as a double after trimming white space; null when not a number.

    Texts such as 'n/a', '-', '#VALUE!', '' or a MAC address give null; ' 230.5 ' gives 230.5.
    """
    digits = number_text(text)
    return F.when(digits != "", digits.cast("double"))


def parse_decimal(text) -> Column:
    """Raw metric text as an exact decimal, for stored text that must not pass through binary."""
    digits = number_text(text)
    return F.when(digits != "", digits.try_cast(T.DecimalType(38, 12)))


def conform(value, dtype: T.DataType) -> Column:
    """Round half away from zero to the column's scale and fit its type; null if too wide.

    Running hours round to a whole number: 2.5 becomes 3. A temperature of 1000 does not
    fit decimal(4,1) and becomes null.
    """
    v = F.col(value) if isinstance(value, str) else value
    if isinstance(dtype, T.DecimalType):
        return F.round(v, dtype.scale).try_cast(dtype)
    return F.round(v, 0).try_cast(dtype)
