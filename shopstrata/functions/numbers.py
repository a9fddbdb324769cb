"""Parse quantities and prices. Non-numeric strings become null, even in ANSI mode."""

import sys
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstrata.functions.text import anchor_pattern

INTEGER_PATTERN = anchor_pattern(r" *+[+-]?\d++ *+")
# A plain cast would also accept NaN, Infinity, 0x1p3, 12d and leading or trailing tabs.
NUMBER = anchor_pattern(r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+")


def parse_number(column: str) -> Column:
    """Parse a numeric string as a double.

    Accepts ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.
    Values that overflow a double become infinite.
    """
    text = F.col(column)
    return F.when(_is_safe_to_cast(text) | text.rlike(NUMBER), text.try_cast("double"))


def parse_quantity(column: str) -> Column:
    """Parse a quantity as a 32-bit integer, truncating any fraction (2.7 becomes 2)."""
    text = F.col(column)
    # Fast path: most quantities are a single digit and can skip the intermediate cast to double.
    is_digit = (F.octet_length(text) == 1) & text.between("0", "9")
    return F.when(is_digit, text.try_cast("int")).otherwise(
        parse_number(column).try_cast("int")
    )


def is_valid_quantity(units: Column) -> Column:
    """Check whether the quantity is positive."""
    return units > 0


def is_valid_price(price: Column) -> Column:
    """Check whether the price is non-negative and finite."""
    # Unlike `Column.between`, the SQL function evaluates its input only once.
    return F.call_function("between", price, F.lit(0.0), F.lit(sys.float_info.max))


def round_money(amount: Column | str) -> Column:
    """Round half up to two decimal places, treating null (e.g. from an empty sum) as zero."""
    return F.round(F.coalesce(amount, F.lit(0.0)), 2)


def _is_safe_to_cast(text: Column) -> Column:
    """Check whether a plain cast is as strict as `NUMBER`, so most values can skip the regex.

    Of the extra formats a cast accepts, only hexadecimal numbers both start and end with a digit.
    """
    has_digit_ends = (
        (text >= "0") & (text < ":") & F.lit(digits).contains(F.substring(text, -1, 1))
    )
    return has_digit_ends & ~text.startswith("0x") & ~text.startswith("0X")
