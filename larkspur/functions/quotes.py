"""Column expressions of the quote job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The company is everything before the last parenthesised group that ends the
# name, and the ticker is the text of that group:
# "Acme (East) Ltd (ACM.X)" -> "Acme (East) Ltd" and "ACM.X".
COMPANY_PATTERN = r"^(.*) \([^()]*\)$"
TICKER_PATTERN = r"\(([^()]*)\)$"

# Formats of the silver Date and Time columns and of the gold report label.
DATE_FORMAT = "yyyy-MM-dd"
TIME_FORMAT = "HH:mm:ss"
WINDOW_LABEL_FORMAT = "MMM-dd HH:mm"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def company_name(name: Column | str) -> Column:
    """Company part of a quote name; '' when the name has no ticker group."""
    return F.regexp_extract(_col(name), COMPANY_PATTERN, 1)


def ticker_symbol(name: Column | str) -> Column:
    """Ticker inside the final parentheses of a quote name; '' when absent."""
    return F.regexp_extract(_col(name), TICKER_PATTERN, 1)


def date_string(ts: Column | str) -> Column:
    return F.date_format(_col(ts), DATE_FORMAT)


def time_string(ts: Column | str) -> Column:
    return F.date_format(_col(ts), TIME_FORMAT)


def window_end_label(window: Column | str) -> Column:
    """'Mar-02 10:01' style label of a window's end (no year)."""
    return F.date_format(_col(window).getField("end"), WINDOW_LABEL_FORMAT)


def finite(number: Column) -> Column:
    """The number, or NULL for NaN and the infinities, which text may spell out."""
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def clean_number(text: Column | str) -> Column:
    """Removes every comma and reads the rest as a double; bad text is NULL.

    Handles Indian digit grouping ("1,23,456.75") and signed changes
    ("+3.50"); placeholders such as "N/A" or "-" give NULL.
    """
    return finite(F.translate(F.trim(_col(text)), ",", "").try_cast("double"))


def strip_parens(text: Column | str) -> Column:
    """'(+0.28%)' -> '+0.28%': parentheses removed at both ends only."""
    return F.btrim(_col(text), F.lit("()"))


def epoch_seconds(ts: Column | str) -> Column:
    """A timestamp as fractional seconds since the epoch."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def message_key(round_no: Column | str, position: Column | str) -> Column:
    """Producer message key 'group <round> key <position>'."""
    return F.format_string("group %d key %d", _col(round_no), _col(position))
