"""Column expressions that turn export text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# Casts drop blanks around a text, so patterns allow them and no trimmed copy is made.
BLANKS = r"[ \t\r\n]*"
# ISO 8601 date-time: date, 'T' or a blank, hh:mm:ss, up to six fraction
# digits, then 'Z', an offset +hh:mm / -hh:mm, or nothing (UTC).
ISO_TIME = rf"^{BLANKS}\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:\d\d)?{BLANKS}$"
# The same without fraction and zone, for the fallback on the text before '.'.
ISO_TIME_PLAIN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$"
# A number too short to overflow, as nearly all are; and any plain decimal number: sign, digits, fraction, exponent.
SHORT_NUMBER = rf"^{BLANKS}[+-]?\d{{1,300}}(?:\.\d*)?{BLANKS}$"
DECIMAL_NUMBER = rf"^{BLANKS}[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?{BLANKS}$"


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing blanks, tabs and line ends."""
    return F.btrim(col, F.lit(" \t\r\n"))


def parse_utc_time(text: Column) -> Column:
    """Read export time text as a UTC timestamp, or null.

    The trimmed text must be a full ISO 8601 date-time; the regex guard
    matters because a bare cast would also accept '2024' or '12:30:00'.
    A missing zone means UTC (the session zone, see
    :func:`meterflow.session.prepare`) and impossible dates (31 February,
    month 13) give null. When that fails, the text before the first '.' is
    read as a UTC date-time.
    """
    primary = F.when(text.rlike(ISO_TIME), text.try_cast("timestamp"))
    head = F.substring_index(strip_blanks(text), ".", 1)
    fallback = F.when(text.contains(".") & head.rlike(ISO_TIME_PLAIN), head.try_cast("timestamp"))
    return F.coalesce(primary, fallback)


def parse_number(text: Column) -> Column:
    """Read export value text as a finite double, or null.

    Only plain decimal notation counts: 'NaN', 'inf', '1,25', words, blanks
    and numbers that overflow a double are not numbers.
    """
    v = text.try_cast("double")
    finite = text.rlike(DECIMAL_NUMBER) & (F.abs(v) < F.lit(float("inf")))
    return F.when(text.rlike(SHORT_NUMBER) | finite, v)


def signal_stem(file_name: Column) -> Column:
    """The signal name: the file name without a final '.csv' in any case."""
    is_csv = F.lower(F.right(file_name, F.lit(4))) == ".csv"
    return F.when(is_csv, F.substr(file_name, F.lit(1), F.length(file_name) - 4)).otherwise(file_name)


def file_names(signal: str) -> list[str]:
    """Every file name that stands for a signal: the bare name, and '.csv' in any case."""
    suffixes = map("".join, product("cC", "sS", "vV"))
    return [signal, *(f"{signal}.{suffix}" for suffix in suffixes)]
