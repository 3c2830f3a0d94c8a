"""String expressions shared by the scans and exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from click ids: every double quote and backslash.
ID_NOISE = '"\\'

# White space that makes a log line blank: space, tab, line feed, carriage return, form feed and
# vertical tab.
BLANK_LINE = r"^[ \t\n\r\f\x0B]*$"


def strip_id_noise(col: Column) -> Column:
    return F.translate(col, ID_NOISE, "")


def drop_final_cr(col: Column) -> Column:
    """Remove one carriage return at the end of a line (CRLF files)."""
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def is_blank(col: Column) -> Column:
    return col.rlike(BLANK_LINE)


def comma_items(col: Column) -> Column:
    """A stored comma list as an array: empty pieces and the text ``null`` are dropped.

    Order and repeats are kept; a NULL or empty text gives an empty array.
    """
    pieces = F.split(F.coalesce(col, F.lit("")), ",")
    return F.filter(pieces, lambda x: (x != "") & (x != "null"))


def is_decimal_digits(col: Column) -> Column:
    return col.rlike(r"\A[0-9]+\z")


def canonical_integer(col: Column, max_value: int | None = None) -> Column:
    """Decimal digits to the canonical text of their value (``007`` → ``7``), NULL otherwise.

    Values above ``max_value`` (default: the signed 64-bit maximum) are NULL as well.
    """
    limit = max_value if max_value is not None else 9223372036854775807
    stripped = F.regexp_replace(col, r"^0+(?=[0-9])", "")
    limit_text = str(limit)
    fits = (F.length(stripped) < len(limit_text)) | (
        (F.length(stripped) == len(limit_text)) & (stripped <= F.lit(limit_text)))
    return F.when(is_decimal_digits(col) & fits, stripped)


def url_decode_text(col: Column) -> Column:
    """Form decoding: ``+`` is a space, then UTF-8 percent escapes; a bad escape gives NULL."""
    return F.try_url_decode(col)


def url_decode_link(col: Column) -> Column:
    """Percent decoding of a URL, keeping ``+`` as it is; a bad escape gives NULL."""
    return F.try_url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))
