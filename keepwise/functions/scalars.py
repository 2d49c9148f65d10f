"""Scalar column expressions.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels (after trimming and lowercasing) that mean the customer canceled.
CANCELED_LABELS = ("yes", "true", "1")

# Characters removed by strip_ws: space, tab, newline, carriage return, vertical tab, form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim all leading and trailing whitespace (Spark's plain ``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def lower_trim(c: Column | str) -> Column:
    return F.lower(strip_ws(c))


def clean_text(c: Column | str) -> Column:
    """Alias of ``lower_trim`` for categorical codes such as status or priority."""
    return lower_trim(c)


def canceled(label: Column | str) -> Column:
    """True when a cleaned label means canceled; NULL labels are not canceled."""
    return F.coalesce(_col(label).isin(*CANCELED_LABELS), F.lit(False))


def stable_hash(c: Column | str) -> Column:
    """Deterministic hash used to seed derived histories.

    The first 15 hex digits of the MD5 of the text's UTF-8 bytes, read as an
    integer (always below 2^60, so it fits a long), modulo 10^8.
    """
    return F.conv(F.substring(F.md5(_col(c)), 1, 15), 16, 10).cast("long") % F.lit(100_000_000)


def padded_id(prefix: str, n: Column | str, width: int) -> Column:
    """``prefix`` + ``n`` zero-padded to at least ``width`` digits, never truncated."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", _col(n).cast("long")))
