"""Column expressions about the words and lines of a text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\f\r"


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    only_ascii = F.octet_length(line) == F.char_length(line)  # then lower() changes A-Z alone, and is much faster
    folded = F.when(only_ascii, F.lower(line)).otherwise(F.translate(line, ascii_uppercase, ascii_lowercase))
    return F.btrim(folded, F.lit(ASCII_SPACE))
