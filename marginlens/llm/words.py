"""Words of a text: ASCII letters count in lower case; every other non-ASCII character is part of a word."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# What stands between words, and the same rule on UTF-8 bytes in lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8 bytes; a null text has none."""
    return _WORD_BYTES.findall(text.encode().lower()) if text else []


def words_column(text: Column) -> Column:
    """The words of a text column as an array of strings; a null text has none."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lower, SEPARATORS), "")
