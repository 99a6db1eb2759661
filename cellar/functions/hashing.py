"""Fingerprints and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_upper(text: Column | str) -> Column:
    """MD5 of the text's UTF-8 bytes as 32 upper-case hex digits."""
    text = F.col(text) if isinstance(text, str) else text
    return F.upper(F.md5(text.cast("binary")))


def random_row_key() -> Column:
    """A random version-4 UUID in lower-case 8-4-4-4-12 form.

    Not reproducible: write the rows out once and read the stored keys back.
    """
    return F.expr("uuid()")
