"""Words as the operators of this package see them: runs of anything but ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def split_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes, with A-Z in lower case; none for a null text.

    ``bytes.lower`` and ``bytes.split`` know ASCII only, which is the rule above.
    """
    return text.encode().lower().split() if text else []
