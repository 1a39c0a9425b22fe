"""Words of a text as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Everything in ASCII but letters and digits; splitting on it is far faster than extracting its complement.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_words(text: str) -> Column:
    """Words of ASCII letters, digits and any other character beyond ASCII, in lower case.

    A null or empty text has none.  ASCII letters match in either case only with
    each other: the Kelvin sign, the one other character that ``lower`` turns into
    an ASCII letter, is kept apart.
    """
    lowered = F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.array_remove(F.split(lowered, BETWEEN), "")
