"""Word rules shared by the corpus operators.

Two kinds of word are used: runs of anything but ASCII white space, and runs
of ASCII letters, digits and non-ASCII characters. In both, only A to Z are
lower-cased. The byte tables give them to Python, the patterns to Spark.
"""

from __future__ import annotations

from pyspark.sql import functions as F

_UPPER = range(ord("A"), ord("Z") + 1)

#: Lower-cases A to Z; ``bytes.split()`` then cuts at ASCII white space.
LOWER = bytes(b + 32 if b in _UPPER else b for b in range(256))
#: Also turns every ASCII character but letters and digits into a space.
LOWER_ALNUM = bytes(LOWER[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

#: What separates words of letters and digits, as a Java pattern.
NOT_ALNUM = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(column):
    """Lower-case A to Z and nothing else, in Spark; texts that are all ASCII take the faster function."""
    return F.when(F.octet_length(column) == F.length(column), F.lower(column)).otherwise(
        F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def alnum_words(column):
    """Array of a text's words of letters and digits, lower-cased; empty for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(column, F.lit(""))), NOT_ALNUM), "")


def let(value, body):
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]
