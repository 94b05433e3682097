"""Column helpers shared by the operators that stay within Spark's built-in functions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stretches without ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: Stretches of lower-case ASCII letters, digits and non-ASCII characters.
#: Naming the characters that belong is ten times faster than naming those that do not.
PLAIN_WORD = r"[a-z0-9\x{80}-\x{10FFFF}]++"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def plain_words(text: Column) -> Column:
    """The words of a text with A-Z lowered and other characters unchanged; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(PLAIN_WORD), F.lit(0))


def count_plain_words(text: Column) -> Column:
    """How many words ``plain_words`` finds; upper-case letters need no lowering for that."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(PLAIN_WORD.replace("a-z", "a-zA-Z"))).cast("bigint")


def positions(count: Column) -> Column:
    """``0 .. count - 1`` as an array, empty where ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
