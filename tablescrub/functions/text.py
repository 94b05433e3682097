"""Column expressions for text: disguised missing values and numbers stored as text.

All of these are native Spark SQL expressions, so they stay inside whole-stage
code generation and filters built on them can be pushed through projections.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that stand for "missing" once trimmed of spaces, compared ignoring case:
# the empty string, nan, n/a, none and n\a (a backslash, not a slash).
MISSING_TOKENS = ("", "nan", "n/a", "none", "n\\a")

# Sentinel that makes a missing text value its own category.
NULL_SENTINEL = "NONE_VALUE_"

# A comma with a digit on both sides, and every later run of digits and a comma
# that continues straight on from it (\G): all those commas are removed.
GROUP_COMMAS = r"(?U)(?<=\d),(?=\d)|\G(?!^)(\d*),"
# The usual spelling, of which only commas between digits, dollar signs and spaces have to go.
USUAL_NUMBER = r"\A[$ ]*+[0-9]++(?:,[0-9]++)*+(?:\.[0-9]++)?+ *+\z"
# Non-word characters at either end of the text.
EDGE_SYMBOLS = r"(?U)\A\W+|\W+\z"
LEADING_SYMBOLS = r"(?U)\A(\W*)"
# What may remain: a plain ASCII decimal with an optional exponent.
PLAIN_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The permissive form a bare string-to-double cast accepts: a type suffix, NaN, Infinity.
LOOSE_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$"
SPECIAL_NUMBER = r"^(NaN|Infinity)$"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Trim spaces (U+0020 only; tabs are kept) from both ends."""
    return F.trim(as_col(c))


def is_disguised_missing(c: str | Column) -> Column:
    """True when the trimmed text equals a missing-value token in any case; null for null."""
    return F.lower(trim_spaces(c)).isin(*MISSING_TOKENS)


def nullify_disguised(c: str | Column) -> Column:
    """The trimmed text, or null when it is null or a disguised missing value."""
    trimmed = trim_spaces(c)
    return F.when(~F.lower(trimmed).isin(*MISSING_TOKENS), trimmed)


def parse_numeric_text(c: str | Column, mode: str = "safe") -> Column:
    """Parse formatted numbers such as ``$1,234.50``, ``45%`` or ``(1,200)`` to double.

    Digit-group commas are removed, then non-word characters are stripped from both
    ends. ``mode='strip'`` casts what remains as a bare cast would (accepting a type
    suffix like ``3F``, ``NaN`` and ``Infinity``). ``mode='safe'`` (the default)
    keeps the sign of a stripped leading ``-``, keeps a ``.`` that ends the stripped
    prefix (``.5`` is 0.5) and accepts only a plain decimal with optional exponent.
    Anything else is null.
    """
    if mode not in ("safe", "strip"):
        raise ValueError(f"unknown mode {mode!r}; use 'safe' or 'strip'")

    def from_core(core: Column) -> Column:
        unsuffixed = F.regexp_replace(core, "[dDfF]$", "")
        return (F.when(core.rlike(LOOSE_DECIMAL), unsuffixed.try_cast("double"))
                .when(core.rlike(SPECIAL_NUMBER), core.try_cast("double")))

    def from_parts(parts: Column) -> Column:
        body, prefix = parts["body"], parts["prefix"]
        sign = F.when(prefix.contains("-"), F.lit(-1.0)).otherwise(F.lit(1.0))
        return F.when(body.rlike(PLAIN_DECIMAL), body.try_cast("double") * sign)

    def from_no_commas(no_commas: Column) -> Column:
        core = F.regexp_replace(no_commas, EDGE_SYMBOLS, "")
        if mode == "strip":
            return _let(core, from_core)
        prefix = F.regexp_extract(no_commas, LEADING_SYMBOLS, 1)
        body = F.concat(F.when(prefix.endswith("."), F.lit(".")).otherwise(F.lit("")), core)
        return _let(F.struct(body.alias("body"), prefix.alias("prefix")), from_parts)

    text = as_col(c)
    return (F.when(text.rlike(USUAL_NUMBER), F.translate(text, "$, ", "").try_cast("double"))
            .otherwise(_let(F.regexp_replace(text, GROUP_COMMAS, "$1"), from_no_commas)))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def code_point_length(c: str | Column) -> Column:
    """Length in Unicode code points (Spark's ``char_length``)."""
    return F.char_length(as_col(c))
