"""Measurements of a text as Spark expressions, each linear in its length up to sorting.

All take the text as one column and give 0 for a null or blank text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablescrub.llm.columns import SPACED_WORD, let, positions

SYMBOLS = r"[#*$%&|<>]"


def _covered_words(grams: Column) -> Column:
    """Words that lie in 3-word windows whose hash occurs again in ``grams``."""
    def repeated(ordered: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(ordered, i)["gram"] == F.get(ordered, j)["gram"], F.lit(False))
        again = F.filter(positions(F.size(ordered)), lambda i: same(i, i + 1) | ((i > 0) & same(i, i - 1)))
        return let(F.sort_array(F.transform(again, lambda i: F.get(ordered, i)["place"])),
                   lambda at: F.aggregate(positions(F.size(at)), F.lit(0), lambda total, i: total + F.least(
                       F.lit(3), F.coalesce(F.get(at, i + 1) - F.get(at, i), F.lit(3)))))

    numbered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("place"))))
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(let(numbered, repeated))


#: Words of a stretch over which different words are counted.
STRETCH = 2000


def _varied_words(words: Column) -> Column:
    """The sum, over stretches of ``STRETCH`` words, of the different words in each."""
    stretches = positions(F.ceil(F.size(words) / STRETCH).cast("int"))
    return F.aggregate(stretches, F.lit(0), lambda n, i: n + F.size(F.array_distinct(F.slice(words, i * STRETCH + 1, STRETCH))))


def measure(text: Column, *, variety: bool = False) -> Column:
    """A struct of all measurements, so that the text is split into words only once.

    ``n_words`` (without ASCII white space), ``word_chars`` (characters in words),
    ``n_distinct_words``, ``n_symbols``, ``n_dup_lines`` (lines with a word, equal to an
    earlier line) and ``n_repeat_words`` (in 3-word windows found twice or more). With ``variety``,
    also ``n_varied_words``: different words in each stretch of ``STRETCH`` words, added up. Its
    share of all words does not fall with a text's length.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(SPACED_WORD))

    def counts(words: Column) -> Column:
        hashes = F.transform(words, lambda w: F.xxhash64(w))
        grams = let(hashes, lambda h: F.transform(
            positions(F.size(h) - 2), lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2))))
        return F.struct(F.size(words).cast("bigint").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
                        F.size(F.array_distinct(words)).cast("bigint").alias("n_distinct_words"),
                        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
                        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
                        let(grams, _covered_words).cast("bigint").alias("n_repeat_words"),
                        *([_varied_words(words).cast("bigint").alias("n_varied_words")] if variety else []))

    return let(F.regexp_extract_all(text, F.lit(SPACED_WORD), F.lit(0)), counts)
