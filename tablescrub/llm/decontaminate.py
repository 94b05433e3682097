"""Finding benchmark passages in training documents by winnowing.

Every text is reduced to fingerprints: of the hashes of ``gram`` words in a row, the
smallest in each sliding window is kept. Any ``span`` words that two texts share contain
at least one fingerprint of both, at the same place. An item shorter than a span is a
fingerprint as a whole, and stretches of its length in documents are its counterparts.

Documents are searched in two steps. All of them are read once, and their bare fingerprints
are looked up among those of the benchmark. Only documents with a hit are read again: each
hit is extended word by word to both sides, as far as a span that contains it can reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescrub.llm.columns import count_plain_words, let, plain_words, positions
from tablescrub.llm.storage import Workspace
from tablescrub.operators.keys import broadcast_if_small

GRAM = 5


def _grams(hashes: Column, gram: int) -> Column:
    """The hash of each ``gram`` words in a row, in order."""
    return F.transform(positions(F.size(hashes) - (gram - 1)),
                       lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(gram)]))


def _winnowed(hashes: Column, gram: int, span: int) -> Column:
    """``(gram, place)`` of the fingerprints in an array of word hashes."""
    window = span - gram + 1

    def select(all_grams: Column) -> Column:
        least = F.transform(positions(F.size(all_grams) - (window - 1)),
                            lambda i: F.array_min(F.slice(all_grams, i + 1, window)))

        def places(smallest: Column) -> Column:
            starts = F.filter(positions(F.size(smallest)),
                              lambda i: (i == 0) | (F.get(smallest, i) != F.get(smallest, i - 1))
                              | (F.get(all_grams, i - 1) == F.get(smallest, i)))
            return F.transform(starts, lambda i: i + F.array_position(
                F.slice(all_grams, i + 1, window), F.get(smallest, i)).cast("int") - 1)

        return F.transform(let(least, places), lambda p: F.struct(F.get(all_grams, p).alias("gram"), p.alias("place")))

    return let(_grams(hashes, gram), select)


def _stretches(hashes: Column, length: int) -> Column:
    """``(gram, place)`` of every ``length`` words in a row."""
    return F.transform(_grams(hashes, length), lambda g, i: F.struct(g.alias("gram"), i.alias("place")))


def _surroundings(hashes: Column, place: Column, gram: int, span: int) -> list[Column]:
    """``before``: hashes left of a fingerprint, nearest first; ``after``: hashes from its start on."""
    reach = span - gram
    return [F.reverse(F.slice(hashes, F.greatest(place - reach, F.lit(0)) + 1, F.least(place, F.lit(reach)))).alias("before"),
            F.slice(hashes, place + 1, span).alias("after")]


def _shared_length(left: Column, right: Column) -> Column:
    """How many leading elements of two arrays are equal."""
    same = F.zip_with(left, right, lambda a, b: F.coalesce(a == b, F.lit(False)))
    mismatch = F.array_position(same, False).cast("int")
    return F.when(mismatch == 0, F.size(same)).otherwise(mismatch - 1)


def _word_hashes(text: str) -> Column:
    return F.transform(plain_words(F.col(text)), lambda w: F.xxhash64(w))


def _spans(docs: DataFrame, items: DataFrame, gram: int, span: int, work: Workspace) -> DataFrame:
    """``doc, item, first, last``: words ``[first, last)`` of a document that an item shares.

    A shared passage counts from ``span`` words on, or as a whole if the item is shorter.
    """
    # Lengths below a span are at most span - 1 different numbers.
    short = sorted(r.length for r in items.where(F.col("length") < span).select("length").distinct().collect())

    def of_item(hashes: Column) -> Column:
        found = _winnowed(hashes, gram, span)
        for n in short:
            found = F.when(F.size(hashes) == n, _stretches(hashes, n)).otherwise(found)
        return F.transform(found, lambda f: F.struct(f["gram"].alias("gram"), *_surroundings(hashes, f["place"], gram, span)))

    # An item that repeats itself has equal fingerprints in equal surroundings; one of them will do.
    wanted = work.keep(items.select("item", F.least("length", F.lit(span)).alias("needed"), F.inline(let(_word_hashes("text"), of_item)))
                       .select("item", "needed", "gram", F.col("before").alias("item_before"), F.col("after").alias("item_after"))
                       .distinct(), "fingerprints")
    every = lambda h: F.concat(_winnowed(h, gram, span), *[_stretches(h, n) for n in short])
    hits = docs.select("doc", F.inline(let(_word_hashes("text"), every))).join(
        broadcast_if_small(wanted.select("gram").distinct()), "gram", "left_semi")
    places = work.keep(hits.groupBy("doc").agg(F.collect_set(F.struct("gram", "place")).alias("found")), "places")

    around = lambda h: F.transform("found", lambda f: F.struct(
        f["gram"].alias("gram"), f["place"].alias("place"), *_surroundings(h, f["place"], gram, span)))
    extended = docs.join(places, "doc").select("doc", F.inline(let(_word_hashes("text"), around)))
    left, right = _shared_length(F.col("before"), F.col("item_before")), _shared_length(F.col("after"), F.col("item_after"))
    return (extended.join(broadcast_if_small(wanted), "gram")
            .select("doc", "item", "needed", "place", left.alias("left"), right.alias("right"))
            .where(F.col("left") + F.col("right") >= F.col("needed"))
            .select("doc", "item", (F.col("place") - F.col("left")).alias("first"), (F.col("place") + F.col("right")).alias("last")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", span: int = 13,
                       one_in: int = 20) -> DataFrame:
    """Measure how much of each document stands in benchmark items.

    A document word counts as hit if it lies in ``span`` consecutive words that an item
    also holds; an item of fewer words counts as a whole. Returns ``id_col``, ``n_words``,
    ``n_hit``, ``item_ids`` (sorted as text) and ``contaminated`` (at least one word
    in ``one_in`` is hit), one row per input row.

    Null and empty texts have no words and hit nothing, on either side. Rows that repeat a
    document id share their hits, and items that repeat an id count as one item. Rows
    without an id are never hit. Other columns are not read.
    """
    work = Workspace(docs.sparkSession, "contamination")
    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    items = work.keep(benchmark.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text"),
                                       F.size(plain_words(F.col(item_text_col))).alias("length"))
                      .where("item IS NOT NULL AND length > 0"), "items")
    searched = source.where("doc IS NOT NULL AND text IS NOT NULL")
    hits = _spans(searched, items, min(GRAM, span), span, work)
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"] - 1))))
    by_doc = work.keep(
        hits.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("spans"),
                                F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("item_ids"))
        .select("doc", F.size(covered).cast("bigint").alias("n_hit"), "item_ids"), "hits")
    counted = source.select("doc", count_plain_words(F.col("text")).alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return counted.join(by_doc, "doc", "left").select(
        F.col("doc").alias(id_col), "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"))
