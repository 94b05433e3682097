"""License notices in documents, found by an exact set-similarity join.

Notices are often wrapped, so blocks are overlapping stretches of words that cross line ends.
A block matches a template when it holds at least ``containment`` of the template's distinct
words. To find all such pairs without comparing each block with each template:

- words are ordered by how many blocks hold them, rarest first;
- a template of n words that needs o of them must share one of its n - o + 1 rarest words
  with the block, so only those are joined (prefix filter);
- a block with fewer than o template words is out (length filter);
- after the rarest shared word, both sides must still have enough words left (positional filter).

A match counts if the words stand close together, the words that tell the license from others
are among them, and none is that names a variant of it.

Fixed phrases, such as "mit license", are counted beside that wherever their words stand in a row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescrub.llm.columns import let, plain_words, positions
from tablescrub.llm.storage import Workspace

CONTAINMENT = 0.8
#: How many other words may stand between those of a notice.
SPARE_WORDS = 4

#: Words that tell licenses apart: a notice must hold those of its template.
TELLING = ("affero", "apache", "attribution", "gnu", "lesser", "mit", "mozilla", "nc", "noncommercial", "permission", "redistribution", "sharealike", "unencumbered", "waived")
#: Words that name another license with nearly the same notice, unless the template has such a word itself.
VARIANTS = ("affero", "lesser", "noderivatives", "noncommercial", "organization", "sharealike")

#: Phrases that name a license, with the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual wording of license notices: (label, text).
TEMPLATES = (
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("agpl", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)


def _phrase_places(words: Column, phrases: Mapping[str, str]) -> Column:
    """``(place, label)`` of every phrase in an array of words, in the order of places."""
    split = {tuple(p.split()): label for p, label in phrases.items()}

    def at(i: Column) -> Column:
        found = F.lit(None).cast("string")
        for parts, label in split.items():
            here = F.get(words, i) == parts[0]
            for j, part in enumerate(parts[1:], 1):
                here = here & F.coalesce(F.get(words, i + j) == part, F.lit(False))
            found = F.when(here, label).otherwise(found)
        return found

    first_words = sorted({p[0] for p in split})
    likely = F.filter(positions(F.size(words)), lambda i: F.get(words, i).isin(first_words))
    return F.filter(F.transform(likely, lambda i: F.struct(i.cast("bigint").alias("place"), at(i).alias("label"))),
                    lambda x: x["label"].isNotNull())


def match_templates(blocks: DataFrame, templates: DataFrame, containment: float) -> DataFrame:
    """Each block and template whose containment, ``share``, reaches the bound.

    ``blocks`` has ``doc``, ``block`` and ``words`` (distinct, only those in templates);
    ``templates`` has ``template``, ``label`` and ``words`` (distinct). Returns ``template``,
    ``label``, ``share`` and the columns of ``blocks`` but for ``words``. The number of templates, and of their words, is a matter of the template list, not of the corpus.
    """
    spark = blocks.sparkSession
    common = dict(blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    entries, sides = [], templates.collect()
    ranks = {w: i for i, w in enumerate(sorted({w for t in sides for w in t.words}, key=lambda w: (common.get(w, 0), w)))}
    for t in sides:
        ordered = sorted(t.words, key=ranks.get)
        needed = max(1, -(-round(containment * len(ordered) * 1000) // 1000))
        entries += [(w, t.template, t.label, ordered, i, needed) for i, w in enumerate(ordered[:len(ordered) - needed + 1])]
    prefix = spark.createDataFrame(entries, "word string, number int, label string, template array<string>, at int, needed int")
    order = F.create_map(*[F.lit(x) for pair in ranks.items() for x in pair])
    ranked = F.transform(F.sort_array(F.transform("words", lambda w: F.struct(order[w].alias("rank"), w.alias("word")))),
                         lambda x: x["word"])
    others = [c for c in blocks.columns if c != "words"]
    tokens = (blocks.withColumn("words", ranked).select(*others, "words", F.posexplode("words").alias("place", "word"))
              .join(F.broadcast(prefix), "word")
              .where((F.size("words") >= F.col("needed"))
                     & (F.least(F.size("words") - F.col("place"), F.size("template") - F.col("at")) >= F.col("needed"))))
    overlap = F.size(F.array_intersect("words", "template"))
    return (tokens.withColumn("overlap", overlap).where("overlap >= needed")
            .select(*others, F.col("number").alias("template"), "label", (F.col("overlap") / F.size("template")).alias("share")).distinct())


def _closest(stretch: Column, words: Column, length: Column) -> Column:
    """The most template ``words`` that stand within ``length`` words of a stretch; 0 without those that tell the license."""
    telling = F.array_intersect(words, F.lit(list(TELLING)))
    named = F.arrays_overlap(words, F.lit(list(VARIANTS)))

    def held(near: Column) -> Column:
        fits = (F.size(F.array_except(telling, near)) == 0) & (named | ~F.arrays_overlap(near, F.lit(list(VARIANTS))))
        return F.when(fits, F.size(F.array_intersect(words, near))).otherwise(0)

    starts = F.filter(positions(F.size(stretch)), lambda i: F.array_contains(words, F.get(stretch, i)))
    return F.array_max(F.transform(starts, lambda i: let(F.slice(stretch, i + 1, length), held)))


def find_licenses(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", phrases: Mapping[str, str] = PHRASES,
                  templates: tuple[tuple[str, str], ...] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """License phrases and notices of each document.

    Words are lower-case letters, digits and non-ASCII characters. Returns ``id_col``,
    ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word`` (where the
    first and last of them start, from 0; null if none), ``base_labels`` (from phrases),
    ``labels`` (from notices too; both sorted arrays) and ``score`` (the highest containment;
    1 where a phrase stands; 0 if nothing was found), one row per input row.

    Null and empty texts have no words. Each row is judged by its own text, also where ids
    repeat or are missing. Other columns are not read.
    """
    work = Workspace(docs.sparkSession, "licenses")
    spark = docs.sparkSession
    wanted = work.keep(spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, label string, text string")
                       .select("template", "label", plain_words(F.col("text")).alias("all"))
                       .select("template", "label", F.array_distinct("all").alias("words"), (F.size("all") + SPARE_WORDS).alias("length")),
                       "templates")
    known = wanted.collect()
    vocabulary = sorted({w for t in known for w in t.words})
    # A block without any telling word can match no template, unless some template has none.
    telling = sorted(set(TELLING).intersection(vocabulary)) if all(set(TELLING) & set(t.words) for t in known) else vocabulary
    step = max((t.length for t in known), default=1)
    # Notices are joined back by id and text, as null fields of a struct are equal to each other.
    digests = [F.xxhash64(F.lit(seed), F.col(text_col)).alias(name) for seed, name in ((1, "a"), (2, "b"))]
    source = docs.select(F.struct(F.col(id_col).alias("id"), *digests).alias("doc"), F.col(text_col).alias("text"))

    def stretches(words: Column) -> Column:
        starts = F.transform(positions(F.ceil(F.size(words) / step).cast("int")), lambda i: i * step)
        likely = F.filter(starts, lambda i: F.arrays_overlap(F.slice(words, i + 1, 2 * step), F.lit(telling)))
        return F.transform(likely, lambda i: F.struct(i.alias("block"), F.slice(words, i + 1, 2 * step).alias("stretch")))

    cut = source.select("doc", F.inline(let(plain_words(F.col("text")), stretches)))
    blocks = work.keep(cut.withColumn("words", F.array_intersect("stretch", F.lit(vocabulary))), "blocks")
    held = match_templates(blocks, wanted, containment).drop("label", "share").join(F.broadcast(wanted), "template").select(
        "doc", "label", (_closest(F.col("stretch"), F.col("words"), F.col("length")) / F.size("words")).alias("share"))
    notices = work.keep(held.where(F.col("share") >= containment - 1e-9).groupBy("doc").agg(
        F.collect_set("label").alias("found"), F.max("share").alias("share")), "notices")

    scanned = source.select("doc", let(plain_words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"), _phrase_places(w, phrases).alias("places"))).alias("r"))
    places, base = F.col("r.places"), F.sort_array(F.array_distinct(F.col("r.places.label")))
    none = F.array().cast("array<string>")
    return scanned.join(notices, "doc", "left").select(
        F.col("doc.id").alias(id_col), F.col("r.n_words").alias("n_words"), F.size(places).cast("bigint").alias("n_base"),
        F.array_min(F.col("r.places.place")).alias("first_word"), F.array_max(F.col("r.places.place")).alias("last_word"),
        base.alias("base_labels"), F.sort_array(F.array_union(base, F.coalesce("found", none))).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
