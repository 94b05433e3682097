"""License notices, chat transcripts and page texts on small rows made up for the test."""

import random

from tablescrub.llm.chat import collapse_conversations
from tablescrub.llm.licenses import TEMPLATES, find_licenses, match_templates
from tablescrub.llm.page_text import extract_text


def test_similarity_join_equals_direct_comparison(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(12)]
    templates = [(i, f"t{i}", rng.sample(words, n)) for i, n in enumerate([1, 2, 3, 5, 5, 8, 10])]
    blocks = [(i // 3, i % 3, rng.sample(words, rng.randint(1, 12))) for i in range(300)]
    for bound in (0.5, 0.8, 1.0):
        got = {(r.doc, r.label, round(r.share, 6)) for r in match_templates(
            spark.createDataFrame(blocks, "doc long, block int, words array<string>"),
            spark.createDataFrame(templates, "template int, label string, words array<string>"), bound).collect()}
        assert got == {(d, label, round(len(set(b) & set(t)) / len(t), 6)) for d, _, b in blocks for _, label, t in templates
                       if len(set(b) & set(t)) >= bound * len(t) - 1e-9}


def test_licenses(spark):
    rows = [(1, "Text.\nReleased under the MIT License; see APACHE-License.\nmit license"), (2, None), (3, "mit\nlicense"), (4, "commit licenses"),
            (5, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"), (2, "")]
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in
           find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (11, 3, 4, 9, ["apache", "mit"], ["apache", "mit"]), 2: (0, 0, None, None, [], []),
                   3: (2, 1, 0, 0, ["mit"], ["mit"]), 4: (2, 0, None, None, [], []), 5: (16, 0, None, None, [], ["mit"])}
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _labels(spark, texts):
    got = {r.doc_id: r.labels for r in find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    return [got[i] for i in range(len(texts))]


def test_notices_wrapped_over_lines(spark):
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy"
    filler = [" ".join(["word"] * n) + "\n" for n in (0, 13, 25, 40, 51, 77)]
    assert _labels(spark, [f + bsd for f in filler]) == [["bsd"]] * 6 and _labels(spark, [f + mpl for f in filler]) == [["mpl"]] * 6


def test_each_row_gets_the_notices_of_its_own_text(spark):
    isc, bsd = (dict(TEMPLATES)[label] for label in ("isc", "bsd"))
    rows = [(None, isc), (None, bsd), (1, isc), (1, "Nothing of the kind."), (None, None), (2, bsd), (2, bsd)]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "labels").collect()
    assert sorted((r.doc_id or 0, r.labels) for r in got) == [
        (0, []), (0, ["bsd"]), (0, ["isc"]), (1, []), (1, ["isc"]), (2, ["bsd"]), (2, ["bsd"])]


def test_similar_notices_are_told_apart(spark):
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    assert _labels(spark, ["Released under the Apache License.", cc.format(""), cc.format("-ShareAlike"), cc.format("-NonCommercial"),
                           "Licensed under CC BY 4.0", "The work released by one, and many more words before we go mit dem Rad under a license"]
                   ) == [["apache"], ["cc-by"], ["cc-by-sa"], ["cc-by-nc"], ["cc-by"], []]


def test_each_license_by_its_usual_notice(spark):
    gnu = ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} General Public\n"
           "License as published by the Free Software Foundation")
    notices = {
        "lgpl": gnu.format("Lesser"), "agpl": gnu.format("Affero"), "gpl": gnu.format("").replace("library", "program"),
        "isc": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that",
        "cc0": "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to this work.",
        "unlicense": "This is free and unencumbered software released into the public domain.",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files"}
    assert _labels(spark, list(notices.values())) == [[label] for label in notices]
    # Made-up sentences with some of the same words.
    assert _labels(spark, ["The judge waived all rights to this work.", "The land is free and unencumbered, the public may enter."]) == [[], []]


def test_snapshots_collapse(spark):
    talks = {1: ["hi", "hello"], 2: ["hi", "hello", "how", "fine"], 3: ["hi", "hello", "how", "fine"], 4: ["hi", "bye"], 5: ["hello"], 6: [None]}
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", text) for c, texts in talks.items() for t, text in enumerate(texts)]
    turns = spark.createDataFrame(rows + rows[:3] + [(None, 0, "user", "lost")], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.n_copies, r.chat) for r in collapse_conversations(turns).collect()}
    assert set(got) == {2, 4, 5, 6} and got[2][:2] == (4, 2)
    assert got[4] == (2, 1, "<|user|>\nhi\n<|assistant|>\nbye") and got[6][2] == "<|user|>\n"


def test_page_text(spark):
    article = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div>"
               "<article><h1>Title &amp; more</h1><p>One <b>bold\n  word</b><br>next<p>Two &copy;</p><div class='comments'>Nice!</div></article>"
               "<footer>End</footer></body></html>")
    rows = [(1, "http://a.example/1", article), (2, "http://a.example/2", None), (3, None, ""), (4, "http://a.example/4", "plain text")]
    rows += [(10 + i, f"http://B.example/{i}", f"<body><div>Site name</div><div>Story {i}</div><p>Of {i}</p><div>All rights</div></body>") for i in range(6)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "Title & more\nOne bold word next\nTwo ©" and got[2] == got[3] == "" and got[4] == "plain text"
    assert [got[10 + i] for i in range(6)] == [f"Story {i}\nOf {i}" for i in range(6)]


def _texts(spark, pages):
    """The text of each page of one host, by its place in the list."""
    rows = [(i, f"http://a.example/{i}", html) for i, html in enumerate(pages)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    return [got[i] for i in range(len(pages))]


def test_template_decides_on_pages_with_articles(spark):
    teasers = [f"<article>Teaser {i}</article><div><p>Here the long story {i} begins</p><p>and here story {i} ends</p></div>" for i in range(5)]
    assert all(f"Here the long story {i} begins\nand here story {i} ends" in text for i, text in enumerate(_texts(spark, teasers)))
    notices = [f"<main><p>Story {i}</p><p>Read our terms</p><p>End of {i}</p></main><div>Tip {i}</div>" for i in range(5)]
    assert _texts(spark, notices) == [f"Story {i}\nEnd of {i}" for i in range(5)]


def test_each_layout_of_a_host_has_its_frame(spark):
    pages = [f"<div>Head {k}</div><p>Story {i} of {k}</p><div>Foot {k}</div>" for k in "abc" for i in range(5)]
    assert _texts(spark, pages) == [f"Story {i} of {k}" for k in "abc" for i in range(5)]
    quoted = [f"<h1>A saying</h1><p>A saying that many quote</p><p>Thought {i}</p>" if i < 5 else f"<p>Story {i}</p>" for i in range(15)]
    assert _texts(spark, quoted)[0] == "A saying\nA saying that many quote\nThought 0"
    assert _texts(spark, ["<p>One</p><p>story</p>"] * 5) == ["One\nstory"] * 5


def test_two_pages_give_a_template(spark):
    assert _texts(spark, [f"<div>Site name</div><p>Story {i}</p><div>All rights</div>" for i in range(2)]) == ["Story 0", "Story 1"]
    versions = [f"<article><h1>News</h1><p>First part</p><p>Second part</p><p>Version {i}</p></article>" for i in range(2)]
    assert _texts(spark, versions) == [f"News\nFirst part\nSecond part\nVersion {i}" for i in range(2)]


def test_recurring_headings_stay_with_the_text_below(spark):
    recipes = [f"<article><h1>Dish {i}</h1><h2>Ingredients</h2><ul><li>Item {i}</li></ul><h2>Method</h2><p>Cook it {i} times</p></article>"
               for i in range(6)]
    assert _texts(spark, recipes) == [f"Dish {i}\nIngredients\nItem {i}\nMethod\nCook it {i} times" for i in range(6)]
    framed = [f"<div><h2>Site name</h2></div><div><p>Story {i}</p></div><div><h3>Links</h3></div>" for i in range(6)]
    assert _texts(spark, framed) == [f"Story {i}" for i in range(6)]


def test_versions_of_an_article_stay_whole(spark):
    for n in (2, 3, 4, 50):
        pages = [f"<div>Site name</div><article><h1>News</h1><p>First part</p><p>Second part</p><p>Updated {i}</p></article>" for i in range(n)]
        assert _texts(spark, pages) == [f"News\nFirst part\nSecond part\nUpdated {i}" for i in range(n)]


def test_frames_around_the_whole_page_hide_nothing(spark):
    story = "<h1>Title {i}</h1><p>A long story about {i} that goes on</p>"
    pages = ["<form id='aspnetForm'><div>" + story + "</div></form>",
             "<div class='elementor-widget'><h1>Title {i}</h1></div><div class='elementor-widget'><p>A long story about {i} that goes on</p></div>",
             "<article><div class='post-body share-enabled'>" + story + "</div><div class='share'>Tell friends</div></article>",
             "<article>" + story + "<form>Mail me</form></article><div class='widget'>" + "Many other stories wait for you here. " * 9 + "</div>"]
    got = _texts(spark, [page.replace("{i}", str(i)) for i, page in enumerate(pages)])
    assert got[0] == "Title 0\nA long story about 0 that goes on" and got[1] == "Title 1\nA long story about 1 that goes on"
    assert got[2].startswith("Title 2\nA long story about 2 that goes on") and got[3] == "Title 3\nA long story about 3 that goes on"
