"""Licence scans: phrases by plain search, and notices where their rare words stand as in the template."""

import re

from venuelens.llm import licenses

TEXTS = [
    None, "", "no licence here", "CC BY cc-by CC. BY", "The GNU General Public License, version 3. All rights\nreserved.",
    "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.",
    "Released under the MIT License.", "released under the license of MIT", "Licensed under the Apache License, Version 2.0. " * 3,
    "cc éby ccby general public licenses all rights  reserved all rights", "of the a " * 20000 + "Released under the MIT License",
]


def plain_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_phrases_and_notices(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(7, TEXTS[7], "x")]
    got = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string, places string")).collect()
    assert len(got) == len(rows)
    labels = {}
    for r in got:
        n, places = plain_places(TEXTS[r.doc_id])
        assert (r.n_words, [(p.at, p.label) for p in r.places]) == (n, places)
        assert all(0.8 <= x.score <= 1.0000001 for x in r.notices)
        labels[r.doc_id] = [x.label for x in r.notices]
    assert labels[5] == ["gpl-3.0"] and labels[6] == ["cc-by-nc-4.0"] and labels[7] == ["mit"]
    assert labels[9] == ["apache-2.0"] * 3 and labels[11] == ["mit"]
    assert not any(labels[i] for i in (0, 1, 2, 3, 8, 10))


def test_gnu_headers_and_first_lines(spark):
    header = """# This program is free software{}
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation{} version {} of the License, or
# (at your option) any later version."""
    kinds = {
        header.format(": you can redistribute it and/or modify", "", ", either", 3): "gpl-3.0",
        header.format("; you can redistribute it and/or modify", "", "; either", 2): "gpl-2.0",
        header.format(": you can redistribute it and/or modify", "Affero ", ", either", 3): "agpl-3.0",
        header.format("; you can redistribute it and/or modify", "Lesser ", "; either", 2.1): "lgpl-2.1",
        header.format(": you can redistribute it and/or modify", "Lesser ", ", either", 3): "lgpl-3.0",
        header.format("; you can redistribute it and/or modify", "Library ", "; either", 2): "lgpl-2.0",
        header.format("; you can redistribute it and/or modify", "", ";", 2): "gpl-2.0",
        " * it under the terms of the GNU General Public License version 2 as\n * published by the Free Software Foundation.": "gpl-2.0",
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": "gpl-3.0",
        "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n": "gpl-2.0",
        "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n": "agpl-3.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999\n": "lgpl-2.1",
        "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n": "lgpl-3.0",
        "GNU LIBRARY GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n": "lgpl-2.0",
        "Apache License\n   Version 2.0, January 2004\n": "apache-2.0",
        "Mozilla Public License Version 2.0\n======\n\n1. Definitions\n": "mpl-2.0",
    }
    docs = spark.createDataFrame(list(enumerate(kinds)), "doc_id long, text string")
    got = {r.doc_id: [n.label for n in r.notices] for r in licenses.scan(docs).collect()}
    assert got == {i: [label] for i, label in enumerate(kinds.values())}


def test_no_rows(spark):
    assert licenses.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
