"""Licence scans over a positional index of rare licence words.

Each notice of a licence is a template. Of every text only the licence words are
kept, with their positions. The rarest words of a template, by how few documents
hold them, are its index words: where they stand in a text at the same distances
as in the template, the template may start there. The place counts if the
template's mandatory phrase stands there in full and enough of its words, weighed
by rarity, do too. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.llm.common import written

# Everything but ASCII letters and digits and the characters beyond ASCII ends a word.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Customary notices: label, words of the notice, mandatory phrase in it.
NOTICES = [
    ("agpl-3.0", "licensed under the gnu affero general public license version 3", "affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
     "with or without fee"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "free of charge to any person"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("public-domain", "free and unencumbered software released into the public domain", "unencumbered software"),
    ("apache-2.0", "apache license version 2 0 january 2004", "apache license version 2 0"),
    ("mpl-2.0", "mozilla public license version 2 0 1 definitions", "mozilla public license version 2 0"),
]
# The GNU licences: label, name, version, and the date in the first lines of the full text.
GNU = [
    ("agpl-3.0", "gnu affero general public license", "version 3", "19 november 2007"),
    ("gpl-2.0", "gnu general public license", "version 2", "june 1991"),
    ("gpl-3.0", "gnu general public license", "version 3", "29 june 2007"),
    ("lgpl-2.0", "gnu library general public license", "version 2", "june 1991"),
    ("lgpl-2.1", "gnu lesser general public license", "version 2 1", "february 1999"),
    ("lgpl-3.0", "gnu lesser general public license", "version 3", "29 june 2007"),
]
PUBLISHED = "as published by the free software foundation"
# Their customary file headers, with and without the choice of a later version, and those first lines.
NOTICES += [(label, f"{before}{must}{after}", must) for label, name, version, date in GNU for before, must, after in (
    ("under the terms of the ", f"{name} {PUBLISHED} either {version}", " of the license"),
    ("under the terms of the ", f"{name} {PUBLISHED} {version}", " of the license"),
    ("under the terms of the ", f"{name} {version} {PUBLISHED}", ""),
    ("", f"{name} {version} {date}", ""))]


def _places(hits: Column, phrase: str, label: str) -> Column:
    """(at, label) wherever the phrase starts. All its words must be among the licence words."""
    words = phrase.split()

    def start(hit: Column, i: Column) -> Column:
        here = hit.word == words[0]
        for n, word in enumerate(words[1:], 1):
            after = F.get(hits, i + n)
            here = here & (after.word == word) & (after.at == hit.at + n)
        return F.when(here, F.struct(hit.at.alias("at"), F.lit(label).alias("label")))

    return F.array_compact(F.transform(hits, start))


def scan(docs: DataFrame, text: str = "text", phrases: dict[str, str] | None = None,
         notices: list[tuple[str, str, str]] | None = None, index_words: int = 3, least_score: float = 0.8) -> DataFrame:
    """``docs`` without its text, with what each whole text says about its licence.

    Adds n_words; places, an array of (at, label) for every phrase; notices, an
    array of (at, label, score) for every notice found, where at is the position
    of its first word and the score the share of its weighed words; both sorted.
    A null text counts as empty. Repeated rows are scanned each for itself, and
    columns of these names are replaced.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    spark = docs.sparkSession
    vocabulary = sorted({w for p in [*phrases, *(n[1] for n in notices)] for w in p.split()})

    def hit(word: Column, at: Column) -> Column:
        return F.when(word.isin(vocabulary), F.struct(at.alias("at"), word.alias("word")))

    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SEPARATORS), "")
    others = [c for c in docs.columns if c not in (text, "n_words", "places", "notices")]
    files = written(docs.withColumn("_words", words)
                    .select(*others, F.size("_words").cast("long").alias("n_words"),
                            F.array_compact(F.transform("_words", hit)).alias("_hits"),
                            F.monotonically_increasing_id().alias("_row")), "licence-words")

    # How rare each licence word is in this corpus; one row per word.
    total = F.lit(files.count() + 1.0)
    rarity = (files.select(F.explode(F.array_distinct(F.transform("_hits", lambda h: h.word))).alias("word"))
              .groupBy("word").agg(F.log(total / F.count("*")).alias("idf")))
    templates = spark.createDataFrame(
        [(n, label, at, word, bool(first <= at < first + len(must.split())))
         for n, (label, notice, must) in enumerate(notices)
         for first in [len(f" {notice} ".split(f" {must} ")[0].split())]
         for at, word in enumerate(notice.split())],
        "template int, label string, own int, word string, must boolean")
    weighed = templates.join(F.broadcast(rarity), "word", "left").withColumn("idf", F.coalesce("idf", F.log(total)))
    rarest = Window.partitionBy("template").orderBy(F.desc("idf"), "own")
    index = (weighed.withColumn("_n", F.row_number().over(rarest)).where(F.col("_n") <= index_words)
             .select("template", "word", "own"))
    bodies = weighed.groupBy("template", "label").agg(
        F.collect_list(F.struct("own", "word", "must", "idf")).alias("body"), F.count("*").alias("length"))

    starts = (files.select("_row", F.explode("_hits").alias("hit")).select("_row", "hit.at", "hit.word")
              .join(F.broadcast(index), "word")
              .groupBy("_row", "template", (F.col("at") - F.col("own")).alias("start"))
              .agg(F.count("*").alias("agreed")).where(F.col("agreed") == index_words))
    near = F.filter("_hits", lambda h: (h.at >= F.col("start")) & (h.at < F.col("start") + F.col("length")))
    stands = F.filter("body", lambda b: F.exists("_near", lambda h: (h.at == F.col("start") + b.own) & (h.word == b.word)))

    def weight(words: str) -> Column:
        return F.aggregate(words, F.lit(0.0), lambda total, b: total + b.idf)

    found = (starts.join(F.broadcast(bodies), "template").join(files.select("_row", "_hits"), "_row")
             .withColumn("_near", near).withColumn("_stands", stands)
             .where(F.size(F.filter("body", lambda b: b.must)) == F.size(F.filter("_stands", lambda b: b.must)))
             .withColumn("score", F.coalesce(F.try_divide(weight("_stands"), weight("body")), F.lit(1.0)))
             .where(F.col("score") >= least_score)
             .groupBy("_row").agg(F.array_sort(F.collect_set(F.struct(F.col("start").alias("at"), "label", "score")))
                                  .alias("notices")))
    places = F.array_sort(F.concat(*[_places(F.col("_hits"), phrase, label) for phrase, label in phrases.items()]))
    return (files.join(found, "_row", "left").withColumn("places", places)
            .withColumn("notices", F.coalesce("notices", F.array().cast("array<struct<at:int,label:string,score:double>>")))
            .select(*others, "n_words", "places", "notices"))
