"""Licence scans with a positional index of rare licence words.

Each template below is indexed under one word of its key phrase, the one that the
fewest files of the corpus hold, as a posting (word, template, position).  Each
place of such a word in a file, set against its postings, says where the template
would have to start; it is reported where its key phrase stands at exactly that
distance.  Every key phrase holds its own rarest word, so none is missed, however
many notices a file has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.words import lower_words
from clickstar.session import materialize
from clickstar.sources.tables import read_table

#: Licence names that count wherever they stand.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licence notices: label, notice in lower-case words, and the key phrase that must be there.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
     "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("apache", "you may not use this file except in compliance with the license", "not use this file except in compliance"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "redistribute it and or modify it"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "use in source and binary forms"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "use copy modify and or distribute"),
    ("cc", "licensed under a creative commons attribution international license", "creative commons"),
    ("cc", "licensed under cc by", "under cc by"),
    ("public-domain", "this is free and unencumbered software released into the public domain", "into the public domain"),
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
]

#: Everything in the index; names come first and are their own key phrases.
TEMPLATES = [(label, name, name) for name, label in NAMES.items()] + NOTICES

VOCABULARY = sorted({w for _, template, _ in TEMPLATES for w in template.split()})


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def _stands(words: Column, phrase: list[str], at: Column) -> Column:
    """Whether the words of ``phrase`` stand in ``words`` from ``at`` (from 0) on."""
    same = F.lit(True)
    for i, word in enumerate(phrase):
        same = same & F.coalesce(F.get(words, at + i) == word, F.lit(False))
    return same


def _key_at(template: str, key: str) -> int:
    """Place of the key phrase's first word in the template."""
    return template.split(key)[0].count(" ")


def _found(number: int, label: str, template: str, key: str) -> Column:
    """Those of ``starts`` where the template's key phrase stands in its place."""
    words, key_at = template.split(), _key_at(template, key)

    def share(start: Column) -> Column:
        return sum((F.coalesce(F.get("words", start + i) == w, F.lit(False)).cast("int") for i, w in enumerate(words)), F.lit(0)) / len(words)

    verified = F.filter("starts", lambda s: (s.template == number) & _stands(F.col("words"), key.split(), s.start + key_at))
    shares = lambda s: [] if number < len(NAMES) else [share(s.start).alias("share")]
    return F.transform(verified, lambda s: F.struct(s.start.cast("long").alias("start"), F.lit(label).alias("label"), *shares(s)))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``(doc, n_words, named, noticed)``.

    ``doc`` holds the row's own columns, whatever their names.  ``named`` lists
    the licence names found as ``(start, label)``, ``noticed`` the notices as
    ``(start, label, share)``, with ``share`` the part of the notice's words that
    stand in place.  Both are empty for a null or empty text.  ASCII letters match
    in either case; all other characters only themselves.
    """
    tokens = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("doc"),
                         lower_words(text).alias("words"))
    found = tokens.select("doc", "words", F.array_intersect("words", _strings(VOCABULARY)).alias("licence_words"))
    # Only files that hold every word of some name or key phrase can match; the others drop their words here.
    phrases = sorted({key for _, _, key in TEMPLATES})
    possible = F.lit(False)
    for phrase in phrases:
        whole = F.lit(True)
        for word in sorted(set(phrase.split()), key=len, reverse=True):
            whole = whole & F.array_contains("licence_words", word)
        possible = possible | whole
    files = materialize(found.select("doc", F.size("words").cast("long").alias("n_words"), "licence_words",
                                     F.when(possible, F.col("words")).otherwise(F.array().cast("array<string>")).alias("words")))

    # At most one row per word of the templates.
    n_files = {r.word: r.n for r in files.select(F.explode("licence_words").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    postings = []
    for n, (_, template, key) in enumerate(TEMPLATES):
        rarest = min(key.split(), key=lambda w: (n_files.get(w, 0), w))
        postings.append((rarest, n, _key_at(template, key) + key.split().index(rarest)))
    rare = sorted({word for word, _, _ in postings})
    index = F.array(*[F.struct(F.lit(word).alias("word"), F.lit(n).alias("template"), F.lit(at).alias("at")) for word, n, at in postings])
    held = F.transform("words", lambda w, i: F.when(w.isin(rare), F.struct(w.alias("word"), i.alias("place"))))
    # Place of the word in the file minus its place in the template: where the template would start.
    starts = F.flatten(F.transform(F.filter(held, lambda p: p.isNotNull()), lambda found: F.transform(
        F.filter(index, lambda p: p.word == found.word), lambda p: F.struct(p.template.alias("template"), (found.place - p.at).alias("start")))))
    some = F.size("words") > 0
    aligned = files.withColumn("starts", F.when(some, starts))

    places = [_found(n, *template) for n, template in enumerate(TEMPLATES)]
    named, noticed = places[:len(NAMES)], places[len(NAMES):]
    return aligned.select(
        "doc", "n_words",
        F.when(some, F.array_sort(F.flatten(F.array(*named)))).otherwise(F.array().cast("array<struct<start:bigint,label:string>>")).alias("named"),
        F.when(some, F.array_sort(F.flatten(F.array(*noticed)))).otherwise(F.array().cast("array<struct<start:bigint,label:string,share:double>>")).alias("noticed"),
    )


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document: its words, the places of licence names (``n_base``,
    ``first_word``, ``last_word``, ``base_labels``), all ``labels`` found, and a
    ``score``: 1 for a name, else the best share of a notice found in place."""
    found = scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    labels = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(x, lambda m: m.label) for x in lists]))), ",")
    starts = F.transform("named", lambda m: m.start)
    return found.select(
        "doc.doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("named").alias("base_labels"), labels("named", "noticed").alias("labels"),
        F.when(F.size("named") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("noticed", lambda m: m.share)), F.lit(0.0))).alias("score"),
    )
