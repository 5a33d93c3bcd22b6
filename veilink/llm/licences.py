"""Licences that texts name or quote, found through a positional index of licence wordings.

A wording counts only where its key phrase stands in full.  The index lists,
of every key phrase, the two words that are rarest in the corpus and where
they stand in the wording.  Each word found at place p of the text and place q
of a wording says that the wording would start at p - q; where both words
agree on the start, the key phrase is verified and the rest of the notice
compared by its pairs of neighbouring words.  A full key phrase always holds
both rare words, so none is missed, however many licences a text has.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink.llm.arrays import let, other_columns
from veilink.sources.storage import stored

_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Licences whose plain mention counts, by the words that name them.
MENTIONS = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
# Public licences.  Label and name, or label, key phrase and opening words of a notice.
WORDINGS = """
mit | mit license | released under the mit license
mit | copy of this software and associated documentation files | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | spdx license identifier mit
apache | apache license | licensed under the apache license version 2 0
apache | apache license version 2 0
apache | apache 2 0
gpl | gnu general public license | this work is licensed under the gnu general public license version 3
gpl | gnu general public license | you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation
gpl | gpl 2 0
gpl | gpl 3 0
lgpl | gnu lesser general public license | under the terms of the gnu lesser general public license as published by the free software foundation
lgpl | gnu lesser general public license
lgpl | gnu library general public license
lgpl | lgpl 2 1
lgpl | lgpl 3 0
agpl | gnu affero general public license | under the terms of the gnu affero general public license as published by the free software foundation
agpl | gnu affero general public license
agpl | agpl 3 0
bsd | redistribution and use in source and binary forms | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd | bsd license
bsd | bsd 2 clause
bsd | bsd 3 clause
isc | permission to use copy modify and or distribute this software | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | permission to use copy modify and distribute this software | permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted
isc | isc license
isc | spdx license identifier isc
mpl | mozilla public license | this source code form is subject to the terms of the mozilla public license v 2 0
mpl | mozilla public license
mpl | mpl 2 0
epl | eclipse public license | this program and the accompanying materials are made available under the terms of the eclipse public license
epl | eclipse public license
epl | epl 2 0
ofl | copy of the font software | permission is hereby granted free of charge to any person obtaining a copy of the font software
ofl | copy of this font software | permission is hereby granted free of charge to any person obtaining a copy of this font software
ofl | sil open font license
zlib | this software is provided as is without any express or implied warranty | this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software
zlib | zlib license
bsl | boost software license
unlicense | unencumbered software released into the public domain | this is free and unencumbered software released into the public domain
unlicense | spdx license identifier unlicense
cc0 | cc0 1 0
cc0 | creative commons zero
cc-by | creative commons attribution 4 0 | this work is licensed under a creative commons attribution 4 0 international license
cc-by | creative commons attribution license
cc-by | creative commons attribution {version}
cc-by | cc by {version}
cc-by-sa | creative commons attribution sharealike | this work is licensed under a creative commons attribution sharealike 4 0 international license
cc-by-sa | creative commons attribution sharealike
cc-by-sa | creative commons attribution share alike
cc-by-sa | cc by sa
cc-by-nc | creative commons attribution noncommercial | this work is licensed under a creative commons attribution noncommercial 4 0 international license
cc-by-nc | creative commons attribution noncommercial
cc-by-nc | creative commons attribution non commercial
cc-by-nc | cc by nc
cc-by-nd | creative commons attribution noderivatives
cc-by-nd | creative commons attribution noderivs
cc-by-nd | cc by nd
""".strip().splitlines()
# What may stand for {version}.
VERSIONS = ["1 0", "2 0", "2 5", "3 0", "4 0"]
# Words that a text may put into a notice, or leave out, on either side of the key phrase.
SLACK = 8
# Share given to a licence that is named without its notice.
NAMED = 0.5


class Wording(NamedTuple):
    label: str
    key: list[str]
    words: list[str]


def known_wordings() -> list[Wording]:
    """The wordings looked for; where a licence is only named, ``words`` is the name itself."""
    lines = dict.fromkeys(line.replace("{version}", v) for line in WORDINGS for v in VERSIONS)
    split = ([part.strip() for part in line.split("|")] for line in lines)
    return [Wording(label, key.split(), (notice or [key])[0].split()) for label, key, *notice in split]


def _literal(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _phrase_starts(words: Column, phrase: list[str]) -> Column:
    """Places (from 0) where the phrase's words stand one after the other."""

    def fits(_: Column, i: Column) -> Column:
        return reduce(and_, (F.get(words, i + k).eqNullSafe(w) for k, w in enumerate(phrase)))

    return F.filter(F.transform(words, lambda w, i: F.when(fits(w, i), i)), lambda i: i.isNotNull())


def _mentions(words: Column) -> Column:
    """``array<struct<start, label>>`` of plain mentions."""

    def of(label: str, phrase: str) -> Column:
        return F.transform(_phrase_starts(words, phrase.split()), lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))

    return F.sort_array(F.concat(*(of(*m) for m in MENTIONS.items())))


def _key_at(wording: Wording) -> int:
    """Place of the key phrase in the wording."""
    key, words = wording.key, wording.words
    return next(i for i in range(len(words)) if words[i : i + len(key)] == key)


def _rarest(wording: Wording, idf: dict[str, float]) -> list[int]:
    """Places in the wording of the two words of its key phrase with the highest IDF."""
    start = _key_at(wording)
    return sorted(range(start, start + len(wording.key)), key=lambda at: -idf[wording.words[at]])[:2]


def _agreed_starts(words: Column, idf: dict[str, float], wordings: list[Wording]) -> Column:
    """``array<struct<wording, start>>`` on which both looked-up words of a wording agree."""
    places: dict[str, list[Column]] = {}
    for n, x in enumerate(wordings):
        for at in _rarest(x, idf):
            places.setdefault(x.words[at], []).append(F.struct(F.lit(n).alias("wording"), F.lit(at).alias("at")))
    postings = F.map_from_arrays(_literal(list(places)), F.array(*(F.array(*p) for p in places.values())))
    hits = F.filter(
        F.transform(words, lambda w, i: F.when(w.isin(*places), F.struct(i.alias("at"), w.alias("word")))),
        lambda h: h.isNotNull(),
    )
    votes = F.flatten(
        F.transform(
            hits,
            lambda h: F.transform(
                F.element_at(postings, h["word"]),
                lambda p: F.struct(p["wording"].alias("wording"), (h["at"] - p["at"]).alias("start")),
            ),
        )
    )
    return let(F.sort_array(votes), lambda v: F.array_distinct(F.filter(v, lambda x, i: x == F.get(v, i + 1))))


def _pairs(words: list[str]) -> list[str]:
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _verified(words: Column, starts: Column, wordings: list[Wording], least: float) -> Column:
    """``array<struct<start, label, share>>`` of wordings whose key phrase is there and whose pairs of neighbouring words mostly are.

    Words put into a notice, or left out, cost only the pairs next to them.
    """
    known = F.array(
        *(
            F.struct(
                F.lit(x.label).alias("label"),
                F.lit(_key_at(x)).alias("key_at"),
                _literal(x.key).alias("key"),
                _literal(_pairs(x.words)).alias("pairs"),
                F.lit(len(x.words)).alias("length"),
                F.lit(x.words == x.key).alias("named"),
            )
            for x in wordings
        )
    )

    def share(wording: Column, start: Column) -> Column:
        first = F.greatest(start - SLACK, F.lit(0))
        near = F.slice(words, first + 1, start + wording["length"] + SLACK - first)
        found = let(near, lambda n: F.transform(n, lambda w, i: F.concat_ws(" ", w, F.get(n, i + 1))))
        return F.size(F.array_intersect(wording["pairs"], found)) / F.size(wording["pairs"])

    def judge(s: Column) -> Column:
        wording = F.get(known, s["wording"])
        there = F.slice(words, F.greatest(s["start"] + wording["key_at"], F.lit(0)) + 1, F.size(wording["key"])) == wording["key"]
        agreed = F.when(wording["named"], NAMED).otherwise(share(wording, s["start"]))
        # A name always counts; a notice only if enough of it is there.
        return F.when(
            there & (wording["named"] | (agreed >= least)),
            F.struct(s["start"].alias("start"), wording["label"].alias("label"), agreed.alias("share")),
        )

    return F.filter(F.transform(starts, judge), lambda x: x.isNotNull())


def scan_licences(docs: DataFrame, text: str = "text", least_share: float = 0.6) -> DataFrame:
    """``docs`` without its text, plus ``n_words``, ``mentions`` and ``wordings``.

    ``mentions`` are plain names of licences (``array<struct<start, label>>``),
    ``wordings`` the known wordings found (``array<struct<start, label, share>>``,
    ``share`` of the notice that is there, one half for a name alone).  Words are counted from 0.  One row per
    input row; a null or empty text has no words and no licence.
    """
    wordings = known_wordings()
    vocabulary = _literal(sorted({w for x in wordings for w in x.words}))
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _BREAK), "")
    rest = other_columns(docs, text, "n_words", "mentions", "wordings")
    rows = docs.select(*rest, words.alias("_words")).withColumn("_terms", F.array_intersect("_words", vocabulary))
    keys = {" ".join(k) for k in ([x.key for x in wordings] + [m.split() for m in MENTIONS.values()])}
    possible = reduce(or_, (F.size(F.array_except(_literal(k.split()), "_terms")) == 0 for k in sorted(keys)))
    rows = rows.withColumns({"n_words": F.size("_words").cast("long"), "_words": F.when(possible, F.col("_words"))})
    # Only texts that hold all words of some key phrase keep their words.
    rows = stored(rows, name="licence_words")

    # One row per word of the index comes to the Spark driver, whatever the corpus.
    counts = {r["term"]: r["count"] for r in rows.select(F.explode("_terms").alias("term")).groupBy("term").count().collect()}
    total = rows.count()
    idf = {w: math.log((1 + total) / (1 + counts.get(w, 0))) for w in sorted({w for x in wordings for w in x.words})}
    starts = _agreed_starts(F.col("_words"), idf, wordings)
    found = (
        rows.withColumn("_starts", F.when(F.col("_words").isNotNull(), starts))
        .withColumn("wordings", _verified(F.col("_words"), F.col("_starts"), wordings, least_share))
        .withColumn("mentions", F.when(F.col("_words").isNotNull(), _mentions(F.col("_words"))))
    )
    return found.withColumns(
        {
            "mentions": F.coalesce("mentions", F.array().cast("array<struct<start:int,label:string>>")),
            "wordings": F.coalesce("wordings", F.array().cast("array<struct<start:int,label:string,share:double>>")),
        }
    ).select(*rest, "n_words", "mentions", "wordings")


def run_licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document: plain mentions, labels of known wordings, and how well the best one agrees.

    A document with a mention but no known wording scores one half.
    """
    found = scan_licences(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    starts = F.transform("mentions", lambda m: m["start"].cast("long"))
    base = F.transform("mentions", lambda m: m["label"])
    labels = F.concat(base, F.transform("wordings", lambda w: w["label"]))
    best = F.array_max(F.transform("wordings", lambda w: w["share"]))

    def listed(names: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(names)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(labels).alias("labels"),
        F.coalesce(best, F.when(F.size("mentions") > 0, 0.5), F.lit(0.0)).alias("score"),
    )
