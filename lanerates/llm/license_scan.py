"""Finding licence notices in documents.

Texts and notices are both cut into overlapping windows of word pairs.  Of each
window, several independent minimum hashes are kept, and a notice is looked up
when any of them agrees with one of its own windows.  Notices are windowed at
every offset, so a long one is met by an equal window; the shortest, of two word
pairs, makes up half of a window, and with ten hashes it is missed with a
probability of 1 in 1,000.  What is found is then verified exactly: the share of
the notice's word pairs that occur around the window, and the words that tell it
from the notices of related licences, which must all be there in order.  Where
the telling words of one notice lie within those of another, as "GPL-3.0" within
"GPL-3.0-or-later", only the longer one counts.

All of it is built-in Spark functions.  Words are runs of letters and digits,
without regard to case, so punctuation and line breaks in a notice don't matter.

Defined cases: null and empty texts hold no notice; repeated notices in a
document are reported once, at their first place; repeated documents are
reported as one; empty tables give no rows; other columns are not read.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanerates.operators.lookup import join_lookup
from lanerates.session import cut_lineage
from lanerates.sources.tables import read_table

#: Licence identifiers and the notices by which texts refer to them.  The words in
#: brackets tell a notice from those of related licences and must stand there as they are.
NOTICES = [
    ("Apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    ("MIT", "Released under the [MIT License]"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of [this software and associated documentation files]"),
    ("GPL-3.0", "This work is licensed under the [GNU General Public License, version 3]"),
    ("GPL-3.0-or-later", "under the terms of the [GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or] (at your option) any later version"),
    ("BSD-3-Clause", "in the documentation and/or other materials provided with the [distribution. 3. Neither the name of]"),
    ("BSD-3-Clause", "in the documentation and/or other materials provided with the [distribution. Neither the name of]"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"),
    ("CC-BY-4.0", "This work is licensed under a [Creative Commons Attribution 4.0] International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a [Creative Commons Attribution ShareAlike 4.0] International License"),
    ("CC-BY-NC-4.0", "Licensed under [CC BY-NC 4.0]"),
]
NOTICES += [
    ("Apache-2.0", "[Apache License Version 2.0, January 2004]"),
    ("BSD-2-Clause", "in the documentation and/or other materials provided with the [distribution. THIS SOFTWARE IS PROVIDED BY]"),
    ("BSD-4-Clause", "[All advertising materials mentioning features or use of this software must display the following acknowledgement]"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby [granted, provided that] the above copyright notice"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby [granted. THE SOFTWARE IS PROVIDED]"),
    ("MPL-1.1", "The contents of this file are subject to the [Mozilla Public License Version 1.1]"),
    ("MPL-2.0", "[Mozilla Public License Version 2.0 1. Definitions]"),
    ("EPL-2.0", "made available under the terms of the [Eclipse Public License 2.0]"),
    ("BSL-1.0", "Distributed under the [Boost Software License, Version 1.0]"),
    ("Unlicense", "This is [free and unencumbered software released into the public domain]"),
    ("CC0-1.0", "[Creative Commons Legal Code CC0 1.0 Universal]"),
    ("GPL-2.0", "[GNU General Public License Version 2, June 1991]"),
    ("GPL-3.0", "[GNU General Public License Version 3, 29 June 2007]"),
    ("LGPL-2.1", "[GNU Lesser General Public License Version 2.1, February 1999]"),
    ("LGPL-3.0", "[GNU Lesser General Public License Version 3, 29 June 2007]"),
    ("AGPL-3.0", "[GNU Affero General Public License Version 3, 19 November 2007]"),
]
for _name, _title, _version in [("GPL-2.0", "GNU General", "2"), ("LGPL-2.1", "GNU Lesser General", "2.1"),
                                ("LGPL-3.0", "GNU Lesser General", "3"), ("AGPL-3.0", "GNU Affero General", "3")]:
    NOTICES += [
        (_name, f"This work is licensed under the [{_title} Public License, version {_version}]"),
        (f"{_name}-or-later", f"under the terms of the [{_title} Public License as published by the Free Software Foundation, "
                              f"either version {_version} of the License, or] (at your option) any later version"),
    ]
for _short, _long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    NOTICES += [(f"CC-{_short}-4.0", f"This work is licensed under a [Creative Commons {_long} 4.0] International License"),
                (f"CC-{_short}-4.0", f"Licensed under [CC {_short} 4.0]")]

#: Names under which texts mention a licence.
EVERYDAY_NAMES = [
    ("MIT", ["MIT License", "MIT Licence"]),
    ("Apache-2.0", ["Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache Software License 2.0"]),
    ("GPL-2.0", ["GPLv2", "GPL v2", "GNU GPL v2", "GNU GPL version 2", "GNU General Public License v2", "GNU General Public License v2.0"]),
    ("GPL-3.0", ["GPLv3", "GPL v3", "GNU GPL v3", "GNU GPL version 3", "GNU General Public License v3", "GNU General Public License v3.0"]),
    ("LGPL-2.1", ["LGPLv2.1", "LGPL v2.1", "GNU Lesser General Public License v2.1"]),
    ("LGPL-3.0", ["LGPLv3", "LGPL v3", "GNU Lesser General Public License v3", "GNU Lesser General Public License v3.0"]),
    ("AGPL-3.0", ["AGPLv3", "AGPL v3", "GNU Affero General Public License v3", "GNU Affero General Public License v3.0"]),
    ("BSD-2-Clause", ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"]),
    ("BSD-3-Clause", ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"]),
    ("MPL-2.0", ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"]),
    ("ISC", ["ISC License"]),
    ("Unlicense", ["Unlicense"]),
    ("CC0-1.0", ["CC0 1.0 Universal"]),
]
#: Identifiers that follow "SPDX-License-Identifier:".
TAGS = ["MIT", "MIT-0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-3-Clause-Clear", "BSD-4-Clause", "0BSD", "ISC", "MPL-1.1", "MPL-2.0", "EPL-2.0", "BSL-1.0",
        "Unlicense", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC-BY-ND-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0",
        *(f"{name}{later}" for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for later in ("", "-or-later"))]


def mentions(name: str) -> list[str]:
    """The phrases by which a text refers to a licence called ``name``; a short name alone could mean anything."""
    words = len(re.findall(r"\w+", name))
    if words > 2:
        return [f"[{name}]"]
    before = ["the", "licensed under", "released under"] if words == 2 else [
        "under the", "licensed under", "released under", "distributed under", "available under", "published under"]
    return [f"[{start} {name}]" for start in before]


NOTICES += [(license, phrase) for license, names in EVERYDAY_NAMES for name in names for phrase in mentions(name)]
NOTICES += [(tag, f"[SPDX-License-Identifier: {tag}]") for tag in TAGS]

#: Word pairs in a window, and from one window of a text to the next.
WINDOW = 4
STRIDE = 2
#: Minimum hashes of a window; one that agrees is enough to look closer.
BANDS = 10
#: Least share of a notice's word pairs that must be there.
MIN_CONTAINMENT = 0.8


def pairs_of(text: str | Column) -> Column:
    """Hashes of all pairs of neighbouring words, in order."""
    words = F.split(F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))), r"[^\p{L}\p{N}]+")
    hashes = F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))
    return F.flatten(F.transform(F.array(hashes), lambda h: F.transform(h, lambda word, at: F.xxhash64(word, F.get(h, at + 1)))))


def _bands(table: DataFrame, last: Column, stride: int, *keep: str) -> DataFrame:
    """(keep, at, band): the minimum hashes of the windows of ``pairs`` that begin at 0 to ``last``, each tagged with its number.

    Short windows repeat their first pair, which changes no minimum.
    """
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(stride)))
    windows = F.transform(starts, lambda at: F.struct(at.alias("at"), *(
        F.coalesce(F.get("pairs", at + k), F.get("pairs", at)).alias(f"p{k}") for k in range(WINDOW))))
    minima = [F.least(*(F.xxhash64(F.lit(seed), f"p{k}") if seed else F.col(f"p{k}") for k in range(WINDOW))) for seed in range(BANDS)]
    return table.select(*keep, F.inline(windows)).select(
        *keep, "at", F.explode(F.array(*(F.shiftleft(m, 4).bitwiseOR(F.lit(seed)) for seed, m in enumerate(minima)))).alias("band"))


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """Notices with their number, word-pair hashes and those of each bracketed phrase (``telling``)."""
    rows = [(k, name, text, re.findall(r"\[(.*?)\]", text)) for k, (name, text) in enumerate(notices)]
    listed = spark.createDataFrame(rows, "notice int, license string, notice_text string, phrases array<string>")
    telling = F.transform("phrases", lambda phrase: _whole(pairs_of(phrase)))
    return listed.select("notice", "license", _whole(pairs_of("notice_text")).alias("pairs"), telling.alias("telling"))


def _whole(pairs: str | Column) -> Column:
    """A pair array without that of the last word, which has no neighbour."""
    return F.slice(pairs, F.lit(1), F.size(pairs) - 1)


def _places(phrase: Column, pairs: Column) -> Column:
    """Where in ``pairs`` (from 0) those of ``phrase`` stand one after the other."""
    return F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), lambda at: F.slice(pairs, at + 1, F.size(phrase)) == phrase)


def scan(documents: DataFrame, notices: list[tuple[str, str]] | None = None, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Licences that each document (doc_id, text) mentions.

    Every notice has a telling phrase in brackets.  Columns: doc_id;
    ``license``; ``containment``, the greatest share of a notice's word pairs
    found; and ``first_word``, the first place (from 0) of a telling phrase.
    """
    known = notice_table(documents.sparkSession, notices or NOTICES)
    texts = documents.select("doc_id", "text")
    bands = _bands(texts.select("doc_id", pairs_of("text").alias("pairs")), F.size("pairs") - 2, STRIDE, "doc_id")
    keys = (_bands(known.withColumn("reach", F.size("pairs") + WINDOW), F.greatest(F.size("pairs") - WINDOW, F.lit(0)), 1, "notice", "reach")
            .select("notice", "reach", "band").distinct())
    found = cut_lineage(bands.join(F.broadcast(keys), "band").select("doc_id", "at", "notice", "reach").distinct())
    near = found.groupBy("doc_id").agg(F.collect_set(F.struct("at", "notice", "reach")).alias("found"))

    # Only ids may be broadcast; a text's places have no size bound and meet it in a shuffle.
    some = join_lookup(texts, found.select("doc_id").distinct(), "doc_id", "left_semi")
    looked = some.join(near, "doc_id").select("doc_id", pairs_of("text").alias("pairs"), "found")
    # The notice may begin before the window and end after it, by its own length at most.
    cut = F.transform("found", lambda place: F.struct(
        place["notice"].alias("notice"), F.greatest(place["at"] - place["reach"], F.lit(0)).alias("from"),
        F.slice("pairs", F.greatest(place["at"] - place["reach"], F.lit(0)) + 1, 2 * place["reach"]).alias("around")))
    hits = looked.select("doc_id", F.inline(cut)).join(
        F.broadcast(known.select("notice", "license", "telling", F.array_distinct("pairs").alias("wanted"))), "notice")
    share = F.size(F.array_intersect("wanted", "around")) / F.size("wanted")
    told = (hits.withColumn("containment", share).where(F.col("containment") >= min_containment)
            .where(F.forall("telling", lambda phrase: F.size(_places(phrase, F.col("around"))) > 0))
            .select("doc_id", "license", "containment", "from", F.size(F.get("telling", F.lit(0))).alias("length"),
                    F.explode(_places(F.get("telling", F.lit(0)), F.col("around"))).alias("place"))
            .select("doc_id", "license", "containment", (F.col("from") + F.col("place")).alias("start"), "length"))

    phrases = (told.groupBy("doc_id", "start", "length", "license").agg(F.max("containment").alias("containment"))
               .groupBy("doc_id", "start", "length").agg(F.collect_list(F.struct("license", "containment")).alias("named")))
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    return (phrases.withColumn("covered", F.coalesce(F.max(end).over(before) >= end, F.lit(False))).where(~F.col("covered"))
            .select("doc_id", "start", F.inline("named"))
            .groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("start").cast("long").alias("first_word")))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences mentioned in the documents table."""
    return scan(read_table(spark, folder, "documents"))
