"""License notices in texts, retrieved by MinHash and verified by shingles.

Texts and notices are cut into overlapping windows of five words, that is
three shingles of three words. A window's band key is the smallest of its
shingle hashes under the band's order. A notice left as it is has all its
windows in the text, which collide with certainty; where a word has changed,
each window around it still collides with a chance of at least 1 - (1/2) **
BANDS, and the others are untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsfold.llm.staging import stage, words_of

BANDS = 2
#: Shingles of a window.
WINDOW = 3

#: Words that tell licenses of one family apart, besides numbers.
TELLING = ("affero", "lesser", "library", "nc", "nd", "noncommercial", "noderivatives", "sa", "sharealike")

_AS_IS = "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_2 = f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_BSD_3 = f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_BSD_END = " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
_MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"


def _gnu(name: str, version: str) -> list[str]:
    """The short notice of a GNU license, and the header that its text recommends."""
    header = f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation"
    return [f"licensed under the GNU {name}, version {version}", f"under the terms of the GNU {name}, version {version}", f"version {version} of the GNU {name}", f"{header}; either version {version} of the License, or (at your option) any later version", f"{header}, version {version}"]


def _creative(variant: str, name: str) -> dict[str, list[str]]:
    """Notices of all versions of a Creative Commons license, by SPDX identifier."""
    ports = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
    return {f"CC-{variant}-{v}": [f"Licensed under CC {variant} {v}", f"licensed under a Creative Commons {name} {v} {port} License"] for v, port in ports.items()}


def _plain(name: str) -> list[str]:
    """Usual ways to put a text under a license that has one version, or whose name states it."""
    return [f"{verb} under the {name}" for verb in ("Released", "Licensed", "Distributed", "Available")] + [f"under the terms of the {name}"]


#: Public license notices as they stand in texts, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [*_plain("Apache License, Version 2.0"), "you may not use this file except in compliance with the License. You may obtain a copy of the License at", "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "BSD-2-Clause": [_BSD, _BSD_2, _BSD_2 + _BSD_END],
    "BSD-3-Clause": [_BSD, _BSD_3, _BSD_3 + _BSD_END],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal", "has waived all copyright and related or neighboring rights to", "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights"],
    **_creative("BY", "Attribution"),
    **_creative("BY-NC", "Attribution-NonCommercial"),
    **_creative("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    **_creative("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    **_creative("BY-ND", "Attribution-NoDerivatives"),
    **_creative("BY-SA", "Attribution-ShareAlike"),
    "BSL-1.0": [*_plain("Boost Software License, Version 1.0"), "Boost Software License - Version 1.0 - August 17th, 2003", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"],
    "GPL-1.0": _gnu("General Public License", "1"),
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": [*_gnu("Lesser General Public License", "3"), "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License"],
    "EPL-1.0": ["made available under the terms of the Eclipse Public License v1.0"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0", "made available under the terms of the Eclipse Public License v2.0", "made available under the terms of the Eclipse Public License v. 2.0"],
    "ISC": [_ISC, f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies. {_AS_IS}"],
    "MIT": [*_plain("MIT License"), _MIT],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/ Software distributed under the License is distributed on an \"AS IS\" basis, WITHOUT WARRANTY OF ANY KIND, either express or implied."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."],
    "Unlicense": ["This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"],
}


def _with_shingles(rows: DataFrame) -> DataFrame:
    """``rows`` with ``shingles``, the hashes of all runs of three words, in place of ``text``."""
    words = rows.withColumn("words", words_of(F.col("text"))).drop("text")
    starts = F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0)))
    run = lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
    return words.withColumn("shingles", F.transform(starts, run)).drop("words")


def _telling_runs(templates: DataFrame) -> DataFrame:
    """``templates`` with ``telling``: for each number or word of TELLING, the hashes of the runs that hold it."""
    places = F.filter(F.sequence(F.lit(0), F.size("all") - 1), lambda i: F.get("all", i).rlike("^[0-9]+$") | F.get("all", i).isin(*TELLING))
    runs = lambda i: F.slice("shingles", F.greatest(i - 1, F.lit(1)), F.least(i, F.lit(2)) + 1)
    return templates.withColumn("telling", F.transform(places, runs)).drop("all")


def _band_keys(band: int) -> Column:
    """The smallest shingle hash of every window, in the order of a band."""
    mask = F.lit(band * 0x5DEECE66D2B79F3B % 2**63)
    at = lambda i: F.get("shingles", i).bitwiseXOR(mask)
    return F.transform("shingles", lambda x, i: F.least(x.bitwiseXOR(mask), *[at(i + k) for k in range(1, WINDOW)]))


def _stated(docs: DataFrame) -> DataFrame:
    """Licenses that SPDX-License-Identifier lines name, one row for each name in each line."""
    one = r"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
    line = rf"SPDX-License-Identifier:[ \t]*({one}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{one})*)"
    parts = F.split("text", "(?=SPDX-License-Identifier:)")
    lines = docs.filter(F.col("text").contains("SPDX-License-Identifier:")).select("doc_id", parts.alias("parts"), F.posexplode(parts).alias("i", "part"))
    before = F.size(words_of(F.array_join(F.slice("parts", F.lit(1), F.col("i")), " ")))
    # What follows WITH is an exception to a license, not a license.
    names = F.split(F.regexp_replace(F.regexp_replace(F.regexp_extract("part", line, 1), r"[ \t]+WITH[ \t]+[^ \t]+", ""), r"[()]|[.:]+$", ""), r"[ \t]+(?:AND|OR)[ \t]+")
    named = lines.select("doc_id", F.explode(names).alias("license"), F.lit(-1).alias("notice"), F.lit(1.0).alias("containment"), before.alias("first_word"))
    return named.filter("license <> ''")


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, percent: int = 80) -> DataFrame:
    """License notices in the rows of ``docs(doc_id, text, ...)``.

    Returns a row for each row of ``docs`` and notice found in it: ``doc_id,
    license, notice, containment, first_word``. A notice is found where at
    least ``percent`` % of its shingles lie within a stretch of text of about
    its length, and the numbers and words of TELLING in it stand there too.
    Where notices of several licenses are found in one stretch, those stay
    that have the most shingles there after taking off the missing ones, and
    all of them if a text does not tell them apart. ``notice`` is its place in the license's list, and
    ``first_word`` the place where the best such stretch starts to agree, the first of equals.
    A license named in an SPDX-License-Identifier line has a row with the name
    as it stands there and the ``notice`` -1.
    ``notices`` maps licenses to texts of five words or more, and travels with
    the plan. Rows with null or empty texts have no result; repeated rows give
    repeated results. Other columns are not read.
    """
    spark = docs.sparkSession
    listed = [(name, i, text) for name, texts in (notices or NOTICES).items() for i, text in enumerate(texts)]
    templates = spark.createDataFrame(listed, "license string, notice int, text string")
    templates = _telling_runs(_with_shingles(templates.withColumn("all", words_of(F.col("text")))))
    bands = range(BANDS)
    keyed = templates.withColumns({f"keys{b}": _band_keys(b) for b in bands}).withColumn("complete", F.greatest(F.lit(1), F.size("shingles") - WINDOW + 1))
    windows = [keyed.select("license", "notice", "shingles", "telling", F.posexplode(F.slice(f"keys{b}", F.lit(1), F.col("complete"))).alias("offset", "key")) for b in bands]
    # One literal, however many keys.
    known = [F.split(F.lit(",".join(str(r.key) for r in w.select("key").distinct().collect())), ",").cast("array<bigint>") for w in windows]

    # Numbering the rows in this step also keeps the filter below from being moved, and its arrays from being built anew for each word.
    texts = _with_shingles(docs.select("doc_id", "text")).withColumns({"row": F.monotonically_increasing_id(), **{f"keys{b}": _band_keys(b) for b in bands}})
    likely = F.lit(False)
    for b in bands:
        likely = likely | F.arrays_overlap(f"keys{b}", known[b])
    texts = stage(texts.filter(likely), "texts-with-notices")

    wanted = F.col("template")
    spare = F.ceil(F.size(wanted) * (100 - percent) / 100).cast("int")
    found = None
    for b in bands:
        hits = texts.select("row", "doc_id", "shingles", F.posexplode(f"keys{b}").alias("position", "key"))
        # As bounded as the notices that the caller gives; the texts' arrays stay where they are.
        hits = hits.join(F.broadcast(windows[b].withColumnRenamed("shingles", "template")), "key")
        start = F.greatest(F.lit(0), F.col("position") - F.col("offset") - spare)
        stretch = F.slice("shingles", start + 1, F.size(wanted) + 2 * spare)
        share = F.size(F.array_intersect(wanted, stretch)) / F.size(F.array_distinct(wanted))
        first = start + F.array_position(stretch, F.get(F.array_intersect(stretch, wanted), F.lit(0))) - 1
        told = F.forall("telling", lambda runs: F.arrays_overlap(runs, stretch))
        rows = hits.filter(told).select("row", "doc_id", "license", "notice", F.size(wanted).alias("size"), share.alias("containment"), first.alias("first_word"))
        found = rows if found is None else found.unionByName(rows)
    best = F.max(F.struct("containment", (-F.col("first_word")).alias("place"))).alias("best")
    found = found.filter(F.col("containment") * 100 >= percent).groupBy("row", "doc_id", "license", "notice", "size").agg(best)
    first = -F.col("best.place")
    match = F.struct("license", "notice", "best.containment", first.alias("first_word"), (first + F.col("size")).alias("end"), (F.col("size") * (2 * F.col("best.containment") - 1)).alias("weight"))
    # As bounded as the notices: each has one place in a row.
    rows = found.groupBy("row", "doc_id").agg(F.collect_list(match).alias("all"))
    beats = lambda y, x: (y["license"] != x["license"]) & (y["weight"] > x["weight"]) & (y["first_word"] < x["end"]) & (x["first_word"] < y["end"])
    left = F.filter("all", lambda x: ~F.exists("all", lambda y: beats(y, x)))
    found = rows.select("doc_id", F.explode(left).alias("x")).select("doc_id", "x.license", "x.notice", "x.containment", "x.first_word")
    return found.unionByName(_stated(docs))
