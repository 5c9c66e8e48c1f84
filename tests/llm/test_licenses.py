"""License notices that differ in few words."""

from __future__ import annotations

import random
import re

from newsfold.llm.licenses import NOTICES, TELLING, find_licenses


def _licenses(spark, texts: list[str]) -> list[list[str]]:
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    return [sorted({r.license for r in found if r.doc_id == i}) for i in range(len(texts))]


def test_versions_and_variants_are_told_apart(spark):
    gpl = "This work is licensed under the GNU General Public License, version"
    cc = "It is licensed under a Creative Commons"
    texts = [f"{gpl} 2.", f"{gpl} 3.", f"{gpl} 9.", f"{gpl} 2. Parts: {gpl} 3.", f"{cc} Attribution 4.0 International License", f"{cc} Attribution-NonCommercial 4.0 International License"]
    assert _licenses(spark, texts) == [["GPL-2.0"], ["GPL-3.0"], [], ["GPL-2.0", "GPL-3.0"], ["CC-BY-4.0"], ["CC-BY-NC-4.0"]]


def test_headers_texts_and_identifier_lines(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
    third = " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    expected = {
        gnu.format("General Public License", 3): ["GPL-3.0"],
        gnu.format("General Public License", 2): ["GPL-2.0"],
        gnu.format("Lesser General Public License", "2.1"): ["LGPL-2.1"],
        gnu.format("Affero General Public License", 3): ["AGPL-3.0"],
        bsd: ["BSD-2-Clause"],
        bsd + third: ["BSD-3-Clause"],
        "// SPDX-License-Identifier: (EPL-2.0 OR GPL-2.0-only WITH Classpath-exception-2.0)\nint x;": ["EPL-2.0", "GPL-2.0-only"],
        "# SPDX-License-Identifier: Zlib": ["Zlib"],
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, in any form.": ["Unlicense"],
    }
    assert _licenses(spark, list(expected)) == list(expected.values())


def test_ways_to_name_a_license(spark):
    expected = {
        "It is distributed under the terms of the MIT license.": ["MIT"],
        "Text licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": ["CC-BY-NC-SA-4.0"],
        "Photo: licensed under CC BY-ND 4.0": ["CC-BY-ND-4.0"],
        "Photo: licensed under CC BY-ND 3.0": ["CC-BY-ND-3.0"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "Use it under the terms of the GNU General Public License version 2 only": ["GPL-2.0"],
        "These are the terms of the lease, and the general public may read them.": [],
    }
    assert _licenses(spark, list(expected)) == list(expected.values())


def test_notices_with_a_changed_word_are_found_as_by_a_full_scan(spark):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    runs = lambda w: {tuple(w[i : i + 3]) for i in range(len(w) - 2)}
    rng, texts, names = random.Random(5), [], []
    filler = [f"filler{i}" for i in range(50)]
    for name, notices in NOTICES.items():
        for notice in map(words, notices):
            free = [i for i, word in enumerate(notice) if word not in TELLING and not word.isdigit()]
            for place in rng.sample(free, min(3, len(free))):
                changed = [*notice[:place], "changed", *notice[place + 1 :]]
                if len(runs(changed) & runs(notice)) >= 0.8 * len(runs(notice)):
                    texts.append(" ".join([*rng.choices(filler, k=30), *changed, *rng.choices(filler, k=30)]))
                    names.append(name)
    found = _licenses(spark, texts)
    assert len(texts) > 80 and sum(name in own for name, own in zip(names, found)) >= 0.9 * len(texts)
