"""Licence search against exact containment at every place of a text."""

from __future__ import annotations

import random
import re

from panelchurn.llm.license_scan import SHARE, SHINGLE, anchor_words, find_licenses, marks_pattern, template_words
from panelchurn.llm.license_templates import NOTICES
from tests.llm.conftest import sentence


def shingles(words):
    return {tuple(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)}


def test_no_match_can_lack_all_anchors():
    templates = [template_words(n) for _, n in NOTICES]
    for words, anchors in zip(templates, anchor_words(templates)):
        every = shingles(words)
        assert len({s for s in every if not set(s) & anchors}) < SHARE * len(every)


def test_finds_whole_and_edited_notices(spark):
    rng = random.Random(1)
    rows, want = [], set()
    for i in range(120):
        license, notice = NOTICES[i % len(NOTICES)]
        words = notice.split()
        if i % 3 == 1 and len(words) > 40:
            words[rng.randrange(len(words))] = "altered"
        if i % 3 == 2:
            words = words[: len(words) // 2]
        text = f"{sentence(rng, rng.randint(0, 60))}\n{' '.join(words).upper()} {sentence(rng, 30)}"
        rows.append((i, text, "x"))
        for name, other in NOTICES:
            own = shingles(template_words(other))
            marked = re.search(marks_pattern(name), " ".join(template_words(text)))
            if marked and len(own & shingles(template_words(text))) >= SHARE * len(own):
                want.add((i, name))
    rows += [(500, None, "x"), (501, "", "x"), (502, "license", "x"), (503, "the license of the license", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    found = find_licenses(docs)
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    got = found.collect()
    assert {(r.doc_id, r.license) for r in got} == want
    assert len(got) == len(want) > 70
    assert all(SHARE <= r.share <= 1 for r in got)


def test_place_of_a_notice_and_empty_table(spark, no_docs):
    docs = spark.createDataFrame([(1, "one two three. Released under the MIT License. Four"), (None, "Licensed under CC BY-NC 4.0")],
                                 "doc_id long, text string")
    got = {(r.doc_id, r.license, r.share, r.first_word) for r in find_licenses(docs).collect()}
    assert got == {(1, "MIT", 1.0, 3), (None, "CC-BY-NC-4.0", 1.0, 0)}
    assert find_licenses(no_docs).count() == 0


GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General
    Public License as published by the Free Software Foundation; either version {} of the License, or (at your option)
    any later version."""


def licenses(spark, texts: list[str]) -> list[set[str]]:
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [{r.license for r in found if r.doc_id == i} for i in range(len(texts))]


def test_each_notice_yields_its_own_licence_only(spark):
    texts = [f"Some words before it. {notice} Some words after it." for _, notice in NOTICES]
    assert licenses(spark, texts) == [{license} for license, _ in NOTICES]


def test_relatives_of_a_licence_are_not_taken_for_it(spark):
    got = licenses(spark, [
        GNU_HEADER.format("", 3), GNU_HEADER.format("", 2), GNU_HEADER.format("Affero ", 3), GNU_HEADER.format("Lesser ", 3),
        "This work is licensed under the GNU General Public License, version 3 or later.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.",
    ])
    assert got[0] == {"GPL-3.0-or-later"}
    assert not set().union(*got[1:4]) & {"GPL-2.0", "GPL-3.0", "GPL-3.0-or-later"}
    assert not got[4] & {"GPL-2.0", "GPL-3.0"}
    assert got[5] == set()


def test_members_of_a_family_are_named(spark):
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: {} Redistributions of source code must retain the above copyright notice, this list
        of conditions and the following disclaimer. {} Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"."""
    third = """Neither the name of the University nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission."""
    assert licenses(spark, [
        bsd.format("*", "*", ""), bsd.format("1.", "2.", ""), bsd.format("*", "*", third), bsd.format("1.", "2.", f"3. {third}"),
        GNU_HEADER.format("", 2), GNU_HEADER.format("Affero ", 3), GNU_HEADER.format("Lesser ", 3), GNU_HEADER.format("Lesser ", 2.1),
    ]) == [
        {"BSD-2-Clause"}, {"BSD-2-Clause"}, {"BSD-3-Clause"}, {"BSD-3-Clause"},
        {"GPL-2.0-or-later"}, {"AGPL-3.0-or-later"}, {"LGPL-3.0-or-later"}, {"LGPL-2.1-or-later"},
    ]
