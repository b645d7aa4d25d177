import random
import textwrap

import pytest

from roadwatch.llm.licences import FULL_TEXTS, LicenceModel, full_paragraphs, licence_notices


def test_finds_notices_and_nothing_else(spark):
    rng = random.Random(3)  # ordinary text made up for the test
    words = "the of version under this work file general to use and is in source for free".split()
    plain = [" ".join(rng.choices(words + ["blue", "river", "stone", "walks"], k=12))
             for _ in range(400)]
    notices = {"Licensed under the Apache License, version 2.0": "Apache-2.0",
               "released under the MIT license": "MIT",
               "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
               "This program is licensed under the GNU General Public License, version 3.": "GPL"}
    rows = [(i, p, "x") for i, p in enumerate(plain)]
    rows += [(1000 + i, f"{plain[i]}\n{n}\n\n{plain[i + 1]}", None) for i, n in enumerate(notices)]
    rows += [(None, "Released under the MIT License.", "x")] * 2
    rows += [(2000, None, "x"), (2001, "", "x"), (2002, "license", "x"), (2003, "x " * 50_000, "x")]
    found = licence_notices(spark.createDataFrame(rows, "doc_id bigint, text string, family string"))
    got = sorted(((r.doc_id, r.paragraph, r.family) for r in found.collect()), key=repr)
    assert got == sorted([(1000 + i, 1, f) for i, f in enumerate(notices.values())]
                         + [(None, 0, "MIT")] * 2, key=repr)


def test_finds_full_texts_and_notices_beside_names_years_and_links(spark):
    rng = random.Random(4)  # ordinary text, names and links made up for the test
    words = "the of a to and is in on under this work river stone walks blue house old".split()
    plain = [" ".join(rng.choices(words, k=15)) for _ in range(400)]
    beside = {
        "Copyright (c) 2020 Example Corp. All rights reserved.": "Proprietary",
        "Blue River 2.1 by Jo Doe is released under the MIT License, see https://example.org/mit": "MIT",
        "(c) 2019-2021 Jo Doe, licensed under CC BY-SA 4.0. https://example.org/by-sa": "CC-BY-SA",
        "Copyright 2020 Example Corp. Licensed under the Apache License, Version 2.0 (the \"License\"); "
        "you may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at http://www.apache.org/licenses/LICENSE-2.0": "Apache-2.0"}
    lines = [*beside.items(), *((p, f) for f in FULL_TEXTS for p in full_paragraphs(f)
                                if len(p.split()) >= 20)]
    rows = list(enumerate([p for p, _ in lines] + plain))
    found = {r.doc_id: r.family for r in
             licence_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {i: family for i, (_, family) in enumerate(lines)}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert licence_notices(none).collect() == []


@pytest.fixture(scope="module")
def model():
    rng = random.Random(6)  # ordinary text made up for the test
    words = "the of a to and is in on under this work public version software general river stone".split()
    return LicenceModel([" ".join(rng.choices(words, k=14)) for _ in range(600)]
                        + ["The council gave permission to build under the old licence of the city."] * 4)


@pytest.mark.parametrize("name, family", [
    ("GNU Affero General Public License, version 3", "AGPL"),
    ("GNU Lesser General Public License, version 2.1", "LGPL"),
    ("GNU General Public License, version 2", "GPL"),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0", "CC-BY-NC-SA"),
    ("Creative Commons Attribution-NoDerivatives 4.0", "CC-BY-ND"),
    ("Creative Commons Attribution 4.0", "CC-BY"),
    ("CC BY-NC-SA 4.0", "CC-BY-NC-SA"), ("CC BY-NC-ND 4.0", "CC-BY-NC-ND"), ("CC BY-NC 4.0", "CC-BY-NC"),
    ("Mozilla Public License 2.0", "MPL"), ("Eclipse Public License 2.0", "EPL"), ("CC0 1.0", "CC0")])
def test_names_the_right_licence(model, name, family):
    article = "" if name.startswith("CC") else "a " if name.startswith("Creative") else "the "
    for notice in (name, f"Licensed under {article}{name}.", f"This work is licensed under {article}{name}.",
                   f"(c) 2021 Jo Doe, licensed under {article}{name}, see https://example.org/x"):
        found = model.identify(notice)
        assert found and found[0] == family, (notice, found)


def test_ordinary_lines_about_licences_are_no_notices(model):
    for line in ("He lost his driving licence on the way home from the river.",
                 "The council gave permission to build a house on the old road.",
                 "We compare the GNU General Public License with other texts in chapter two."):
        assert model.identify(line) is None


@pytest.mark.parametrize("family", FULL_TEXTS)
def test_wrapped_paragraphs_are_found_whole(model, family):
    paragraphs = [p for p in full_paragraphs(family) if len(p.split()) >= 20]
    text = "The river is old.\n\n" + "\n\n".join(textwrap.fill(p, 72) for p in paragraphs)
    found = list(model.find(text))
    assert [(f[0], " ".join(notice.split())) for _, f, notice in found] == [(family, p) for p in paragraphs]
