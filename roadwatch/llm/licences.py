"""Find licence notices paragraph by paragraph with a trained classifier.

A logistic regression over word n-grams tells licence families apart from each
other and from ordinary text.  It learns from notices of each family and
from paragraphs of the corpus itself.  A bound on the probability, chosen on
held-out ordinary paragraphs, keeps unknown text unknown, and a predicted
family counts only if its notices share most of the paragraph's words, or if one
of its notices stands whole in the paragraph, beside names, years or links.
"""

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import id_and_text, read_table

# Usual wording of licence notices, by SPDX family.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the Apache License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This software is licensed under the MIT license.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Licensed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ],
    "MPL": [
        "Licensed under the Mozilla Public License 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0/.",
    ],
    "EPL": [
        "Licensed under the Eclipse Public License 2.0.",
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ],
    "CC0": [
        "Licensed under CC0 1.0.",
        "Dedicated to the public domain under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work.",
    ],
    "Proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced or distributed without prior permission.",
    ],
}
GNU = {"GPL": "General Public License", "LGPL": "Lesser General Public License",
       "AGPL": "Affero General Public License"}
for family, name in GNU.items():
    NOTICES[family] = [
        f"This work is licensed under the GNU {name}, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the GNU {name} as published by the Free Software Foundation.",
        f"Distributed under the GNU {family} v2 or later.",
        f"Licensed under the GNU {name}.",
    ]
CREATIVE_COMMONS = {
    "CC-BY": "Attribution", "CC-BY-SA": "Attribution-ShareAlike", "CC-BY-ND": "Attribution-NoDerivatives",
    "CC-BY-NC": "Attribution-NonCommercial", "CC-BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for family, name in CREATIVE_COMMONS.items():
    NOTICES[family] = [
        f"Licensed under {family.replace('-', ' ', 1)}.",
        f"Licensed under {family.replace('-', ' ', 1)} 4.0.",
        f"Licensed under a Creative Commons {name} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    ]
# Names that are a notice when a line holds nothing else, but not within a sentence.
NAMES = {"Apache-2.0": ["Apache License, Version 2.0"], "MIT": ["The MIT License"],
         "BSD": ["BSD 3-Clause License"], "MPL": ["Mozilla Public License 2.0"],
         "EPL": ["Eclipse Public License 2.0"], "CC0": ["CC0 1.0", "CC0 1.0 Universal"],
         **{family: [f"GNU {name}", *(f"GNU {name}, version {v}" for v in ("2", "2.1", "3"))]
            for family, name in GNU.items()},
         **{family: [f"{family.replace('-', ' ', 1)} 4.0", f"Creative Commons {name} 4.0"]
            for family, name in CREATIVE_COMMONS.items()}}
# Complete texts, in the folder beside this file.
FULL_TEXTS = {"Apache-2.0": ["Apache-2.0.txt"], "MIT": ["MIT.txt"],
              "GPL": ["GPL-2.txt", "GPL-3.txt"], "BSD": ["BSD.txt"]}
UNKNOWN = "unknown"
ORDINARY_DOCUMENTS = 2000
ORDINARY_CHARACTERS = 1000
MIN_SHARED = 0.8
FALSE_ALARMS = 0.001
LONG = 32
WORD = re.compile(r"\w+")
TELLING = re.compile(r"licen[cs]e|rights reserved|permission|redistribution|\b[al]?gpl\b|\bcc by\b|\bcc0\b"
                     r"|waived all copyright")


def full_paragraphs(family: str) -> list[str]:
    """The paragraphs of the complete licence texts of a family, each on one line."""
    folder = Path(__file__).with_name("licence_texts")
    return [" ".join(paragraph.split()) for name in FULL_TEXTS.get(family, [])
            for paragraph in re.split(r"\n\s*\n", (folder / name).read_text())
            if len(WORD.findall(paragraph)) > 2]


def ngrams(paragraph: str) -> list[str]:
    """Words and word pairs of a paragraph, in lower case."""
    words = WORD.findall(paragraph.lower())
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


class LicenceModel:
    """Softmax regression over the n-grams of the notices."""

    def __init__(self, ordinary: list[str]):
        """Learn from the notices, parts of them, and ``ordinary`` paragraphs."""
        self.families = [UNKNOWN, *NOTICES]
        texts = [own + NAMES.get(family, []) + full_paragraphs(family) for family, own in NOTICES.items()]
        # Learn from notices, names, complete texts and starts of paragraphs; a start that families share tells nothing.
        meant: dict[str, set[int]] = {}
        for i, own in enumerate(texts):
            for words in map(str.split, own):
                for n in {len(words), len(words) * 3 // 4 if len(words) > 7 else len(words)}:
                    meant.setdefault(" ".join(words[:n]), set()).add(i + 1)
        examples = [(min(who), ngrams(text)) for text, who in meant.items() if len(who) == 1]
        self.notices = [set(), *({g for notice in own for g in ngrams(notice)} for own in texts)]
        self.whole = [[], *([set(ngrams(notice)) for notice in own] for own in NOTICES.values())]
        self.column = {g: i for i, g in enumerate(sorted(set().union(*self.notices)))}
        plain = [p for p in map(ngrams, ordinary) if self._is_plain(p)]
        examples += [(0, p) for p in plain[::2]]
        # Single words of the notices are no licence by themselves.
        examples += [(0, [g]) for g in self.column if " " not in g]
        self._train(examples)
        alarms = [1 - self.probabilities(p)[0] for p in plain[1::2]]
        self.bound = max(0.5, float(np.quantile(alarms, 1 - FALSE_ALARMS)) if alarms else 0.5)

    def _is_plain(self, grams: list[str]) -> bool:
        """Whether an ordinary paragraph can serve as one: it shares words with
        notices, but neither is a notice nor holds one."""
        known = sum(g in self.column for g in grams)
        if not known or (len(grams) >= LONG // 2 and known >= MIN_SHARED * len(grams)):
            return False
        own = set(grams)
        return not (TELLING.search(" ".join(grams[:len(grams) // 2 + 1])) and any(
            len(notice & own) >= MIN_SHARED * len(notice) for family in self.whole for notice in family))

    def _train(self, examples: list[tuple[int, list[str]]]) -> None:
        """Fit the weights by gradient descent over sparse rows."""
        # N-grams that stand in the same examples get the same weight, so they share a column.
        columns = [self._columns(grams) for _, grams in examples]
        places: list[list[int]] = [[] for _ in self.column]
        for row, own in enumerate(columns):
            for column in own:
                places[column].append(row)
        numbers: dict[tuple[int, ...], int] = {}
        group = np.array([numbers.setdefault(tuple(rows), len(numbers)) for rows in places])
        root = np.sqrt(np.bincount(group))
        # Each row ends with the constant column, so none is empty.
        rows = [np.append(np.unique(group[own]), len(root)) for own in columns]
        scale = np.repeat([self._scale(own) for own in columns], [len(row) for row in rows])
        start = np.cumsum([0] + [len(row) for row in rows[:-1]])
        column = np.concatenate(rows)
        value = np.where(column < len(root), scale * np.append(root, 1)[column], 1)[:, None]
        by_column = np.argsort(column, kind="stable")
        used, first = np.unique(column[by_column], return_index=True)
        row_of = np.repeat(np.arange(len(rows)), [len(row) for row in rows])[by_column]
        value_of = value[by_column]
        y = np.eye(len(self.families))[[label for label, _ in examples]]
        weight = 1 / y.sum(axis=0)[y.argmax(axis=1), None]
        weights = np.zeros((len(root) + 1, y.shape[1]))
        step = np.zeros_like(weights)
        for _ in range(400):
            scores = np.exp(np.add.reduceat(value * weights[column], start))
            error = weight * (y - scores / scores.sum(axis=1, keepdims=True))
            slope = -1e-3 * weights
            slope[used] += np.add.reduceat(value_of * error[row_of], first)
            step = 0.9 * step + 0.1 * slope
            weights += step
        self.weights = np.vstack([(weights[:-1] / root[:, None])[group], weights[-1:]]).astype(np.float32)

    def _columns(self, grams: list[str]) -> list[int]:
        return sorted({self.column[g] for g in grams if g in self.column})

    @staticmethod
    def _scale(columns: list[int]) -> float:
        """Weight of each n-gram; long paragraphs count no more than those of ``LONG``."""
        return min(1.0, (LONG / max(1, len(columns))) ** 0.5)

    def probabilities(self, grams: list[str]) -> np.ndarray:
        columns = self._columns(grams)
        scores = np.exp(self.weights[columns].sum(axis=0) * self._scale(columns) + self.weights[-1])
        return scores / scores.sum()

    def identify(self, paragraph: str) -> tuple[str, float, float] | None:
        """Family, probability and shared n-grams of a notice; None for other text."""
        grams = ngrams(paragraph)
        if len(grams) < 3:
            return None
        if sum(g in self.column for g in grams) >= MIN_SHARED * len(grams):
            found = self._classify(grams)
            if found and found[2] >= MIN_SHARED:
                return self.families[found[0]], *found[1:]
        if not TELLING.search(" ".join(grams[:len(grams) // 2 + 1])):
            return None
        for stretch in self._stretches(grams):
            found = self._classify(stretch)
            if found and any(len(notice.intersection(stretch)) >= MIN_SHARED * len(notice)
                             for notice in self.whole[found[0]]):
                shared = sum(g in self.notices[found[0]] for g in grams) / len(grams)
                return self.families[found[0]], found[1], shared
        return None

    def find(self, text: str) -> Iterator[tuple[int, tuple[str, float, float], str]]:
        """Number, finding and text of each notice among the lines of ``text``.

        Neighbouring lines that are one licence paragraph together, wrapped, count as
        one notice with the number of the first.
        """
        lines = text.split("\n")
        start = 0
        for end in range(len(lines) + 1):
            if end < len(lines) and lines[end].strip():
                continue
            block = lines[start:end]
            joined = " ".join(block)
            if len(block) > 1 and self._is_known(block) and (found := self.identify(joined)) \
                    and found[2] >= MIN_SHARED:
                yield start, found, joined
            else:
                yield from ((start + i, found, line) for i, line in enumerate(block)
                            if (found := self.identify(line)))
            start = end + 1

    def _is_known(self, block: list[str]) -> bool:
        """Whether most words of every line stand in notices."""
        for line in block:
            words = WORD.findall(line.lower())
            if sum(word in self.column for word in words) < MIN_SHARED / 2 * len(words):
                return False
        return True

    def _classify(self, grams: list[str]) -> tuple[int, float, float] | None:
        """Number of the likeliest family, its probability and shared n-grams."""
        p = self.probabilities(grams)
        best = int(p[1:].argmax()) + 1
        if 1 - p[0] < self.bound:
            return None
        return best, float(p[best]), sum(g in self.notices[best] for g in grams) / len(grams)

    def _stretches(self, grams: list[str]) -> Iterator[list[str]]:
        """The n-grams of each run of words that notices have in this order, if it
        is telling."""
        words, pairs = grams[:len(grams) // 2 + 1], grams[len(grams) // 2 + 1:]
        start = 0
        for end, pair in enumerate([*pairs, ""]):
            if pair not in self.column:
                if end - start > 1 and TELLING.search(" ".join(words[start:end + 1])):
                    yield words[start:end + 1] + pairs[start:end]
                start = end + 1


def licence_notices(docs: DataFrame, ordinary_documents: int = ORDINARY_DOCUMENTS) -> DataFrame:
    """Every paragraph of ``docs`` that is a licence notice: ``doc_id``,
    ``paragraph`` (its number from 0), ``family``, ``probability``, ``shared``
    and ``text``.

    Paragraphs are lines, or the wrapped lines of one licence paragraph.  The classifier
    sees lines of about ``ordinary_documents`` documents as ordinary text: at most ten a
    document on average and ``ORDINARY_CHARACTERS`` of each, chosen by hash, so that the
    model does not depend on how the table is split.  All documents are scanned whole, very long
    texts too.  Null and empty texts have no notices; repeated rows are reported each, with
    ``doc_id`` as it is; other columns are ignored.
    """
    share = min(1.0, ordinary_documents / max(1, docs.count()))
    lines = (docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
             .select(F.explode(F.split("text", "\n")).alias("line"))
             .select(F.substring("line", 1, ORDINARY_CHARACTERS).alias("line")).distinct()
             .orderBy(F.xxhash64("line"), "line").limit(10 * ordinary_documents).collect())
    model = LicenceModel([line for line, in lines])

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(doc_id, i, *found, notice)
                    for doc_id, text in zip(frame["doc_id"], frame["text"])
                    for i, found, notice in model.find(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "paragraph", "family", "probability",
                                              "shared", "text"])

    return id_and_text(docs).mapInPandas(
        scan, "doc_id string, paragraph int, family string, probability double, shared double, "
              "text string").withColumn("doc_id", F.col("doc_id").cast("bigint"))


def licence_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table."""
    return licence_notices(read_table(spark, folder, "documents"))
