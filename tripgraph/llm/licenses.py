"""License notices in texts: fingerprints pick candidates, an alignment measures them.

Every template is cut into runs of RUN words. Of each WINDOW neighbouring runs,
the one with the smallest hash is its fingerprint (winnowing); an index gives
the templates and places of each. A text that holds any of them may hold the
template there. A banded alignment of the template's words with the text's then
tells how much of the template is present and where, allowing for changed,
missing and added words.

The index is as large as the templates and goes to every task; texts are not
shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from tripgraph.llm.words import window_hashes, word_hashes
from tripgraph.sources.tables import read_table

RUN = 3
WINDOW = 2
BAND = 4
MIN_COVERAGE = 0.8
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
FOUND = StructType([StructField("license", StringType()), StructField("coverage", DoubleType()),
                    StructField("start", IntegerType()), StructField("end", IntegerType())])
#: Notices by which texts declare common public licenses.
TEMPLATES = {
    "MIT": "Released under the MIT License",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                      "documentation files, to deal in the Software without restriction",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "LGPL-2.1": "licensed under the GNU Lesser General Public License, version 2.1",
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3",
    "LGPL-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                  "as published by the Free Software Foundation",
    "AGPL-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
                  "as published by the Free Software Foundation",
    "GPL-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
                  "as published by the Free Software Foundation",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met",
    "BSD-3-Clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                    "derived from this software without specific prior written permission",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
           "that the above copyright notice and this permission notice appear in all copies",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0",
    "CC-notice": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}


def hashed(text: str) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Hashes of the lower-cased words without punctuation around them, and their places."""
    found = list(WORD.finditer(text))
    return word_hashes([m.group().lower().encode("utf-8", "replace") for m in found]), [m.span() for m in found]


def winnowed(words: np.ndarray) -> list[tuple[int, int]]:
    """(fingerprint, place): the smallest of each WINDOW neighbouring run hashes, the last of equals."""
    runs = window_hashes(words, min(RUN, len(words)))
    chosen = {max(range(k, min(k + WINDOW, len(runs))), key=lambda i: (-int(runs[i]), i)) for k in range(max(1, len(runs) - WINDOW + 1))}
    return [(int(runs[k]), k) for k in sorted(chosen)]


def aligned(template: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int]:
    """(matched words, first, last): the longest common subsequence with ``template[i]`` near ``words[i + shift]``."""
    rows: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, i + shift - BAND), min(len(words), i + shift + BAND + 1)):
            choices = [rows.get(j, (0, 0, 0)), row.get(j - 1, (0, 0, 0))]
            if words[j] == word:
                n, first, _ = rows.get(j - 1, (0, 0, 0))
                choices.append((n + 1, first if n else -j, j))
            row[j] = max(choices, key=lambda c: (c[0], c[1], -c[2]))
        rows = row
    n, first, last = max(rows.values(), default=(0, 0, 0), key=lambda c: (c[0], c[1], -c[2]))
    return n, -first, last


@dataclass(frozen=True)
class Index:
    """The templates' fingerprints."""

    templates: dict[str, str]
    words: dict[str, np.ndarray] = field(default_factory=dict)

    @cached_property
    def places(self) -> dict[int, list[tuple[str, int]]]:
        out: dict[int, list[tuple[str, int]]] = {}
        for name, text in self.templates.items():
            self.words[name] = hashed(text)[0]
            for mark, place in winnowed(self.words[name]):
                out.setdefault(mark, []).append((name, place))
        return out

    @cached_property
    def marks(self) -> np.ndarray:
        return np.array(sorted(self.places), np.uint64)

    def notices(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(license, coverage, start, end) of the notices in ``text``; of overlapping ones, the one that matches most words."""
        if not text:
            return []
        marks, (words, spans) = self.marks, hashed(text)
        runs = window_hashes(words, RUN)
        places = np.flatnonzero(marks[np.minimum(np.searchsorted(marks, runs), len(marks) - 1)] == runs)
        tried = {(name, int(at) - place) for at in places for name, place in self.places[int(runs[at])]}
        found = []
        for name, shift in tried:
            template = self.words[name]
            n, first, last = aligned(template, words[max(0, shift - BAND):shift + len(template) + BAND], min(BAND, shift))
            if n >= MIN_COVERAGE * len(template):
                base = max(0, shift - BAND)
                found.append((-n, -n / len(template), spans[base + first][0], spans[base + last][1], name))
        kept: list[tuple[str, float, int, int]] = []
        for _, coverage, start, end, name in sorted(found):
            if all(end <= s or start >= e for _, _, s, e in kept):
                kept.append((name, -coverage, start, end))
        return sorted(kept, key=lambda k: k[2])


def with_notices(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """``docs`` (text, ...) with ``notices``: (license, coverage, start, end) in order; none for a null or empty text."""
    index = Index(templates or TEMPLATES)

    @F.arrow_udf(ArrayType(FOUND))
    def scan(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(FOUND.names, n, strict=True)) for n in index.notices(t)] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])))

    return docs.withColumn("notices", scan("text"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each license notice in the stored documents: which, how much of it, and where."""
    docs = with_notices(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.inline("notices"))
