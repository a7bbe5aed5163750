"""Find licence notices in documents and name their families.

A paragraph is a line with the lines that it was wrapped into.  A multinomial
logistic regression over word unigrams and bigrams, trained on varied copies of
known notices, gives the probability of each family.  A notice counts as one of
a family only when its probability reaches a level set on notices of other
licences, the family's name or grant stands in the paragraph, and so do enough
word pairs of one of the family's notices; other licence talk is ``unknown``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.llm.toxicity import _IS_LETTER
from stormgauge.llm.words import hash_words, mix, text_bytes, word_spans
from stormgauge.sources.tables import read_table

#: Wordings of notices by licence family: sentences, headings and tags.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "This project is distributed under the terms of the MIT license",
        "MIT License",
        "The MIT License (MIT)",
        "License: MIT",
        "SPDX-License-Identifier: MIT",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "This code is available under the Apache 2.0 license",
        "Apache License",
        "Apache License 2.0",
        "License: Apache-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
        "Released under the BSD 3-Clause License",
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "License: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License",
        "Distributed under the GPL version 3",
        "GNU General Public License",
        "GPL License",
        "License: GPL-3.0",
        "SPDX-License-Identifier: GPL-3.0-only",
        "SPDX-License-Identifier: GPL-2.0-or-later",
    ),
    "AGPL": (
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "GNU Affero General Public License",
        "License: AGPL-3.0",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ),
    "LGPL": (
        "licensed under the GNU Lesser General Public License, version 2.1",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "GNU Lesser General Public License",
        "LGPL License",
        "License: LGPL-2.1",
        "SPDX-License-Identifier: LGPL-3.0-only",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License Version 2.0",
        "Mozilla Public License",
        "Mozilla Public License Version 2.0",
        "License: MPL-2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, Version 1.0",
        "Eclipse Public License",
        "License: EPL-2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution 4.0 International",
        "License: CC-BY-4.0",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Creative Commons Attribution-ShareAlike 4.0 International",
        "License: CC-BY-SA-4.0",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial 4.0 International",
        "License: CC-BY-NC-4.0",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
        "License: CC-BY-ND-4.0",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
    ),
    "CC-BY-NC-SA": (
        "Licensed under CC BY-NC-SA 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
        "License: CC-BY-NC-SA-4.0",
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0",
    ),
    "CC-BY-NC-ND": (
        "Licensed under CC BY-NC-ND 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
        "License: CC-BY-NC-ND-4.0",
        "SPDX-License-Identifier: CC-BY-NC-ND-4.0",
    ),
    "CC0": (
        "Released under CC0 1.0 Universal.",
        "has waived all copyright and related rights and dedicated the work to the public domain under CC0",
        "CC0 1.0 Universal",
        "License: CC0-1.0",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "unknown": (
        "Licensed under the terms of the enclosed agreement",
        "All rights reserved. No part of this work may be reproduced without permission",
        "This software is provided under a proprietary license",
        "Use is subject to license terms",
        "License Agreement",
        "Copyright by the authors",
        "License: other",
        "SPDX-License-Identifier: LicenseRef",
    ),
}

#: Names and grants by family, one or two words each, of which a notice holds at least one.
MARKS = {
    "MIT": ("mit", "any person"),
    "Apache": ("apache",),
    "BSD": ("bsd", "binary forms"),
    "GPL": ("gnu general", "gnu gpl", "gpl"),
    "AGPL": ("gnu affero", "affero general", "agpl"),
    "LGPL": ("gnu lesser", "lesser general", "gnu library", "lgpl"),
    "MPL": ("mozilla", "mpl"),
    "EPL": ("eclipse", "epl"),
    "CC-BY": ("by 4", "by 3", "by 2", "attribution 4", "attribution 3", "attribution 2", "attribution license"),
    "CC-BY-SA": ("by sa", "attribution sharealike"),
    "CC-BY-NC": ("nc 4", "nc 3", "nc 2", "noncommercial 4", "noncommercial 3", "noncommercial 2", "noncommercial license"),
    "CC-BY-ND": ("by nd", "attribution noderivatives", "attribution noderivs"),
    "CC-BY-NC-SA": ("nc sa", "noncommercial sharealike"),
    "CC-BY-NC-ND": ("nc nd", "noncommercial noderivatives", "noncommercial noderivs"),
    "CC0": ("cc0",),
}

#: Notices of licences outside the families; the model never learns from them, they only set its level.
OTHER_NOTICES = (
    "Licensed under the European Union Public Licence, version 1.2",
    "Distributed under the Boost Software License, Version 1.0.",
    "This library is free software under the Artistic License 2.0",
    "This is free and unencumbered software released into the public domain.",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
    "The contents of this file are subject to the Common Development and Distribution License",
    "Licensed under the Microsoft Public License",
    "You may use this code under the terms of the Python Software Foundation License Version 2",
    "This font is licensed under the SIL Open Font License, Version 1.1",
    "Open Data Commons Open Database License",
    "Licensed under the Academic Free License version 3.0",
    "SPDX-License-Identifier: BSL-1.0",
)

#: Ordinary sentences that share words with notices.
OTHER_TEXT = (
    "The work of the public office is to version and release the source of the code",
    "He lost his driving license on the way to the general store",
    "You may use this form to obtain a copy of the terms",
    "The software may not run without the following files and conditions",
    "A free person of the foundation is the general of the public",
    "Her fishing license was renewed in spring",
    "The pilot showed a license to the officer",
    "They lost their license to sell wine last summer",
)

#: A paragraph that matches no known wording is a notice only if it has one of these words.
LICENCE_TERMS = ("license", "licence", "licensed", "copyright")

VARIANTS = 40
ROUNDS = 400
SHORT_WORDS = 4
TEMPLATE_SHARE = 0.5
#: Bytes of a line that may go on in the next one.
WRAPPED_BYTES = (40, 120)


class LicenceModel(NamedTuple):
    """Weights of each known n-gram for each family (``NOTICES`` in order, then no licence)."""

    ngrams: np.ndarray
    weights: np.ndarray
    level: float
    templates: list[list[np.ndarray]]
    terms: np.ndarray
    marks: list[np.ndarray]


def paragraph_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte starts of the paragraphs of texts laid end to end.

    A line goes on in the next if its length is that of a wrapped one and it
    does not end with a mark of punctuation that closes a sentence or heading.
    """
    lines = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets[:-1])
    sizes = np.diff(lines)
    ends = lines[1:] - 1
    last = data[np.maximum(ends - 1, 0)]
    last = np.where(last == 0x0D, data[np.maximum(ends - 2, 0)], last)
    wrapped = (sizes >= WRAPPED_BYTES[0]) & (sizes <= WRAPPED_BYTES[1]) & ~np.isin(last, np.frombuffer(b".!?:", np.uint8))
    wrapped &= ~np.isin(lines[1:], offsets)
    return lines[np.concatenate((np.ones(min(1, len(lines)), bool), ~wrapped))]


def ngram_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Word and word-pair hashes of the texts, the paragraph each stands in, whether it is a pair, and the paragraphs' byte bounds."""
    data, offsets = text_bytes(texts)
    breaks = paragraph_starts(data, offsets)
    starts, ends, _ = word_spans(data, offsets, _IS_LETTER)
    words, line = hash_words(data, starts, ends), np.searchsorted(breaks, starts, "right") - 1
    same = line[1:] == line[:-1]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[same]
    is_pair = np.repeat((False, True), (len(words), len(pairs)))
    return np.concatenate((words, pairs)), np.concatenate((line, line[1:][same])), is_pair, (breaks, np.append(breaks[1:], len(data)))


def look_up(ngrams: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Position of every hash in the sorted ``ngrams``, or -1."""
    at = np.minimum(np.searchsorted(ngrams, hashes), len(ngrams) - 1)
    return np.where(ngrams[at] == hashes, at, -1)


def probabilities(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train(seed: int = 3) -> LicenceModel:
    """Fit the regression on notices with lost words and cut ends.

    Notices of up to ``SHORT_WORDS`` words stay whole, as one lost word can be the family's name.
    The level is the probability that parts best the third of the notices held
    back from notices of other licences.
    """
    rng, texts, family = np.random.default_rng(seed), [], []
    for k, notices in enumerate((*NOTICES.values(), OTHER_TEXT)):
        for words in (n.split() for n in notices):
            for _ in range(VARIANTS):
                cut = words[int(rng.integers(0, len(words) // 4 + 1)) :] if rng.random() < 0.3 else words
                texts.append(" ".join(w for w in cut if len(words) <= SHORT_WORDS or rng.random() > 0.05))
                family.append(k)
    hashes, line, _, _ = ngram_hashes(pa.array([t.replace("\n", " ") or "-" for t in texts]))
    ngrams = np.unique(hashes)
    inputs = np.zeros((len(texts), len(ngrams)))
    inputs[line, look_up(ngrams, hashes)] = 1
    truth, held = np.eye(len(NOTICES) + 1)[family], np.arange(len(texts)) % 3 == 2
    weights = np.zeros((len(ngrams), truth.shape[1]))
    for _ in range(ROUNDS):
        error = probabilities(inputs[~held] @ weights) - truth[~held]
        weights -= 2.0 * (inputs[~held].T @ error / (~held).sum() + 1e-4 * weights)
    known = np.array(family)[held] < list(NOTICES).index("unknown")
    sure = (probabilities(inputs[held] @ weights) * truth[held]).max(axis=1)[known]
    found, at, _, _ = ngram_hashes(pa.array(OTHER_NOTICES))
    place = look_up(ngrams, found)
    strange = np.zeros((len(OTHER_NOTICES), len(ngrams)))
    strange[at[place >= 0], place[place >= 0]] = 1
    stray = probabilities(strange @ weights)[:, : list(NOTICES).index("unknown")].max(axis=1)
    levels = np.unique(np.concatenate((sure, stray + 1e-9)))
    missed = np.searchsorted(np.sort(sure), levels) / len(sure)
    passed = 1 - np.searchsorted(np.sort(stray), levels) / len(stray)
    templates = []
    for notices in NOTICES.values():
        found, at, is_pair, _ = ngram_hashes(pa.array(notices))
        templates.append([np.unique(found[is_pair & (at == k)]) for k in range(len(notices))])
    return LicenceModel(ngrams, weights, float(levels[np.argmin(missed + passed)]), templates, ngram_hashes(pa.array(LICENCE_TERMS))[0], [mark_hashes(MARKS.get(name, ())) for name in NOTICES])


def mark_hashes(marks: tuple[str, ...]) -> np.ndarray:
    """Hashes of single words and of word pairs."""
    found, at, is_pair, _ = ngram_hashes(pa.array(marks, pa.string()))
    words = np.array([len(m.split()) for m in marks], int)
    return found[is_pair == (words[at] == 2)]


def find_notices(texts: pa.Array, model: LicenceModel) -> list[tuple[int, int, int]]:
    """``(byte start, byte end, family)`` of every licence paragraph of the texts laid end to end."""
    hashes, line, is_pair, (begins, ends) = ngram_hashes(texts)
    at = look_up(model.ngrams, hashes)
    # One known pair or licence term is enough: a heading or tag has no more.
    likely = np.zeros(len(begins), bool)
    likely[line[(at >= 0) & is_pair]] = True
    likely[line[np.isin(hashes, model.terms)]] = True
    chosen = np.flatnonzero((at >= 0) & likely[line])
    cells = np.unique(line[chosen] * len(model.ngrams) + at[chosen])
    lines, row = np.unique(cells // len(model.ngrams), return_inverse=True)
    seen = cells % len(model.ngrams)
    chance = probabilities(np.column_stack([np.bincount(row, w[seen], len(lines)) for w in model.weights.T]))
    family = chance.argmax(axis=1)

    def holding(hashed: np.ndarray, kept: np.ndarray) -> np.ndarray:
        """How many of the hashed n-grams stand in each line, from the kept cells."""
        return np.bincount(row[kept][np.isin(model.ngrams[seen[kept]], hashed)], minlength=len(lines))

    confirmed, marked = np.zeros(len(lines), bool), np.zeros(len(begins), bool)
    for k, (templates, marks) in enumerate(zip(model.templates, model.marks, strict=True)):
        mine = np.flatnonzero(family[row] == k)
        for template in templates if len(mine) else ():
            confirmed |= holding(template, mine) >= TEMPLATE_SHARE * len(template)
        if len(mine) and len(marks):
            here = np.zeros(len(begins), bool)
            here[line[np.isin(hashes, marks)]] = True
            marked[lines[family == k]] = here[lines[family == k]]
    notice = (family < len(NOTICES)) & (confirmed | (holding(model.terms, np.arange(len(row))) > 0))
    sure = confirmed & marked[lines] & (chance.max(axis=1) >= model.level)
    family = np.where(sure, family, len(NOTICES) - 1)
    return list(zip(begins[lines[notice]].tolist(), ends[lines[notice]].tolist(), family[notice].tolist(), strict=True))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Per document ``(doc_id, text)`` its licence families and the spans of their paragraphs.

    ``licences`` lists the distinct families by name, ``unknown`` among them;
    ``spans`` has ``family:start:end`` in code points.  Both are empty for texts
    without notices, null and empty ones included.  Every row gives one row,
    whatever its ``doc_id``.  Other columns are ignored.
    """
    model = train()
    names = list(NOTICES)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                data, offsets = text_bytes(part.column("text"))
                spans: list[list[str]] = [[] for _ in range(part.num_rows)]
                families: list[set[str]] = [set() for _ in range(part.num_rows)]
                for begin, end, family in find_notices(part.column("text"), model):
                    doc = int(np.searchsorted(offsets, begin, "right")) - 1
                    start = len(data[offsets[doc] : begin].tobytes().decode())
                    length = len(data[begin:end].tobytes().decode().rstrip())
                    spans[doc].append(f"{names[family]}:{start}:{start + length}")
                    families[doc].add(names[family])
                columns = [part.column("doc_id"), pa.array([",".join(sorted(f)) for f in families]), pa.array([len(s) for s in spans], pa.int64()), pa.array([",".join(s) for s in spans])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "licences", "n_notices", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, licences string, n_notices long, spans string")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families of every document."""
    return scan_licences(read_table(spark, data_dir, "documents"))
