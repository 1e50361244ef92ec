"""Finding licence texts and notices inside documents.

Texts are normalised to lower-case words of letters and digits, whatever their
lines. A passage is a run of words that is compared to a licence template by the
Dice coefficient of their sets of word pairs. As the coefficient cannot exceed
2 * smaller / (smaller + larger) set size, a passage must hold most of the
template's pairs within about the template's length. Only where pairs of one
template lie so densely are passages compared, from every such pair on.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefair.llm.words import shingles, slices, word_hashes

MIT_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
    '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
)
ISC_PERMISSION = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
    "copyright notice and this permission notice appear in all copies."
)
BSD_TWO_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
BSD_CONDITIONS = BSD_TWO_CONDITIONS + (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission."
)
APACHE_NOTICE = (
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is "
    'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific '
    "language governing permissions and limitations under the License."
)


def gnu_notice(licence: str, version: str, work: str = "program") -> str:
    """The notice that the GNU licences ask for, which differs by licence and version alone."""
    return (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {licence} as published by the Free "
        f"Software Foundation, either version {version} of the License, or (at your option) any later version. This {work} is distributed in the hope that it will "
        "be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    )


GPL_NOTICE = gnu_notice("General Public License", "3")


def gnu_texts(licence: str, short: str, version: str) -> list[str]:
    """The notices under which a version of a GNU licence appears."""
    number = version.split(".")[0] if version.endswith(".0") else version
    return [
        *(gnu_notice(licence, number, work) for work in ("program", "library")),
        f"This work is licensed under the GNU {licence}, version {number}", f"Licensed under the GNU {short} v{number}", f"Released under the GNU {licence} v{version}",
    ]


def cc_texts(code: str, words: str) -> list[str]:
    """The notices under which a Creative Commons licence of version 4.0 appears."""
    return [f"Licensed under CC {code} 4.0", f"This work is licensed under a Creative Commons {words} 4.0 International License"]


# SPDX identifier -> texts and notices under which the licence appears
TEMPLATES = {
    "MIT": [MIT_PERMISSION, "Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the terms of the MIT license"],
    "ISC": [ISC_PERMISSION, "Licensed under the ISC License"],
    "BSD-2-Clause": [BSD_TWO_CONDITIONS, "Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": [BSD_CONDITIONS, "Licensed under the BSD 3-Clause License", "Released under the BSD License"],
    "Apache-2.0": [APACHE_NOTICE, "Licensed under the Apache License, Version 2.0", "Released under the Apache License 2.0"],
    "GPL-2.0": gnu_texts("General Public License", "GPL", "2.0"),
    "GPL-3.0": gnu_texts("General Public License", "GPL", "3.0"),
    "LGPL-2.1": gnu_texts("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": gnu_texts("Lesser General Public License", "LGPL", "3.0"),
    "AGPL-3.0": gnu_texts("Affero General Public License", "AGPL", "3.0"),
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License, version 2.0"],
    "CC-BY-4.0": cc_texts("BY", "Attribution"),
    "CC-BY-SA-4.0": cc_texts("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": cc_texts("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": cc_texts("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": cc_texts("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": cc_texts("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0", "Released under CC0 1.0"],
}

PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def dice_bounds(size: int, least: float) -> tuple[float, float]:
    """The set sizes with which a set of ``size`` can reach a Dice coefficient of ``least``."""
    return size * least / (2 - least), size * (2 - least) / least


def find_licences(docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, least: float = 0.85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per licence passage: id, ``licence``, ``dice``, ``first_line`` (from 0) and ``n_lines``.

    A passage has a coefficient of at least ``least`` with its template. Of
    passages that overlap the one with the highest coefficient counts, then the
    one with the larger template, then the licence name that sorts first. Lines
    are those that hold a passage's words; several passages may share one. NULL
    and empty texts have no passages; a repeated row repeats its passages; other
    columns are ignored. ``templates`` travel with the tasks, so they should
    be thousands at most.
    """
    known = []
    for name in sorted(templates):
        words, bounds = word_hashes(pa.array(templates[name], pa.string()), separators=PUNCTUATION)
        known += [(name, shingles(words[a:b], 2)) for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1]
    sets = [np.unique(p) for _, p in known]
    sizes = np.array([len(p) for p in sets], np.int64)
    fewest = np.ceil(dice_bounds(sizes, least)[0] - 1e-9).astype(np.int64)  # pairs that a passage shares with its template
    longest = np.ceil(dice_bounds(np.array([len(p) for _, p in known], np.int64), least)[1]).astype(np.int64)
    every = np.concatenate([np.zeros(0, np.uint64), *sets])
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(every, kind="stable")]  # templates by pair
    pairs, n_holders = np.unique(every, return_counts=True)
    first_holder = np.cumsum(n_holders) - n_holders

    def dense(found: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Templates with the places from which enough of their pairs follow closely."""
        at = np.flatnonzero(np.isin(found, pairs) & (text >= 0))
        pair = np.searchsorted(pairs, found[at])
        n = n_holders[pair]
        template = holders[np.repeat(first_holder[pair] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        at = np.repeat(at, n)
        order = np.argsort(template, kind="stable")
        template, at = template[order], at[order]
        last = np.arange(len(at)) + fewest[template] - 1
        inside = last < len(at)
        last = np.minimum(last, len(at) - 1)
        starts = np.flatnonzero(inside & (template[last] == template) & (text[at[last]] == text[at]) & (at[last] - at < longest[template]))
        breaks = np.flatnonzero((np.diff(template[starts]) != 0) | (np.diff(at[starts]) > longest[template[starts[1:]]]) | (np.diff(text[at[starts]]) != 0)) + 1
        for group in np.split(starts, breaks) if len(starts) else []:
            for i in range(0, len(group), 1000):
                yield int(template[group[0]]), at[group[i : i + 1000]]

    def candidates(found: np.ndarray, text: np.ndarray) -> Iterator[tuple[float, int, int, int]]:
        """(coefficient, template, first pair, last pair) of the best passage from each dense place."""
        for k, starts in dense(found, text):
            here = slice(int(starts[0]), int(starts[-1] + longest[k]))
            own, same_text = found[here], text[here] == text[starts[0]]
            order = np.argsort(own, kind="stable")
            before = np.full(len(own), -1)  # where the same pair was last
            again = np.flatnonzero(own[order[1:]] == own[order[:-1]])
            before[order[again + 1]] = order[again]
            shared = np.isin(own, sets[k])
            begin = (starts - starts[0])[:, None]
            place = begin + np.arange(longest[k])
            valid = place < len(own)
            place = np.minimum(place, len(own) - 1)
            valid &= same_text[place]
            new = valid & (before[place] < begin)
            scores = np.where(valid, 2 * np.cumsum(new & shared[place], axis=1) / (np.cumsum(new, axis=1) + sizes[k]), 0)
            ends = scores.argmax(axis=1)
            best = scores[np.arange(len(starts)), ends]
            for i in np.flatnonzero(best >= least):
                yield float(best[i]), k, int(starts[i]), int(starts[i] + ends[i])

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            split = pc.split_pattern(batch["text"].cast(pa.large_string()).fill_null(""), "\n")
            lines, owner = split.flatten(), np.asarray(pc.list_parent_indices(split))
            words, bounds = word_hashes(lines, separators=PUNCTUATION)
            text = np.repeat(owner, np.diff(bounds))
            text = np.where(text[1:] == text[:-1], text[1:], -1)  # of each pair; -1 if it spans two texts
            taken: dict[int, list[tuple[int, int]]] = {}
            rows = []
            for score, k, a, b in sorted(candidates(shingles(words, 2), text), key=lambda c: (-c[0], -sizes[c[1]], c[1], c[2])):
                others = taken.setdefault(int(text[a]), [])
                if all(b + 1 < c or d + 1 < a for c, d in others):
                    others.append((a, b))
                    first, last = np.searchsorted(bounds, [a, b + 1], "right") - 1
                    rows.append((first, last - first + 1, score, known[k][0]))
            first = np.array([r[0] for r in rows], np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(pa.array(owner[first])), pa.array([r[3] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.float64()),
                    pa.array(first - np.searchsorted(owner, owner[first]), pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                ],
                ["id", "licence", "dice", "first_line", "n_lines"],
            )

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(passages, f"id {kind}, licence string, dice double, first_line long, n_lines long").withColumnRenamed("id", doc_id)
