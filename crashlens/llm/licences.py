"""Licence notices in documents, found by fingerprints and confirmed by alignment.

The licence templates are few, so their winnowed word fingerprints form a small
inverted index that every task holds. A document's fingerprints pick candidate
places. There a banded alignment matches words of the template with words of
the document, and reports how much of the template is present and where.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.llm.shipping import ship_package
from crashlens.llm.words import LETTER_OR_DIGIT, rolling, scan_words
from crashlens.sources.tables import read_table

GRAM_WORDS = 2
WINDOW_GRAMS = 2
#: Words that a document may have more or fewer than the template at any point of a match.
BAND_WORDS = 8
LEAST_COVERAGE = 0.8
#: Notices up to this length are aligned wherever one of their fingerprints occurs. A longer one that
#: lacks a fifth of its words still shares fingerprints for a fifth of them; half of these are asked for.
SHORT_NOTICE_WORDS = 40

#: Whole licence texts, without their copyright lines.
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    ' documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
    "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions: The above copyright notice and this permission notice shall be included in all copies or "
    'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, '
    "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR"
    " PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
    "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
    "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
    "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
    "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF "
    "USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF "
    "OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,"
    " this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
    "POSSIBILITY OF SUCH DAMAGE."
)

_UNLICENSE = (
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,"
    " use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
    "purpose, commercial or non-commercial, and by any means."
)


def _gnu(kind: str, version: str, dated: str) -> tuple[str, ...]:
    """Notices of a licence of the GNU family, and the heading of its text."""
    name = f"GNU {kind} Public License"
    return (
        f"This work is licensed under the [{name}, version {version}].",
        f"under the terms of the [{name}] as published by the Free Software Foundation, either "
        f"[version {version} of] the License, or (at your option) any later version.",
        f"under the terms of the [{name} version {version} as] published by the Free Software Foundation.",
        f"[{name} Version {version}, {dated}] Copyright (C) Free Software Foundation, Inc.",
    )


#: The usual wording of licence notices, by licence. Words in brackets tell the licence from
#: others, so they must occur as they are.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the [Apache License, Version 2.0].",
        'Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in '
        "compliance with the License.",
        "[Apache License Version 2.0, January 2004] http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
        "REPRODUCTION, AND DISTRIBUTION",
        "[SPDX-License-Identifier: Apache-2.0]",
    ),
    "MIT": (
        "Released under the [MIT License].",
        "Licensed under the [MIT License].",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        _MIT,
        "[SPDX-License-Identifier: MIT]",
    ),
    "GPL-3.0": (*_gnu("General", "3", "29 June 2007"), "[SPDX-License-Identifier: GPL-3.0]"),
    "GPL-2.0": (*_gnu("General", "2", "June 1991"), "[SPDX-License-Identifier: GPL-2.0]"),
    "AGPL-3.0": (*_gnu("Affero General", "3", "19 November 2007"), "[SPDX-License-Identifier: AGPL-3.0]"),
    "LGPL-3.0": (*_gnu("Lesser General", "3", "29 June 2007"), "[SPDX-License-Identifier: LGPL-3.0]"),
    "LGPL-2.1": (*_gnu("Lesser General", "2.1", "February 1999"), "[SPDX-License-Identifier: LGPL-2.1]"),
    "LGPL-2.0": (*_gnu("Library General", "2", "June 1991"), "[SPDX-License-Identifier: LGPL-2.0]"),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "BSD-2-Clause": (_BSD_CONDITIONS + _BSD_DISCLAIMER, "[SPDX-License-Identifier: BSD-2-Clause]"),
    "BSD-3-Clause": (
        _BSD_CONDITIONS + _BSD_NAMES.replace("Neither the name", "[Neither the name]") + _BSD_DISCLAIMER,
        "[SPDX-License-Identifier: BSD-3-Clause]",
    ),
    "ISC": (_ISC, "[SPDX-License-Identifier: ISC]"),
    "Unlicense": (_UNLICENSE, "[SPDX-License-Identifier: Unlicense]"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0].",
        "[SPDX-License-Identifier: MPL-2.0]",
    ),
    "CC0-1.0": (
        "[Creative Commons CC0 1.0 Universal]",
        "To the extent possible under law, the author has [waived all copyright] and related or neighboring rights to "
        "this work.",
        "[SPDX-License-Identifier: CC0-1.0]",
    ),
}
for _terms, _words in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"),
                       ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")):
    NOTICES[f"CC-{_terms}-4.0"] = (
        f"Licensed under [CC {_terms} 4.0].",
        f"This work is licensed under a [Creative Commons Attribution{_words} 4.0 International] License.",
        f"[SPDX-License-Identifier: CC-{_terms}-4.0]",
    )


def winnow_places(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest 2-word hash of each pair of neighbours, and the word where it starts."""
    grams = rolling(words, GRAM_WORDS)
    if len(grams) < WINDOW_GRAMS:
        return grams, np.arange(len(grams))
    kept = np.zeros(len(grams), bool)
    first = grams[:-1] <= grams[1:]
    kept[:-1] |= first
    kept[1:] |= ~first
    return grams[kept], np.flatnonzero(kept)


def align(template: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Most template words found in order in ``words``: their number, the first and the last place.

    Only places within ``BAND_WORDS`` of the diagonal count. Of equally good
    alignments, the one that ends first and then starts last wins.
    """
    best = (0, 0, 0)
    row: dict[int, tuple[int, int]] = {}
    for i, word in enumerate(template):
        new: dict[int, tuple[int, int]] = {}
        left = (0, 0)
        for at in range(max(0, i - BAND_WORDS), min(len(words), i + 2 * BAND_WORDS + 1)):
            score = max(left, row.get(at, (0, 0)))
            if words[at] == word:
                count, start = row.get(at - 1, (0, 0))
                score = max(score, (count + 1, start if count else at))
                if (score[0], -at, score[1]) > (best[0], -best[2], best[1]):
                    best = (score[0], score[1], at)
            new[at] = left = score
        row = new
    return best


def _holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the words of ``phrase`` occur side by side."""
    places = np.flatnonzero(words[: len(words) - len(phrase) + 1] == phrase[0])
    return any((words[at : at + len(phrase)] == phrase).all() for at in places)


def _words_of(texts: list[str]) -> list[np.ndarray]:
    scans = scan_words(pa.array(texts, pa.string()), LETTER_OR_DIGIT)
    return [scan.hashes[a:b] for scan in scans for a, b in zip(scan.bounds[:-1], scan.bounds[1:])]


class NoticeIndex:
    """Words of all templates, and an inverted index of their fingerprints."""

    def __init__(self, notices: dict[str, tuple[str, ...]]) -> None:
        self.templates: list[tuple[str, np.ndarray, list[np.ndarray]]] = []
        self.places: dict[int, list[tuple[int, int]]] = {}
        for licence, texts in notices.items():
            for text, words in zip(texts, _words_of(list(texts))):
                for gram, at in zip(*winnow_places(words)):
                    self.places.setdefault(int(gram), []).append((len(self.templates), int(at)))
                self.templates.append((licence, words, _words_of(re.findall(r"\[(.*?)\]", text))))
        self.grams = np.array(sorted(self.places), np.uint64)

    def find(self, words: np.ndarray, least_coverage: float) -> list[tuple[str, float, int, int]]:
        """Licence, coverage, first word and word after the last of each notice; the best of overlapping ones."""
        grams, starts = winnow_places(words)
        known = np.isin(grams, self.grams)
        found, near = set(), Counter()
        for gram, at in zip(grams[known].tolist(), starts[known].tolist()):
            for template, place in self.places[gram]:
                found.add((template, at - place))
                near[template, (at - place) // BAND_WORDS] += 1
        matches = []
        for template, start in found:
            licence, notice, telling = self.templates[template]
            # Long texts hold many common word pairs, so one shared pair is no reason to align them.
            hits = sum(near[template, start // BAND_WORDS + step] for step in (-1, 0, 1))
            if hits < (len(notice) - SHORT_NOTICE_WORDS) // 10:
                continue
            begin = max(0, start - BAND_WORDS // 2)
            count, first, last = align(notice, words[begin : start + len(notice) + BAND_WORDS])
            span = words[begin + first : begin + last + 1]
            # Words between those of the template count against a match as missing ones do.
            if count >= least_coverage * max(len(notice), len(span)) and all(_holds(span, phrase) for phrase in telling):
                matches.append((count, count / len(notice), licence, begin + first, begin + last + 1))
        chosen: list[tuple[str, float, int, int]] = []
        for _, coverage, licence, first, end in sorted(matches, key=lambda m: (-m[1] * m[0], m[3], m[2])):
            if all(end <= a or first >= b for _, _, a, b in chosen):
                chosen.append((licence, coverage, first, end))
        return sorted(chosen, key=lambda m: m[2])


@lru_cache(4)
def _index(notices: tuple[tuple[str, tuple[str, ...]], ...]) -> NoticeIndex:
    return NoticeIndex(dict(notices))


def licence_notices(
    docs: DataFrame,
    notices: dict[str, tuple[str, ...]] | None = None,
    least_coverage: float = LEAST_COVERAGE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per licence notice in a document.

    Returns the id, ``licence``, ``coverage`` (share of the template's words
    present in order), and ``start`` and ``bytes`` of the span in the text's
    UTF-8 form. A document may hold several notices; where two overlap, the
    fuller match of the longer notice stays. Null and empty texts have none,
    and repeated rows are searched each for itself.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    templates = tuple((notices or NOTICES).items())

    id_type = StructType([source.schema["doc_id"]]).simpleString()[len("struct<") : -1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(templates)
        for batch in batches:
            rows, found = [], []
            for scan in scan_words(batch.column(1), LETTER_OR_DIGIT):
                # A text without two neighbouring words of a template can hold no notice.
                likely = np.flatnonzero(np.isin(rolling(scan.hashes, GRAM_WORDS), index.grams))
                for text in np.unique(np.searchsorted(scan.bounds, likely, side="right") - 1):
                    first, last = scan.bounds[text], scan.bounds[text + 1]
                    for licence, coverage, a, b in index.find(scan.hashes[first:last], least_coverage):
                        start, end = scan.starts[first + a], scan.ends[first + b - 1]
                        rows.append(scan.first + int(text))
                        found.append((licence, coverage, int(start - scan.texts_at[text]), int(end - start)))
            columns = zip(*found) if found else ((), (), (), ())
            types = (pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    *[pa.array(column, kind) for column, kind in zip(columns, types)],
                ],
                ["doc_id", "licence", "coverage", "start", "bytes"],
            )

    return source.mapInArrow(search, f"{id_type}, licence string, coverage double, start long, bytes long")


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice in all ``documents``."""
    return licence_notices(read_table(spark, sf_dir, "documents"))
