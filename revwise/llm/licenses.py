"""Licence notices in texts, by the Dice coefficient of word pairs.

Lines are normalised to lower-case words without punctuation and compared with the
templates of licence notices. A template is only compared with passages of similar
length: if one has more than (2 - t) / t times the word pairs of the other, their
coefficient cannot reach the threshold t.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwise.llm.words import PUNCTUATION, chunks, text_shingles, utf8, word_spans

THRESHOLD = 0.8

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution. ")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
              "derived from this software without specific prior written permission. ")
_BSD_WARRANTY = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, "
                 "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.")
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_GNU_TEXT = ("GNU {} Version {} Copyright (C) {} Free Software Foundation, Inc. {} Everyone is permitted to copy and distribute "
             "verbatim copies of this license document, but changing it is not allowed.")
_CC_TEXT = ("By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
            "Creative Commons {} 4.0 International Public License")

# Notices that name a licence, by its SPDX identifier. Long licence texts are known by their opening and by later
# passages that are their own, so copies without the opening, or of a part alone, are found too.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_WARRANTY),
    ("BSD-2-Clause", _BSD + _BSD_WARRANTY),
    ("GPL-3.0", _GNU.format("General Public License", 3)),
    ("GPL-2.0", _GNU.format("General Public License", 2)),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", 3)),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", 2.1)),
    ("AGPL-3.0", _GNU.format("Affero General Public License", 3)),
    ("GPL-3.0", _GNU_TEXT.format("GENERAL PUBLIC LICENSE", "3, 29 June 2007", 2007, "<https://fsf.org/>")),
    ("GPL-2.0", _GNU_TEXT.format("GENERAL PUBLIC LICENSE", "2, June 1991", "1989, 1991", "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA")),
    ("LGPL-3.0", _GNU_TEXT.format("LESSER GENERAL PUBLIC LICENSE", "3, 29 June 2007", 2007, "<https://fsf.org/>")),
    ("LGPL-2.1", _GNU_TEXT.format("LESSER GENERAL PUBLIC LICENSE", "2.1, February 1999", "1991, 1999",
                                  "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA")),
    ("AGPL-3.0", _GNU_TEXT.format("AFFERO GENERAL PUBLIC LICENSE", "3, 19 November 2007", 2007, "<https://fsf.org/>")),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, "
                "contributes to the creation of, or owns Covered Software."),
    ("CC-BY-4.0", _CC_TEXT.format("Attribution")),
    ("CC-BY-SA-4.0", _CC_TEXT.format("Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", _CC_TEXT.format("Attribution-NonCommercial")),
    ("CC-BY-NC-ND-4.0", _CC_TEXT.format("Attribution-NonCommercial-NoDerivatives")),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("GPL-3.0", "\"This License\" refers to version 3 of the GNU General Public License."),
    ("AGPL-3.0", "\"This License\" refers to version 3 of the GNU Affero General Public License."),
    ("LGPL-3.0", "As used herein, \"this License\" refers to version 3 of the GNU Lesser General Public License, and the \"GNU GPL\" refers to "
                 "version 3 of the GNU General Public License."),
    ("GPL-2.0", "This License applies to any program or other work which contains a notice placed by the copyright holder saying it may be "
                "distributed under the terms of this General Public License."),
    ("LGPL-2.1", "This License Agreement applies to any software library or other program which contains a notice placed by the copyright holder "
                 "or other authorized party saying it may be distributed under the terms of this Lesser General Public License"),
    ("Apache-2.0", "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document."),
    ("Apache-2.0", "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, "
                   "no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of"),
    ("MPL-2.0", "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC0-1.0", "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of "
                "Affirmer's Copyright and Related Rights"),
)


def _pairs(text: str) -> Counter:
    return Counter(text_shingles(pa.array([text]), 2, PUNCTUATION)[0].tolist())


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Licence notices of every text of ``docs`` (doc_id, text).

    Returns doc_id and licenses, an array of license, dice, start and end (bytes of the
    passage in UTF-8, end exclusive), by start; a text without any has an empty array.
    Each passage names the template with the highest coefficient, the longer of equals. Passages may lie anywhere in a line or run over several. Null texts
    count as empty; repeated rows and null ids each give a row.
    """
    known = [(name, pairs, sum(pairs.values())) for name, pairs in ((name, _pairs(text)) for name, text in templates)]
    wanted = np.unique(np.array([p for _, pairs, _ in known for p in pairs], np.uint64))

    def passages(pairs: np.ndarray, hits: np.ndarray) -> list[tuple]:
        """Best passages among the word pairs of a text: negated score and length, template, first and last pair."""
        found = []
        for number, (_, template, size) in enumerate(known):
            if len(hits) * (2 - threshold) < size * threshold:  # too few even if all were shared
                continue
            at = [i for i in hits.tolist() if int(pairs[i]) in template]
            most = int(size * (2 - threshold) / threshold)
            for k, first in enumerate(at):
                seen: Counter = Counter()
                shared = 0
                for last in at[k:]:
                    if last - first >= most:
                        break
                    pair = int(pairs[last])
                    seen[pair] += 1
                    shared += seen[pair] <= template[pair]
                    score = 2 * shared / (size + last - first + 1)
                    if score >= threshold:
                        found.append((-score, first - last, number, first, last))
        chosen: list[tuple] = []
        for passage in sorted(found):
            if all(passage[4] < c[3] or c[4] < passage[3] for c in chosen):
                chosen.append(passage)
        return sorted(chosen, key=lambda c: c[3])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part in chunks(batch):
                data, offsets = utf8(part.column("text"))
                starts, ends, first = word_spans(data, offsets, PUNCTUATION)
                pairs, begin = text_shingles(part.column("text"), 2, PUNCTUATION)
                at = np.minimum(np.searchsorted(wanted, pairs), len(wanted) - 1)
                hits = np.flatnonzero(wanted[at] == pairs)
                bounds = np.searchsorted(hits, begin)
                rows: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for row in np.flatnonzero(np.diff(bounds)):
                    own = hits[bounds[row]:bounds[row + 1]] - begin[row]
                    for score, _, number, low, high in passages(pairs[begin[row]:begin[row + 1]], own):
                        last = min(first[row] + high + 1, first[row + 1] - 1)
                        rows[row].append({"license": known[number][0], "dice": -score, "start": int(starts[first[row] + low] - offsets[row]),
                                          "end": int(ends[last] - offsets[row])})
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, kind)], ["doc_id", "licenses"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, licenses array<struct<license: string, dice: double, start: long, end: long>>")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and names of the licence notices in every document, and the best coefficient."""
    rows = find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return rows.select("doc_id", F.size("licenses").alias("n_notices"), F.array_sort(F.array_distinct("licenses.license")).alias("names"),
                       F.array_max("licenses.dice").alias("best_dice"), "licenses")
