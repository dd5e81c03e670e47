"""Licences of files: notices compared with templates, and inheritance from licence files above.

Templates are full licence texts, the headers they ask for, and the names of licences. A file is compared
with them by the cosine of sparse TF-IDF vectors, first as a whole, then by passages, paragraphs, lines and
sentences that may be notices. A file whose text is mostly its notice is a licence file; it covers its folder
and all below, so a file without a notice takes the licence of the nearest folder above that has one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.session import ship_package

#: Full licence texts, one file each.
TEXTS = Path(__file__).parent / "license_texts"
#: Names of each licence in notices; words that any notice may have are left out of the comparison.
NAMES = {
    "0BSD": ["0BSD", "Zero-Clause BSD", "BSD Zero Clause"],
    "AGPL-3.0": ["AGPL 3", "GNU AGPL 3", "GNU Affero General Public License 3", "Affero General Public License"],
    "Apache-1.1": ["Apache 1.1", "Apache Software License 1.1"],
    "Apache-2.0": ["Apache 2", "Apache Software License 2"],
    "BSD-2-Clause": ["BSD 2-Clause", "BSD 2-Clause Simplified", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "Use of this is governed by a BSD 3-Clause", "BSD 3-Clause New or Revised", "New BSD", "Revised BSD",
                     "Use of this is governed by a BSD-style license"],
    "BSL-1.0": ["BSL 1", "Boost Software License 1"],
    "CC0-1.0": ["CC0 1", "Dedicated to the public domain under CC0 1", "Creative Commons Zero 1 Universal", "creativecommons publicdomain zero 1"],
    "GPL-1.0": ["GPL", "GNU GPL", "GNU General Public License", "GPL 1"],
    "GPL-2.0": ["GPL 2", "GNU GPL 2", "GNU General Public License 2"],
    "GPL-3.0": ["GPL 3", "GNU GPL 3", "GNU General Public License 3"],
    "ISC": ["ISC"],
    "LGPL-2.0": ["LGPL 2", "GNU LGPL 2", "GNU Library General Public License 2"],
    "LGPL-2.1": ["LGPL 2.1", "GNU LGPL 2.1", "GNU Lesser General Public License 2.1"],
    "LGPL-3.0": ["LGPL 3", "GNU LGPL 3", "GNU Lesser General Public License 3"],
    "MIT": ["MIT"],
    "MPL-1.1": ["MPL 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["MPL 2", "Mozilla Public License 2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["Unlicense"],
}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution ShareAlike", "BY-NC": "Attribution NonCommercial", "BY-ND": "Attribution NoDerivatives",
                    "BY-NC-SA": "Attribution NonCommercial ShareAlike", "BY-NC-ND": "Attribution NonCommercial NoDerivatives"}
APACHE_HEADER = """you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the
Free Software Foundation, either version {1} of the License, or (at your option) any later version."""
GNU_REST = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received a copy of the GNU {0} along with this program."""
HEADERS = [
    ("Apache-2.0", f'Licensed under the Apache License, Version 2.0 (the "License"); {APACHE_HEADER}'),
    ("Apache-2.0", f"""Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file
        distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to You under the Apache
        License, Version 2.0 (the "License"); {APACHE_HEADER}"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
        with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *[(f"{short}-{version}", text.format(name, version)) for text in (GNU_HEADER, f"{GNU_HEADER} {GNU_REST}") for short, name, version in (
        ("AGPL", "Affero General Public License", "3.0"), ("GPL", "General Public License", "2.0"), ("GPL", "General Public License", "3.0"),
        ("LGPL", "Lesser General Public License", "2.1"), ("LGPL", "Lesser General Public License", "3.0"))],
]
#: A text, line or sentence is compared with the templates only if it has one of these.
HINT = r"(?i)licen[sc]|copyright|spdx|public domain|creative ?commons|\bCC[ -]?(BY|0)"
#: Paragraphs with one of these may belong to one notice.
LEGAL = re.compile(HINT + r"|permission|permitted|redistribut|warrant|liab")
TERM = re.compile(r"0bsd|[a-z]+?(?=v[0-9])|[a-z]+|[1-9][0-9]*")
#: Words that notices of any licence have around its name.
COMMON = set("""a all an and any are as at available be can code details distributed either file files for found from full http https id identifier in
    information is it its later licence licenced licences license licensed licenses licensing more of on only open opensource option or org our
    please project published released root see software source spdx subject terms text that the their this to under use v version which with
    work www you your""".split())
#: Who holds the copyright says nothing about the licence.
HOLDER = re.compile(r"(?im)^\W*(?:spdx-filecopyrighttext|copyright\W*(?:\(c\)|©|[0-9[<{])|\(c\)|©)(?:(?!licen[sc]ed|released|distributed|"
                    r"spdx-license|all rights reserved)[^\n])*|\ball rights reserved\b\.?")
COMMENT = re.compile(r"\s*(?:#|//|/?\*|--|;|%)")
COMMENT_END = re.compile(r"""(?:\*/|-->|\"{3}|'{3})\s*$""")
SENTENCE_END = re.compile(r"(?<=[.!?;])\s+(?![0-9])")
#: Least cosine of a notice, and least share of a file's characters in its notices for a licence file.
LIKE, MOSTLY = 0.8, 0.5

FOUND = "path string, license string, cosine double, share double"


def standard_templates() -> list[tuple[str, str]]:
    """Licence and text of every template."""
    texts = {file.stem: file.read_text(encoding="utf-8") for file in sorted(TEXTS.glob("*.txt"))}
    # The Affero text follows that of the GPL except for its name and one section.
    texts["AGPL-3.0"] = re.sub(r"(?i)GNU\s+General", "GNU Affero General", texts["GPL-3.0"])
    names = [(license, name) for license, own in NAMES.items() for name in own]
    names += [(f"CC-{short}-{version}", f"{name} {version}") for short, long in CREATIVE_COMMONS.items() for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
              for name in (f"CC {short}", f"Creative Commons {long}", f"Creative Commons {long} International", f"creativecommons {short}")]
    return [*texts.items(), *HEADERS, *names]


def terms_of(text: str) -> Counter[str]:
    return Counter(t for t in TERM.findall(text.lower()) if t not in COMMON)


class Templates:
    """Unit TF-IDF vectors of the templates, by term."""

    def __init__(self, templates: list[tuple[str, str]]):
        templates = sorted(templates)
        own = [terms_of(HOLDER.sub("", text)) for _, text in templates]
        inside = Counter(t for terms in own for t in terms)
        self.licenses = [license for license, _ in templates]
        self.rows = {t: i for i, t in enumerate(inside)}
        self.idf = np.array([math.log((1 + len(own)) / (1 + n)) + 1 for n in inside.values()])
        self.unknown = math.log(1 + len(own)) + 1
        self.weights = np.zeros((len(inside), len(own)))
        for i, terms in enumerate(own):
            self.weights[[self.rows[t] for t in terms], i] = list(terms.values())
        self.weights *= self.idf[:, None]
        self.weights /= np.maximum(np.sqrt((self.weights ** 2).sum(axis=0)), 1e-9)

    def nearest(self, text: str) -> tuple[float, str]:
        """Cosine and licence of the most similar template; ties go to the first licence by name."""
        terms = terms_of(text)
        known = [(self.rows[t], n) for t, n in terms.items() if t in self.rows]
        if not known:
            return 0.0, ""
        rows, counts = map(np.array, zip(*known))
        weights = counts * self.idf[rows]
        others = sum(n * n for t, n in terms.items() if t not in self.rows) * self.unknown ** 2
        cosines = np.round(weights @ self.weights[rows] / math.sqrt(weights @ weights + others), 6)
        best = int(cosines.argmax())
        return float(cosines[best]), self.licenses[best]

    def notice(self, text: str, like: float) -> tuple[str | None, float | None, float | None]:
        """Licence and cosine of a text's notice, and the share of the text in notices.

        Larger parts are compared first, and smaller ones only where those are like no template. The
        notice found in the largest part decides, then the most similar one.
        """
        parts = passages(HOLDER.sub("", text))
        size = sum(len(p) for passage in parts for p in passage)
        found, covered = [], 0
        hinted = re.compile(HINT).search

        def matches(part: str, level: int) -> bool:
            nonlocal covered
            cosine, license = self.nearest(part)
            if cosine >= like:
                found.append((level, -cosine, license))
                covered += len(part)
            return cosine >= like

        if not matches("\n".join(p for passage in parts for p in passage), 0):
            for passage in parts:
                if not LEGAL.search(passage[0]) or matches("\n".join(passage), 1):
                    continue
                for paragraph in passage:
                    if hinted(paragraph) and not (len(passage) > 1 and matches(paragraph, 2)):
                        if not sum([matches(line, 3) for line in paragraph.split("\n") if hinted(line)]):
                            for sentence in SENTENCE_END.split(paragraph):
                                if hinted(sentence):
                                    matches(sentence, 4)
        if not found:
            return None, None, None
        _, less, license = min(found)
        return license, -less, min(1.0, covered / max(1, size))


def passages(text: str) -> list[list[str]]:
    """Paragraphs of a text, those in a row that may be one notice together; comments and code are apart."""
    paragraphs, lines, before = [], [], None
    for line in [*text.split("\n"), ""]:
        comment = bool(COMMENT.match(line))
        blank = not re.search(r"\w", line)
        if lines and (blank or comment != before):
            paragraphs.append("\n".join(lines))
            lines = []
        if not blank:
            lines.append(line.strip())
            before = None if COMMENT_END.search(line) else comment
    grouped: list[list[str]] = []
    legal = False
    for paragraph in paragraphs:
        now = bool(LEGAL.search(paragraph))
        if now and legal:
            grouped[-1].append(paragraph)
        else:
            grouped.append([paragraph])
        legal = now
    return grouped


def match_notices(files: DataFrame, templates: list[tuple[str, str]] | None = None, like: float = LIKE, text: str = "text") -> DataFrame:
    """path, license, cosine and ``share`` of the file in its notices, for every file that has one.

    The whole text is looked at. Of several rows with one path, the most similar notice counts.
    """
    ship_package(files.sparkSession)
    shared = files.sparkSession.sparkContext.broadcast(Templates(templates or standard_templates()))

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(path, *shared.value.notice(value, like)) for path, value in zip(batch["path"], batch["text"])]
            yield pd.DataFrame([f for f in found if f[1]], columns=["path", "license", "cosine", "share"])

    noted = files.where(F.col(text).rlike(HINT)).select("path", F.col(text).alias("text")).mapInPandas(match, FOUND)
    best = noted.groupBy("path").agg(F.min(F.struct((-F.col("cosine")).alias("less"), "license", (-F.col("share")).alias("rest"))).alias("b"))
    return best.select("path", "b.license", (-F.col("b.less")).alias("cosine"), (-F.col("b.rest")).alias("share"))


def file_licenses(files: DataFrame, templates: list[tuple[str, str]] | None = None, text: str = "text") -> DataFrame:
    """path, license, cosine and ``license_from`` of every file.

    ``license_from`` is the file itself or the folder whose licence file covers it; all three are null
    where neither exists. Of several licence files in a folder, the most similar one counts. A file whose
    path is null has no licence; null and empty texts have no notice. Repeated rows stay.
    """
    folder = lambda path: F.regexp_replace(path, "[^/]*$", "")
    notices = match_notices(files.where("path is not null"), templates, text=text)
    covering = notices.where(F.col("share") >= MOSTLY).groupBy(folder(F.col("path")).alias("above")).agg(
        F.min(F.struct((-F.col("cosine")).alias("less"), "license")).alias("b"))
    folders = files.where("path is not null").select(folder(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.when(n == 0, F.lit("")).otherwise(
        F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))
    inherited = folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(covering, "above").groupBy("folder").agg(
        F.max(F.struct(F.length("above").alias("depth"), "above", F.col("b.license").alias("license"), (-F.col("b.less")).alias("cosine"))).alias("i"))
    placed = files.select(*[c for c in files.columns if c not in (text, "license", "cosine", "license_from", "share", "folder", "i")],
                          folder(F.col("path")).alias("folder"))
    own = notices.select("path", F.struct("license", "cosine", F.col("path").alias("license_from")).alias("own"))
    return placed.join(own, "path", "left").join(inherited, "folder", "left").select(
        *[c for c in placed.columns if c != "folder"],
        F.coalesce("own.license", "i.license").alias("license"), F.coalesce("own.cosine", "i.cosine").alias("cosine"),
        F.coalesce("own.license_from", "i.above").alias("license_from"))
