"""License scans: passages of documents compared to license templates.

Texts are cut into pieces (lines and sentences) and normalised. Every piece, and
every run of consecutive pieces about as long as a template, is a passage: short
notices stand on a line, longer ones are wrapped over many. Passages are compared
to whole templates by the Dice coefficient of their distinct word bigrams. Texts
that lack too many of a template's bigrams are not compared to it, which loses no
match. Everything is made of SQL expressions, and only matches leave the scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_DICE = 0.8
# Runs of several pieces have at most this many times the words that a match has distinct bigrams.
SPARE_WORDS = 1.25
_BREAKS = r"[\r\n]+|(?<=[.!?;:])\s+"
_NO_WORD = r"[^\p{L}\p{N}]+"

# Names (SPDX identifiers) and the wording of notices and grants under which texts and code are published.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation; either version 2 of the License, or "
        "(at your option) any later version.",
    ),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC0-1.0", "Released under CC0 1.0, dedicated to the public domain."),
    # No license at all; SPDX reserves the prefix for names of one's own.
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)


def template_bigrams(templates: tuple[tuple[str, str], ...] = TEMPLATES) -> list[tuple[str, list[str]]]:
    """The license and the distinct word bigrams of every template that has any."""
    out = []
    for name, text in templates:
        words = re.findall(r"[^\W_]+", text.lower())
        if len(words) > 1:
            out.append((name, sorted({f"{a} {b}" for a, b in zip(words, words[1:])})))
    return out


def _words(text: Column) -> Column:
    """The normalised words of a text, none for one without any."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), _NO_WORD, " "), " "), lambda w: w != "")


def _bigrams(words: Column) -> Column:
    """The word bigrams of an array of words, repeats included."""
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    # The missing partner of the last word makes its bigram null.
    return F.filter(F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b)), lambda b: b.isNotNull())


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _runs(pieces: Column, known: Column, most: Column) -> Column:
    """Runs of consecutive pieces (first, pieces and words): every single one, longer ones up to ``most`` words.

    Runs of several pieces start where one of the ``known`` bigrams does: others
    only get closer to a template without their first piece.
    """
    none = F.struct(F.array().cast("array<string>").alias("words"), F.array().cast("array<array<string>>").alias("runs"))

    def longer(found: Column, piece: Column) -> Column:
        words = F.concat(found["words"], F.slice(piece["words"], 1, most + 1))
        grown = _bound(
            words,
            lambda w: F.struct(
                w.alias("words"),
                F.when(F.size(w) <= most, F.concat(found["runs"], F.array(w))).otherwise(found["runs"]).alias("runs"),
            ),
        )
        return F.when(F.size(found["words"]) > most, found).otherwise(grown)

    def starting(piece: Column, at: Column) -> Column:
        single = F.array(F.struct(at.alias("first"), F.lit(1).alias("pieces"), piece["words"].alias("words")))
        # Every piece has a word, so no run within the bound has more pieces than words.
        after = F.slice(pieces, at + 1, most)
        opening = F.concat(piece["words"], F.slice(F.coalesce(F.get(pieces, at + 1)["words"], F.array().cast("array<string>")), 1, 1))
        several = F.transform(
            F.aggregate(after, none, longer)["runs"],
            lambda words, k: F.struct(at.alias("first"), (k + 1).alias("pieces"), words.alias("words")),
        )
        several = F.filter(several, lambda run: run["pieces"] > 1)
        return F.when(
            (F.size(piece["words"]) < most) & F.arrays_overlap(_bigrams(opening), known), F.concat(single, several)
        ).otherwise(single)

    return F.flatten(F.transform(pieces, starting))


def find_licenses(
    documents: DataFrame,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    least_dice: float = LEAST_DICE,
    key: str = "doc_id",
) -> DataFrame:
    """Columns doc_id, license, dice and passage, one row per passage that matches a template.

    A passage goes to the template with the highest coefficient, among equal
    ones to the last license by name. Of passages that overlap, the one with the
    highest coefficient counts, among equal ones the shortest, then the first.
    Pieces of a passage are joined by line breaks. Repeated passages and rows are
    matched each time. Null and empty texts have no passages.
    """
    known = template_bigrams(templates)
    if not 0 < least_dice <= 1 or not known:
        raise ValueError("least_dice must be in (0, 1] and the templates must have words")
    # A match of n with m bigrams needs n within these factors of m, and as many in common.
    least_part = least_dice / (2 - least_dice)
    vocabulary = sorted({b for _, bigrams in known for b in bigrams})
    table = F.array(
        *[F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, bigrams)).alias("bigrams")) for name, bigrams in known]
    )

    def enough(template: Column, bigrams: Column) -> Column:
        common = F.size(F.array_intersect(template["bigrams"], bigrams))
        return common >= F.size(template["bigrams"]) * (least_part - 1e-9)

    in_text = F.array_distinct(F.filter(_bound(_words(F.col("text")), _bigrams), lambda b: b.isin(vocabulary)))
    fitting = _bound(in_text, lambda bigrams: F.filter(table, lambda t: enough(t, bigrams)))
    likely = documents.select(F.col(key).alias("doc_id"), "text", fitting.alias("fitting")).where(F.size("fitting") > 0)

    pieces = F.transform(F.split("text", _BREAKS), lambda p: F.struct(p.alias("passage"), _words(p).alias("words")))
    pieces = F.filter(pieces, lambda p: F.size(p["words"]) > 0)
    largest = F.array_max(F.transform("fitting", lambda t: F.size(t["bigrams"])))
    # Texts repeat some of their bigrams, so a run may have a few more words than the bound of distinct ones.
    most = F.ceil(largest * (SPARE_WORDS / least_part)).cast("int") + 1

    def best(run: Column) -> Column:
        def compared(bigrams: Column) -> Column:
            dice = F.transform(
                "fitting",
                lambda t: F.struct(
                    (2 * F.size(F.array_intersect(t["bigrams"], bigrams)) / (F.size(t["bigrams"]) + F.size(bigrams))).alias("dice"),
                    t["license"].alias("license"),
                ),
            )
            return F.array_max(dice)

        return _bound(
            _bound(F.array_distinct(_bigrams(run["words"])), compared),
            lambda b: F.struct(
                b["dice"].alias("dice"),
                (-run["pieces"]).alias("shortness"),
                (-run["first"]).alias("earliness"),
                b["license"].alias("license"),
            ),
        )

    def apart(one: Column, other: Column) -> Column:
        return (-one["earliness"] - one["shortness"] <= -other["earliness"]) | (
            -other["earliness"] - other["shortness"] <= -one["earliness"]
        )

    matches = F.filter(
        F.transform(_runs(F.col("pieces"), F.flatten(F.transform("fitting", lambda t: t["bigrams"])), F.col("most")), best),
        lambda m: m["dice"] >= least_dice,
    )
    kind = "array<struct<dice:double,shortness:int,earliness:int,license:string>>"
    chosen = F.aggregate(
        F.sort_array(matches, asc=False).cast(kind),
        F.array().cast(kind),
        lambda kept, m: F.when(F.forall(kept, lambda k: apart(k, m)), F.concat(kept, F.array(m))).otherwise(kept),
    )
    found = likely.select("doc_id", "fitting", pieces.alias("pieces"), most.alias("most"))
    found = found.select("doc_id", "pieces", F.explode(chosen).alias("found"))
    passage = F.array_join(F.slice("pieces", 1 - F.col("found.earliness"), -F.col("found.shortness"))["passage"], "\n")
    return found.select("doc_id", "found.license", "found.dice", passage.alias("passage"))


def license_report(found: DataFrame) -> DataFrame:
    """Per document and license, the number of matching passages, the best coefficient and its passage."""
    return found.groupBy("doc_id", "license").agg(
        F.count(F.lit(1)).alias("n_passages"),
        F.max("dice").alias("dice"),
        F.max_by("passage", F.struct("dice", "passage")).alias("passage"),
    )
