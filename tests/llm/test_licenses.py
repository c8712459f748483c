"""License scans against a plain comparison of all passages with all templates."""

from __future__ import annotations

import re
import textwrap

from meterflow.llm import licenses

MIT, BSD, ISC = (max((t for n, t in licenses.TEMPLATES if n == name), key=len) for name in ("MIT", "BSD-3-Clause", "ISC"))
# Texts made up for the test.
TEXTS = [
    (1, "Some words first.\nReleased under the MIT License.\nAnd more. Licensed under CC BY-NC 4.0. The end"),
    (2, "RELEASED  under the mit-license!"),
    (3, "This work is licensed under the GNU General Public License, version 2."),
    (4, "This work is licensed under the GNU Public License, version 3."),
    (5, licenses.TEMPLATES[1][1]),
    (6, None),
    (7, ""),
    (8, "license. license license license. \n\n ... "),
    (9, "word " * 50_000 + "\nReleased under the MIT License."),
    (1, "Released under the MIT License."),
    (10, "MIT License\n\nCopyright (c) 2020 Nobody\n\n" + textwrap.fill(MIT, 76) + "\n\nTHE SOFTWARE IS PROVIDED AS IS\n"),
    (11, "/*\n * " + textwrap.fill(ISC, 70).replace("\n", "\n * ") + "\n */\nint main() {\n"),
    (12, "Some words first.\n" + textwrap.fill(BSD, 79) + "\nAnd more of the same, in all."),
    (13, "released under the MIT license " * 200),
    (14, "Released under the MIT License.\n" * 3 + "2.0\nThis program is free software;\n"),
]


def plain_matches(text):
    pieces = [re.findall(r"[^\W_]+", p.lower()) for p in re.split(r"[\r\n]+|(?<=[.!?;:])\s+", text or "")]
    pieces, runs = [p for p in pieces if p], []
    for first in range(len(pieces)):
        for last in range(first + 1, len(pieces) + 1):
            words = [w for p in pieces[first:last] for w in p]
            mine, scores = {f"{a} {b}" for a, b in zip(words, words[1:])}, []
            for name, bigrams in licenses.template_bigrams():
                scores.append((2 * len(mine & set(bigrams)) / (len(mine) + len(bigrams)), name))
            if max(scores)[0] >= 0.8:
                runs.append((-max(scores)[0], last - first, first, max(scores)[1]))
    out, taken = [], set()
    for dice, length, first, name in sorted(runs):
        if not taken & set(range(first, first + length)):
            taken |= set(range(first, first + length))
            out.append((name, round(-dice, 6)))
    return out


def test_matches_equal_a_plain_comparison(spark):
    frame = spark.createDataFrame([(*t, "x", 1) for t in TEXTS], "doc_id long, text string, license string, bigrams int")
    found = [(r.doc_id, r.license, round(r.dice, 6)) for r in licenses.find_licenses(frame).collect()]
    want = [(doc, *match) for doc, text in TEXTS for match in plain_matches(text)]
    assert sorted(found) == sorted(want)
    assert len(want) >= 9

    report = {(r.doc_id, r.license): r.n_passages for r in licenses.license_report(licenses.find_licenses(frame)).collect()}
    assert report[1, "MIT"] == 2
    assert licenses.find_licenses(frame.limit(0)).count() == 0


def test_wrapped_notices_are_found_whole_and_fragments_are_not(spark):
    frame = spark.createDataFrame([t for t in TEXTS if t[0] >= 10], "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in licenses.find_licenses(frame).collect())
    assert found == [(10, "MIT"), (11, "ISC"), (12, "BSD-3-Clause"), (13, "MIT"), (14, "MIT"), (14, "MIT"), (14, "MIT")]


def test_versions_of_a_notice_are_told_apart(spark):
    notices = [(v, textwrap.fill(t, 72)) for v, t in licenses.TEMPLATES if t.startswith("This program is free software")]
    frame = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(notices)], "doc_id long, text string")
    found = sorted((r.doc_id, r.license, r.dice) for r in licenses.find_licenses(frame).collect())
    assert found == [(0, "GPL-2.0", 1.0), (1, "GPL-3.0", 1.0)]


def test_reserved_rights_are_reported(spark):
    frame = spark.createDataFrame([(1, "Made up for the test.\nAll rights reserved.\n")], "doc_id long, text string")
    assert [r.license for r in licenses.find_licenses(frame).collect()] == ["LicenseRef-All-Rights-Reserved"]
