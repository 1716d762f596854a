"""License rules on made-up notices, and phrase places against plain code."""

from __future__ import annotations

import re
from re import _parser

from spendlake.llm.licenses import PHRASES, detections, rules, scan


def labels(text):
    return sorted({d[2] for d in detections(text.lower().encode())})


def test_longer_grants_hide_the_names_inside_them():
    assert len(rules()) > 200
    assert labels("Licensed under the Apache License, Version 2.0.") == ["apache-2.0"]
    assert labels("SPDX-License-Identifier: GPL-2.0-or-later") == ["gpl-2.0"]
    assert labels("see the GNU Lesser General Public\nLicense v2.1") == ["lgpl-2.1"]
    assert labels("text is available under CC BY-SA 4.0 license: cc by-sa 4.0") == ["cc-by-sa"]
    assert labels("MIT License and, later, the Mozilla Public License") == ["mit", "mpl"]
    assert labels("I admit licensed drivers like apache helicopters") == []


def example(parsed, k):
    """A text that the parsed pattern matches; k picks among alternatives, and blanks are line breaks."""
    out = ""
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            out += chr(value)
        elif name == "IN":
            kind, first = value[k % len(value)]
            out += {"CATEGORY_SPACE": "\n", "CATEGORY_DIGIT": "4", "CATEGORY_NOT_SPACE": "x"}[str(first)] if str(kind) == "CATEGORY" else chr(first)
        elif name == "BRANCH":
            out += example(value[1][k % len(value[1])], k // 2)
        elif name == "SUBPATTERN":
            out += example(value[3], k)
        elif name == "MAX_REPEAT":
            out += example(value[2], k) * max(value[0], k % 2)
        else:
            assert name in ("AT", "ASSERT_NOT"), name
    return out


def test_no_keyword_hides_what_a_rule_matches(spark):
    texts = sorted({f"see {example(_parser.parse(r.pattern.pattern.decode()), k)}, here" for r in rules() for k in range(12)})
    got = {r.doc_id: r for r in scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    reached = set()
    for i, text in enumerate(texts):
        kept = []
        for k, rule in enumerate(rules()):
            for match in rule.pattern.finditer(text.encode()):
                reached.add(k)
                if not any(a <= match.start() and match.end() <= b for a, b, *_ in kept):
                    kept.append((*match.span(), rule.label, rule.confidence))
        assert kept and [tuple(d) for d in got[i].found] == kept, text
    assert len(reached) == len(rules())


def test_short_and_broken_notices(spark):
    expected = {
        "Released under the GNU GPL": "gpl", "see eclipse.org/legal/epl-v10.html": "epl", "All rights\nreserved": "proprietary",
        "Creative\nCommons Attribution": "cc-by", "licensed under GPLv3.": "gpl-3.0", "License: GPL v2": "gpl-2.0", "license=MIT": "mit", "Eclipse Public License v1.0": "epl-1.0",
        "licensed under LGPLv2.1": "lgpl-2.1", "licensed under LGPLv2": "lgpl-2.0", "SPDX-License-Identifier: LGPL-2.1-only": "lgpl-2.1",
        "a limit for the library": "",
    }
    got = scan(spark.createDataFrame([(t, t) for t in expected], "doc_id string, text string")).collect()
    assert {r.doc_id: r.labels for r in got} == expected


def test_phrase_places(spark):
    rows = [
        "x GNU General-Public license, y apache license apache LICENSE", "cc by", "cc-by 4.0", "mit  license é mit\nlicense", "", None,
        "admit license", "gnu general public", "mit license" + " w" * 5000 + " cc by",
    ]
    got = {r.doc_id: r for r in scan(spark.createDataFrame([(i, t, "z") for i, t in enumerate(rows)], "doc_id long, text string, labels string")).collect()}
    for i, text in enumerate(rows):
        ws = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").lower().encode())
        places = [(k, v) for k in range(len(ws)) for p, v in PHRASES.items() if ws[k : k + len(p.split())] == p.encode().split()]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(ws), len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({v for _, v in places})) and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert 0 <= r.score <= 1
    assert scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_many_notices_in_one_text():
    text = b"released under the gnu gpl. spdx-license-identifier: mit\n" * 20_000
    found = detections(text)
    assert len(found) >= 40_000
    spans = sorted((a, -b) for a, b, _, _ in found)
    assert len(spans) == len(set(spans))
