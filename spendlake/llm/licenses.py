"""License notices found by ordered signature rules.

Each rule is a regular expression with a keyword that must occur before it is
tried. Where detections overlap, those of the rule named first win: anything
inside a kept detection's span is dropped, so a full grant hides the bare name
that it contains. Fixed phrases are counted separately, whatever the rules say.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendlake.llm import words
from spendlake.llm.tasks import map_batches, texts

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
_ENDS = np.ones(256, bool)
_ENDS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: Label, keywords of which each name holds one, pattern of the license's name, pattern of its identifier.
#: Names within names come after the longer ones. In identifiers ``-?`` stands before a version, which may also have a v.
NAMES = """
agpl-3.0 | affero | gnu affero general public licen[sc]e,? (?:version |v)3 | agpl-?3(?:\\.0)?
agpl | affero | (?:gnu )?affero general public licen[sc]e | agpl
lgpl-2.1 | lesser | gnu lesser general public licen[sc]e,? (?:version |v)2\\.1 | lgpl-?2\\.1
lgpl-2.0 | lesser|library | gnu library general public licen[sc]e,? (?:version |v)2 | lgpl-?2(?:\\.0)?
lgpl-3.0 | lesser | gnu lesser general public licen[sc]e,? (?:version |v)3 | lgpl-?3(?:\\.0)?
lgpl | lesser|library | gnu (?:lesser|library) general public licen[sc]e | lgpl
gfdl | free documentation | gnu free documentation licen[sc]e | gfdl(?:-?1\\.[123])?
gpl-1.0 | general public | gnu general public licen[sc]e,? (?:version |v)1 | gpl-?1(?:\\.0)?
gpl-2.0 | general public | gnu general public licen[sc]e,? (?:version |v)2 | gpl-?2(?:\\.0)?
gpl-3.0 | general public | gnu general public licen[sc]e,? (?:version |v)3 | gpl-?3(?:\\.0)?
gpl | general public|gnu gpl | gnu (?:general public licen[sc]e|gpl) | gpl
apache-1.0 | apache | apache (?:software )?licen[sc]e,? (?:version |v)?1\\.0 | apache-?1\\.0
apache-1.1 | apache | apache (?:software )?licen[sc]e,? (?:version |v)?1\\.1 | apache-?1\\.1
apache-2.0 | apache | apache (?:software )?licen[sc]e,? (?:version |v)?2(?:\\.0)? | apache-?2(?:\\.0)?
apache | apache | apache (?:software |public )?licen[sc]e | apache
mit-0 | attribution | mit no attribution(?: licen[sc]e)? | mit-0
mit | mit|expat | (?:mit|expat)(?:/x11)? licen[sc]e | mit
x11 | x11 | x11 licen[sc]e | x11
bsd-0 | bsd | (?:zero[- ]clause|0-clause) bsd licen[sc]e | 0bsd
bsd-2-clause | bsd | (?:simplified bsd|2-clause bsd|bsd 2-clause|freebsd) licen[sc]e | bsd-2-clause
bsd-3-clause | bsd | (?:(?:new|modified|revised|3-clause) bsd|bsd 3-clause) licen[sc]e | bsd-3-clause
bsd-4-clause | bsd | (?:original bsd|4-clause bsd|bsd 4-clause) licen[sc]e | bsd-4-clause
bsd | bsd | bsd(?:-style)? licen[sc]e | bsd
mpl-1.1 | mozilla | mozilla public licen[sc]e,? (?:version |v)?1\\.1 | mpl-?1\\.1
mpl-2.0 | mozilla | mozilla public licen[sc]e,? (?:version |v)?2(?:\\.0)? | mpl-?2(?:\\.0)?
mpl | mozilla | mozilla public licen[sc]e | mpl
epl-1.0 | eclipse | eclipse public licen[sc]e,? (?:-? ?version |-? ?v)?1(?:\\.0)? | epl-?1(?:\\.0)?
epl-2.0 | eclipse | eclipse public licen[sc]e,? (?:-? ?version |-? ?v)?2(?:\\.0)? | epl-?2(?:\\.0)?
epl | eclipse | eclipse public licen[sc]e | epl
eupl | european union | european union public licen[sc]e | eupl(?:-?1\\.[012])?
cddl | common development | common development and distribution licen[sc]e | cddl(?:-?1\\.[01])?
cpl | common public | common public licen[sc]e | cpl-?1\\.0
artistic | artistic | (?:perl )?artistic licen[sc]e(?:,? (?:version )?[12]\\.0)? | artistic-?[12]\\.0
isc | isc | isc licen[sc]e | isc
zlib | zlib | zlib(?:/libpng)? licen[sc]e | zlib
boost | boost | boost software licen[sc]e | bsl-?1\\.0
unlicense | unlicense | the unlicense | unlicense
wtfpl | what the | do what the f\\S+ you want to public licen[sc]e | wtfpl
python | python | python (?:software foundation )?licen[sc]e | (?:psf|python)-?2\\.0
postgresql | postgresql | postgresql licen[sc]e | postgresql
openssl | openssl | openssl licen[sc]e | openssl
php | php | php licen[sc]e | php-?3\\.0\\d?
ruby | ruby | ruby licen[sc]e | ruby
ofl | open font | (?:sil )?open font licen[sc]e | ofl-?1\\.[01]
odbl | open database|open data commons | open (?:data commons )?(?:open )?database licen[sc]e | odbl-?1\\.0
odc-by | open data commons | open data commons attribution licen[sc]e | odc-by-?1\\.0
ms-pl | microsoft public | microsoft public licen[sc]e | ms-pl
ms-rl | microsoft reciprocal | microsoft reciprocal licen[sc]e | ms-rl
ncsa | illinois | university of illinois/ncsa open source licen[sc]e | ncsa
afl | academic free | academic free licen[sc]e | afl-?[123]\\.[01]
osl | open software | open software licen[sc]e | osl-?[123]\\.0
busl | business source | business source licen[sc]e | busl-?1\\.1
sspl | server side public | server side public licen[sc]e | sspl-?1\\.0
cc0 | cc0 | cc0(?: 1\\.0)?(?: universal)? | cc0-?1\\.0
cc-by-nc-nd | creative commons | creative commons attribution[- ]non-?commercial[- ]no-?deriv(?:ative)?s | cc[- ]by-nc-nd(?:[- ]\\d\\.\\d)?
cc-by-nc-sa | creative commons | creative commons attribution[- ]non-?commercial[- ]share-?alike | cc[- ]by-nc-sa(?:[- ]\\d\\.\\d)?
cc-by-nc | creative commons | creative commons attribution[- ]non-?commercial | cc[- ]by-nc(?:[- ]\\d\\.\\d)?
cc-by-nd | creative commons | creative commons attribution[- ]no-?deriv(?:ative)?s | cc[- ]by-nd(?:[- ]\\d\\.\\d)?
cc-by-sa | creative commons | creative commons attribution[- ]share-?alike | cc[- ]by-sa(?:[- ]\\d\\.\\d)?
cc-by | creative commons | creative commons attribution | cc[- ]by(?:[- ]\\d\\.\\d)?
"""

#: Label, keyword and pattern of terms and addresses that stand without a license's name.
TERMS = """
mit | permission is hereby | permission is hereby granted,? free of charge,? to any person obtaining a copy
isc | permission to use | permission to use,? copy,? modify,? and/or distribute this software for any purpose
bsd | redistribution and use | redistribution and use in source and binary forms,? with or without modification
bsd-3-clause | endorse or promote | may be used to endorse or promote products derived from
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software
zlib | as-is | this software is provided ['"]as-is['"],? without any express or implied warranty
gpl | free software foundation | under the terms of the gnu general public licen[sc]e as published by the free software foundation
gpl | gnu.org | gnu\\.org/licenses/(?:old-licenses/)?gpl
lgpl | gnu.org | gnu\\.org/licenses/(?:old-licenses/)?lgpl
agpl | gnu.org | gnu\\.org/licenses/agpl
apache-2.0 | apache.org | apache\\.org/licenses/license-2\\.0
mpl-2.0 | mozilla.org | mozilla\\.org/mpl/2\\.0
epl | eclipse.org | eclipse\\.org/legal/epl
boost | boost.org | boost\\.org/license_1_0
unlicense | unlicense.org | unlicense\\.org
unlicense | public domain | free and unencumbered software released into the public domain
public-domain | public domain | (?:released|placed|dedicated) (?:in|to|into) the public domain
ofl | scripts.sil.org | scripts\\.sil\\.org/ofl
cc0 | creativecommons.org | creativecommons\\.org/publicdomain/zero
cc-by-nc-nd | creativecommons.org | creativecommons\\.org/licenses/by-nc-nd
cc-by-nc-sa | creativecommons.org | creativecommons\\.org/licenses/by-nc-sa
cc-by-nc | creativecommons.org | creativecommons\\.org/licenses/by-nc
cc-by-nd | creativecommons.org | creativecommons\\.org/licenses/by-nd
cc-by-sa | creativecommons.org | creativecommons\\.org/licenses/by-sa
cc-by | creativecommons.org | creativecommons\\.org/licenses/by
proprietary | all rights reserved | all rights reserved
"""

#: How a name or identifier is used, from the surest to the weakest, each with its confidence.
USES = (
    (0.99, "spdx", "identifier", r"spdx-license-identifier:\s*(?:{})\b"),
    (0.95, "under", "name", r"(?:licen[sc]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?(?:{})"),
    (0.9, "licen", "identifier", r"(?:licen[sc]ed under|licen[sc]e[:=]) ?(?:the )?[\"']?(?:{})(?!\w|\.\w)"),
    (0.8, "", "name", r"\b(?:{})"),
)


class Rule(NamedTuple):
    label: str
    keywords: tuple[bytes, ...]
    needs: bytes
    pattern: re.Pattern
    confidence: float


def _table(text: str) -> list[list[str]]:
    return [re.split(r" \| ", line) for line in text.strip().splitlines()]


@cache
def rules() -> list[Rule]:
    """All rules, highest priority first."""
    found = []
    for confidence, needs, part, use in USES:
        for label, keyword, name, identifier in _table(NAMES):
            keywords = tuple(k.encode() for k in keyword.split("|")) if part == "name" else ()
            pattern = use.format(name if part == "name" else identifier.replace("-?", "(?:-?v?| v)"))
            pattern = pattern.replace(" ?", r"\s*").replace(" ", r"\s+")
            found.append(Rule(label, keywords, needs.encode(), re.compile(pattern.encode()), confidence))
        if confidence == 0.95:
            for label, keyword, pattern in _table(TERMS):
                compiled = re.compile(pattern.replace(" ", r"\s+").encode())
                found.append(Rule(label, (keyword.encode(),), b"", compiled, 0.3 if label == "proprietary" else 0.9))
    return found


def detections(text: bytes) -> list[tuple[int, int, str, float]]:
    """Kept detections (start, end, label, confidence) of a lower-case text."""
    flat = None
    seen: dict[bytes, bool] = {}
    kept: list[tuple[int, int, str, float]] = []
    starts: list[int] = []
    reach: list[int] = []
    for rule in rules():
        for word in (rule.needs, *rule.keywords):
            if word not in seen:
                # Keywords may be broken over lines.
                flat = b" ".join(text.split()) if flat is None and b" " in word else flat
                seen[word] = word in (flat if b" " in word else text)
        if seen[rule.needs] and (not rule.keywords or any(seen[k] for k in rule.keywords)):
            before = len(kept)
            for match in rule.pattern.finditer(text):
                a, b = match.span()
                # Only matches of earlier rules can hold this one; of those that begin no later, the one reaching furthest decides.
                k = bisect_right(starts, a)
                if not k or reach[k - 1] < b:
                    kept.append((a, b, rule.label, rule.confidence))
            if len(kept) > before:
                spans = sorted((a, b) for a, b, _, _ in kept)
                starts, reach = [a for a, _ in spans], list(accumulate((b for _, b in spans), max))
    return kept


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    phrases = {}
    for phrase, label in PHRASES.items():
        data = np.frombuffer(phrase.encode(), np.uint8)
        spans = words.split(data, np.array([0, len(data)]), _ENDS)
        hashes, _ = words.windows(words.hash_spans(data, spans), spans.first, len(spans.starts))
        phrases.setdefault(len(spans.starts), []).append((hashes[0], label))
    kind = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "label": pa.string(), "confidence": pa.float64()}))
    for batch in batches:
        for part in words.slices(batch):
            data, offsets = words.text_bytes(part.column("text"))
            data = words.LOWER[data]
            spans = words.split(data, offsets, _ENDS)
            hashes = words.hash_spans(data, spans)
            places: dict[int, list[tuple[int, str]]] = {}
            for size, wanted in phrases.items():
                runs, at = words.windows(hashes, spans.first, size)
                for value, label in wanted:
                    hit = at[runs == value]
                    owner = np.searchsorted(spans.first, hit, "right") - 1
                    for i, p in zip(owner.tolist(), (hit - spans.first[owner]).tolist(), strict=True):
                        places.setdefault(i, []).append((p, label))
            whole = data.tobytes()
            base = [places.get(i, []) for i in range(part.num_rows)]
            more = [detections(whole[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "n_words": spans.counts,
                    "n_base": [len(b) for b in base],
                    "first_word": pa.array([min(b)[0] if b else None for b in base], pa.int64()),
                    "last_word": pa.array([max(b)[0] if b else None for b in base], pa.int64()),
                    "base_labels": [",".join(sorted({x for _, x in b})) for b in base],
                    "labels": [",".join(sorted({x for _, x in b} | {d[2] for d in m})) for b, m in zip(base, more, strict=True)],
                    "score": pa.array([max([0.8 * bool(b), *(d[3] for d in m)]) for b, m in zip(base, more, strict=True)], pa.float64()),
                    "found": pa.array([[dict(zip(("start", "end", "label", "confidence"), d, strict=True)) for d in m] for m in more], kind),
                }
            )


def scan(docs: DataFrame) -> DataFrame:
    """Every row's phrase places, labels, confidence and detections (byte spans in the text).

    Null and empty texts have no words, no labels and confidence 0; repeated
    rows are each scanned.
    """
    return map_batches(
        texts(docs, "doc_id"),
        _scan,
        f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double, "
        "found array<struct<start:long,end:long,label:string,confidence:double>>",
    )


def license_notices(spark, folder: str) -> DataFrame:
    """License labels of every document."""
    return scan(spark.read.parquet(f"{folder}/documents.parquet")).drop("found")
