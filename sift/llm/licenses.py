"""Licence statements in texts: ordered signature rules behind a keyword filter, overlaps resolved by priority."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sift.llm.common import annotated

#: Phrases that are reported wherever their words stand, whatever else is found there.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licence families, longer names before names they hold: label, keyword (words that any mention holds), ways to write the name, versions in use.
FAMILIES = [
    ("apache", "apache", r"apache(?: software)?", ("1 0", "1 1", "2 0")),
    ("mit", "mit", r"mit", ()),
    ("mit", "expat", r"expat", ()),
    ("mit", "x11", r"x11", ()),
    ("bsd", "bsd", r"(?:modified |simplified |new )?bsd", ("2 clause", "3 clause", "4 clause")),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public", ("2 1", "3 0", "3")),
    ("lgpl", "library general", r"(?:gnu )?library general public", ("2 0", "2")),
    ("agpl", "affero", r"(?:gnu )?affero general public", ("3 0", "3")),
    ("gpl", "gpl", r"(?:gnu )?gpl", ("1 0", "2 0", "3 0", "2", "3")),
    ("gpl", "general public", r"(?:gnu )?general public", ("1", "2", "3")),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", ("2 0", "2 1", "3 0", "2", "3")),
    ("agpl", "agpl", r"(?:gnu )?agpl", ("3 0", "3")),
    ("mpl", "mozilla", r"mozilla public", ("1 0", "1 1", "2 0")),
    ("mpl", "mpl", r"mpl", ("1 0", "1 1", "2 0", "2")),
    ("epl", "eclipse", r"eclipse public", ("1 0", "2 0")),
    ("epl", "epl", r"epl", ("1 0", "2 0")),
    ("cddl", "cddl", r"cddl", ("1 0", "1 1")),
    ("artistic", "artistic", r"artistic", ("1 0", "2 0")),
    ("isc", "isc", r"isc", ()),
    ("zlib", "zlib", r"zlib(?: libpng)?", ()),
    ("boost", "boost", r"boost software", ("1 0",)),
    ("unlicense", "unlicense", r"unlicense", ()),
    ("ofl", "open font", r"(?:sil )?open font", ("1 0", "1 1")),
    ("odbl", "open database", r"open database", ("1 0",)),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation", ("1 1", "1 2", "1 3")),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl", ("1 1", "1 2", "1 3")),
    ("eupl", "eupl", r"eupl", ("1 1", "1 2")),
    ("wtfpl", "wtfpl", r"wtfpl", ("2",)),
    ("cc-by-nc-sa", "creative commons", r"creative commons (?:attribution|by) (?:non ?commercial|nc) (?:share ?alike|sa)", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-nd", "creative commons", r"creative commons (?:attribution|by) (?:non ?commercial|nc) (?:no ?deriv(?:ative)?s?(?: works)?|nd)", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "creative commons", r"creative commons (?:attribution|by) (?:share ?alike|sa)", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "creative commons", r"creative commons (?:attribution|by) (?:non ?commercial|nc)", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nd", "creative commons", r"creative commons (?:attribution|by) (?:no ?deriv(?:ative)?s?(?: works)?|nd)", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "creative commons", r"creative commons (?:attribution|by)", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "cc by", r"cc by sa", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "cc by", r"cc by nc", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nd", "cc by", r"cc by nd", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "cc by", r"cc by", ("2 0", "2 5", "3 0", "4 0")),
    ("cc0", "cc0", r"cc0", ("1 0",)),
]

#: How a licence is stated, from the surest wording down, with confidence. {name} and {version} are filled in.
STATEMENTS = [
    (r"spdx license identifier {name}(?: {version})", 1.0),
    (r"(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the |an? )?{name}(?: international| unported)?(?: public)?(?: licen[sc]e)?(?: version)? v?{version}", 0.98),
    (r"{name}(?: international| unported)?(?: public)?(?: licen[sc]e)?(?: version)? v?{version}", 0.9),
]
UNVERSIONED = [
    (r"spdx license identifier {name}", 0.97),
    (r"(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the |an? )?{name}(?: public)?(?: licen[sc]e)?", 0.95),
    (r"{name}(?: public)? licen[sc]e", 0.8),
]
#: Short names that are also written in one word with the version, as in GPLv3 or LGPLv2.1.
JOINED_NAMES = frozenset("apache gpl lgpl agpl mpl epl cddl gfdl eupl wtfpl".split())
JOINED = [
    (r"spdx license identifier {name}", 1.0),
    (r"(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the |an? )?{name}(?: licen[sc]e)?", 0.98),
    (r"{name}(?: licen[sc]e)?", 0.9),
]

#: Sentences of notices and licence texts that tell the licence by themselves: label, keyword, pattern, confidence.
#: They outrank all other rules, and those that name a version come first.
NOTICES = [
    ("lgpl-2.1", "lesser general", r"gnu lesser general public license as published by the free software foundation (?:either )?version 2 1(?: of the license)?(?: or at your option any later version)?", 0.99),
    ("lgpl-3", "lesser general", r"gnu lesser general public license as published by the free software foundation (?:either )?version 3(?: of the license)?(?: or at your option any later version)?", 0.99),
    ("lgpl-2", "library general", r"gnu library general public license as published by the free software foundation (?:either )?version 2(?: of the license)?(?: or at your option any later version)?", 0.99),
    ("agpl-3", "affero", r"gnu affero general public license as published by the free software foundation (?:either )?version 3(?: of the license)?(?: or at your option any later version)?", 0.99),
    ("gpl-1", "general public", r"gnu general public license as published by the free software foundation (?:either )?version 1(?: of the license)?(?: or at your option any later version)?", 0.99),
    ("gpl-2", "general public", r"gnu general public license as published by the free software foundation (?:either )?version 2(?: of the license)?(?: or at your option any later version)?", 0.99),
    ("gpl-3", "general public", r"gnu general public license as published by the free software foundation (?:either )?version 3(?: of the license)?(?: or at your option any later version)?", 0.99),
    ("gpl-2", "general public", r"gnu general public license version 2 june 1991", 1.0),
    ("gpl-3", "general public", r"gnu general public license version 3 29 june 2007", 1.0),
    ("lgpl-2.1", "lesser general", r"gnu lesser general public license version 2 1 february 1999", 1.0),
    ("lgpl-3", "lesser general", r"gnu lesser general public license version 3 29 june 2007", 1.0),
    ("agpl-3", "affero", r"gnu affero general public license version 3 19 november 2007", 1.0),
    ("gfdl", "free documentation", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license", 0.98),
    ("apache-2.0", "apache", r"apache license version 2 0 january 2004", 1.0),
    ("apache-2.0", "apache", r"apache org licenses license 2 0", 0.97),
    ("apache-1.1", "apache", r"this product includes software developed by the apache software foundation", 0.85),
    ("mpl-2.0", "mozilla", r"subject to the terms of the mozilla public license v 2 0", 0.99),
    ("mpl-1.1", "mozilla", r"subject to the mozilla public license version 1 1", 0.99),
    ("mpl-2.0", "mpl", r"mozilla org mpl 2 0", 0.97),
    ("epl-1.0", "eclipse", r"eclipse org legal epl v10", 0.97),
    ("epl-2.0", "eclipse", r"eclipse org legal epl 2 0", 0.97),
    ("cpl-1.0", "common public", r"common public license(?: version| v)? 1 0", 0.95),
    ("cpl", "common public", r"common public license", 0.85),
    ("ipl-1.0", "ibm public", r"ibm public license(?: version)? 1 0", 0.95),
    ("cddl-1.0", "common development", r"common development and distribution license(?: cddl)?(?: version)? 1 0", 0.97),
    ("cddl-1.1", "common development", r"common development and distribution license(?: cddl)?(?: version)? 1 1", 0.97),
    ("cddl", "common development", r"common development and distribution license", 0.9),
    ("psf-2", "python software", r"python software foundation license(?: version)? 2", 0.97),
    ("psf", "python software", r"python software foundation licen[sc]e", 0.93),
    ("psf-2", "psf", r"psf(?: license)?(?: version)? 2(?: 0)?", 0.85),
    ("psf", "psf", r"psf licen[sc]e", 0.85),
    ("elastic-2.0", "elastic", r"elastic license(?: version)?(?: v)? ?2 0", 0.97),
    ("elastic-2.0", "elastic", r"elastic license(?: version)? v?2", 0.95),
    ("elastic", "elastic", r"elastic licen[sc]e", 0.88),
    ("sspl-1.0", "server side", r"server side public license(?: version| v)? ?1(?: 0)?", 0.97),
    ("sspl", "server side", r"server side public licen[sc]e", 0.93),
    ("sspl-1.0", "sspl", r"sspl(?: v)? ?1(?: 0)?", 0.93),
    ("sspl", "sspl", r"sspl", 0.8),
    ("busl-1.1", "business source", r"business source license(?: version)? 1 1", 0.97),
    ("busl", "business source", r"business source licen[sc]e", 0.93),
    ("busl-1.1", "busl", r"busl 1 1", 0.95),
    ("ms-pl", "microsoft public", r"microsoft public license(?: ms pl)?", 0.96),
    ("ms-pl", "ms pl", r"ms pl", 0.85),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal license(?: ms rl)?", 0.96),
    ("ms-rl", "ms rl", r"ms rl", 0.85),
    ("postgresql", "postgresql", r"postgresql licen[sc]e", 0.95),
    ("postgresql", "postgresql", r"postgresql is released under the postgresql license", 0.97),
    ("ruby", "ruby", r"(?:under the same terms as ruby|the ruby license|ruby s license|ruby licen[sc]e)", 0.9),
    ("perl", "perl", r"(?:under|on) the same terms as perl(?: itself)?", 0.95),
    ("php-3.01", "php", r"php license(?: version)? 3 01", 0.97),
    ("php-3.0", "php", r"php license(?: version)? 3 0", 0.97),
    ("php", "php", r"the php licen[sc]e", 0.85),
    ("ncsa", "illinois", r"university of illinois(?: ncsa)? open source license", 0.97),
    ("ncsa", "ncsa", r"ncsa(?: open source)? licen[sc]e", 0.93),
    ("boost-1.0", "bsl", r"bsl 1 0", 0.93),
    ("boost-1.0", "boost", r"boost org license 1 0 txt", 0.97),
    ("boost-1.0", "machine executable", r"machine executable object code generated by a source language processor", 0.95),
    ("afl-3.0", "academic free", r"academic free license(?: version| v)? 3 0", 0.97),
    ("afl-2.1", "academic free", r"academic free license(?: version| v)? 2 1", 0.97),
    ("afl", "academic free", r"academic free licen[sc]e", 0.92),
    ("osl-3.0", "open software", r"open software license(?: version| v)? 3 0", 0.97),
    ("osl", "open software", r"open software licen[sc]e", 0.9),
    ("qpl-1.0", "q public", r"q public license(?: version)? 1 0", 0.97),
    ("qpl", "q public", r"q public licen[sc]e", 0.92),
    ("sleepycat", "sleepycat", r"sleepycat licen[sc]e", 0.95),
    ("openssl", "openssl", r"openssl licen[sc]e", 0.92),
    ("openssl", "openssl", r"this product includes software developed by the openssl project", 0.95),
    ("openldap-2.8", "openldap", r"openldap public license(?: version)? 2 8", 0.97),
    ("openldap", "openldap", r"openldap public licen[sc]e", 0.93),
    ("upl-1.0", "universal permissive", r"universal permissive license(?: upl)?(?: version| v)? 1 0", 0.97),
    ("unicode", "unicode", r"unicode(?: inc)? licen[sc]e(?: agreement)?", 0.88),
    ("w3c", "w3c", r"w3c software(?: notice and)?(?: and document)? licen[sc]e", 0.95),
    ("curl", "curl", r"the curl licen[sc]e", 0.9),
    ("vim", "vim", r"vim licen[sc]e", 0.9),
    ("tcl", "tcl", r"tcl tk licen[sc]e", 0.9),
    ("ijg", "jpeg", r"this software is based in part on the work of the independent jpeg group", 0.97),
    ("freetype", "freetype", r"freetype(?: project)? licen[sc]e", 0.93),
    ("cecill-2.1", "cecill", r"cecill(?: license)?(?: version| v)? ?2 1", 0.95),
    ("cecill", "cecill", r"cecill", 0.85),
    ("mulan-2", "mulan", r"mulan(?: psl| permissive software license)(?: version| v)? ?v?2", 0.97),
    ("beerware", "beer", r"the beer ware licen[sc]e", 0.97),
    ("beerware", "beerware", r"beerware", 0.85),
    ("commons-clause", "commons clause", r"commons clause(?: license)? condition", 0.95),
    ("polyform-noncommercial-1.0.0", "polyform", r"polyform noncommercial license 1 0 0", 0.98),
    ("openrail", "openrail", r"(?:creativeml |bigscience )?openrail(?: m)?(?: licen[sc]e)?", 0.9),
    ("cc0-1.0", "creative commons", r"creative commons zero(?: v1 0| 1 0)?(?: universal)?", 0.95),
    ("cc0-1.0", "waived", r"has waived all copyright and related or neighboring rights", 0.95),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero 1 0", 0.98),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa", 0.97),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons org licenses by nc nd", 0.97),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc", 0.97),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd", 0.97),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa", 0.97),
    ("cc-by", "creativecommons", r"creativecommons org licenses by", 0.97),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain", 0.99),
    ("wtfpl", "do what the", r"do what the fuck you want to public license", 0.98),
    ("zlib", "altered source", r"altered source versions must be plainly marked as such", 0.95),
    ("bsd-4-clause", "all advertising", r"all advertising materials mentioning features or use of this software must display", 0.95),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software without specific prior written permission", 0.93),
    ("bsd", "bsd", r"bsd style licen[sc]e", 0.85),
    ("bsd", "bsd", r"bsd licensed", 0.88),
    ("mit", "mit", r"mit licensed", 0.92),
    ("mit", "mit", r"mit style licen[sc]e", 0.85),
    ("apache", "apache", r"apache licensed", 0.88),
    ("gpl", "gpl", r"(?:gpl licensed|gpled|gpl compatible licen[sc]e)", 0.8),
    ("mit", "opensource", r"opensource org licenses mit(?: license php)?", 0.97),
    ("bsd-3-clause", "opensource", r"opensource org licenses bsd 3 clause", 0.97),
    ("bsd-2-clause", "opensource", r"opensource org licenses bsd 2 clause", 0.97),
    ("hpnd", "without fee", r"permission to use copy modify and distribute this software and its documentation for any purpose(?: and)? without fee is hereby granted", 0.95),
]

#: Weaker statements that belong to no family: label, keyword, pattern, confidence.
SINGLE = [
    ("apache-2", "apachev2", r"apachev2", 0.9),
    ("apache-2", "apache2", r"(?:under (?:the )?apache2|apache2 licen[sc]e)", 0.9),  # alone it is the web server
    ("cc-by-nc-sa", "cc by", r"cc by nc sa", 0.8),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd", 0.8),
    ("cc-by-sa", "cc by", r"cc by sa", 0.8),
    ("cc-by-nc", "cc by", r"cc by nc", 0.8),
    ("cc-by-nd", "cc by", r"cc by nd", 0.8),
    ("public-domain", "public domain", r"(?:in|into|to) the public domain", 0.8),
    ("mit", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy", 0.98),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose", 0.95),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted", 0.95),
    ("copyright", "copyright", r"copyright(?: c| ©)?(?: [0-9]{{4}})+", 0.6),
    ("proprietary", "proprietary", r"proprietary and confidential", 0.8),
    ("no-redistribution", "may not be", r"may not be (?:reproduced|copied|redistributed|published)", 0.7),
]


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: frozenset[bytes]
    pattern: re.Pattern[bytes]
    confidence: float


@cache
def rules() -> tuple[Rule, ...]:
    """All signature rules, most specific first: a rule's place is its priority."""
    found = []

    def add(label: str, keyword: str, pattern: str, confidence: float) -> None:
        found.append(Rule(label, frozenset(keyword.encode().split()), re.compile(b"(?<= )" + pattern.encode() + b"(?= )"), confidence))

    def versioned(label: str, version: str) -> str:
        return f"{label}-{version.replace(' ', '.' if version[-1].isdigit() else '-')}"

    for label, keyword, pattern, confidence in NOTICES:
        add(label, keyword, pattern, confidence)
    for pattern, confidence in STATEMENTS:
        for label, keyword, name, versions in FAMILIES:
            for version in versions:
                add(versioned(label, version), keyword, pattern.format(name=name, version=version), confidence)
    for pattern, confidence in JOINED:
        for label, keyword, name, versions in FAMILIES:
            for version in versions if keyword in JOINED_NAMES else ():
                for joint in ("v", ""):
                    # The keyword is the joined word itself, since the name does not stand alone.
                    add(versioned(label, version), keyword + joint + version.split()[0], pattern.format(name=name + joint + version), confidence)
    for pattern, confidence in UNVERSIONED:
        for label, keyword, name, _ in FAMILIES:
            add(label, keyword, pattern.format(name=name), confidence)
    for label, keyword, pattern, confidence in SINGLE:
        add(label, keyword, pattern.format(), confidence)
    return tuple(found)


@cache
def _rules_by_keyword() -> dict[frozenset[bytes], list[tuple[int, Rule]]]:
    found: dict[frozenset[bytes], list[tuple[int, Rule]]] = {}
    for place, rule in enumerate(rules()):
        found.setdefault(rule.keyword, []).append((place, rule))
    return found


_fold = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def normalised(text: str | None) -> bytes:
    """Words of letters and digits, A-Z as a-z, with a single space before and after each."""
    return b" " + b"".join(w + b" " for w in (text or "").encode().translate(_fold).split())


def detections(words: bytes) -> list[tuple[int, int, str, float]]:
    """(start, end, label, confidence) in a normalised text, without those inside a detection of higher priority."""
    kept: list[tuple[int, int, str, float]] = []
    present = set(words.split())
    gated = [rule for keyword, of in _rules_by_keyword().items() if keyword <= present for rule in of]
    for _, rule in sorted(gated, key=lambda x: x[0]):
        ends, reach = {}, 0
        for a, b, _, _ in sorted(kept):  # furthest end of any kept detection that starts at or before a place
            reach = max(reach, b)
            ends[a] = reach
        starts = list(ends)
        at, furthest = 0, 0
        for a, b in [m.span() for m in rule.pattern.finditer(words)]:
            while at < len(starts) and starts[at] <= a:
                furthest = ends[starts[at]]
                at += 1
            if b > furthest:
                kept.append((a, b, rule.label, rule.confidence))
    return sorted(kept)


COLUMNS = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double, "
    "detections array<struct<label:string,first_word:bigint,n_words:bigint,confidence:double>>"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add the licence statements of column text to ``docs``; columns with the new names are replaced.

    n_words counts words of letters and digits. n_base, first_word, last_word and base_labels tell
    where the base phrases stand (words from 0, NULL if nowhere). labels holds the base labels and
    those of all rules that are not overruled; score is the confidence that any statement is there.
    NULL counts as an empty text: no words, no labels, score 0.
    """
    base = [(re.compile(b"(?<= )" + p.encode() + b"(?= )"), p.encode(), label) for p, label in BASE_PHRASES.items()]
    new = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("confidence", pa.float64())]))

    def add(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = []
        for text in batch.column("text"):
            words = normalised(text.as_py())
            # A word's number is that of the space before it, looked up so that a long text is counted once.
            spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)

            def word_at(place: int) -> int:
                return int(np.searchsorted(spaces, place)) - 1

            places = [(word_at(m.start()), label) for pattern, phrase, label in base if phrase in words for m in pattern.finditer(words)]
            found = detections(words)
            first, last = (min(places)[0], max(places)[0]) if places else (None, None)
            base_labels = {label for _, label in places}
            doubt = 1.0
            for confidence in {label: c for _, _, label, c in found}.values():
                doubt *= 1 - confidence
            spans = [{"label": label, "first_word": word_at(a), "n_words": word_at(b) - word_at(a) + 1, "confidence": c} for a, b, label, c in found]
            rows.append((
                len(spaces) - 1, len(places), first, last, ",".join(sorted(base_labels)),
                ",".join(sorted(base_labels | {x[2] for x in found})), 1 - doubt * (0.1 if places else 1.0), spans,
            ))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), new]
        return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]

    return annotated(docs, add, COLUMNS)
