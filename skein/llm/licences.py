"""Licence scan: ordered signature rules over normalised text.

A text is reduced to lower-case words, so one signature matches whatever
punctuation and line breaks stand between them.  Every signature has keywords
without which it can't match, and runs only on texts that hold them all.
Detections are taken in order of priority (whole sentences of a licence first,
bare names last), the longest first within one: a detection inside one that
stands, or around one, is the same mention and is dropped.

Empty and null texts have no words and no labels.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from skein.llm.columns import struct_column, text_values
from skein.sources.tables import table_path

#: Phrases whose label always stands, wherever their words follow each other.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: label, a word that every mention holds, pattern of the name in normalised words.
NAMES = [
    ("agpl-3", "affero", r"(?:gnu )?affero general public licen[sc]e(?: v?(?:ersion )?3(?: 0)?)?"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl ?v?(?: ?3(?: 0)?)?"),
    ("lgpl-3", "lesser", r"(?:gnu )?lesser general public licen[sc]e v?(?:ersion )?3(?: 0)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[sc]e(?: v?(?:ersion )?2 1)?"),
    ("lgpl-2", "library", r"gnu library general public licen[sc]e(?: v?(?:ersion )?2(?: 0)?)?"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl ?v?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?v?2 1"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl-3", "general", r"(?:gnu )?general public licen[sc]e v?(?:ersion )?3(?: 0)?"),
    ("gpl-2", "general", r"(?:gnu )?general public licen[sc]e v?(?:ersion )?2(?: 0)?"),
    ("gpl-1", "general", r"(?:gnu )?general public licen[sc]e v?(?:ersion )?1(?: 0)?"),
    ("gpl", "general", r"(?:gnu )?general public licen[sc]e"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl ?v?3(?: 0)?"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl ?v?2(?: 0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[sc]e"),
    ("apache-2", "apache", r"apache(?: software)? licen[sc]e v?(?:ersion )?2(?: 0)?"),
    ("apache-2", "apache", r"apache 2(?: 0)?(?: licen[sc]e)?"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[sc]e v?(?:ersion )?1 1"),
    ("apache-1", "apache", r"apache(?: software)? licen[sc]e v?(?:ersion )?1 0"),
    ("bsd-4-clause", "bsd", r"(?:4 clause|four clause|original) bsd(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(?:3 clause|three clause|new|modified|revised) bsd(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"(?:2 clause|two clause|simplified|freebsd) bsd(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause(?: licen[sc]e)?"),
    ("0bsd", "bsd", r"(?:zero clause|0 clause) bsd(?: licen[sc]e)?"),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e"),
    ("mit-0", "mit", r"mit (?:no attribution|0)(?: licen[sc]e)?"),
    ("mit", "mit", r"mit(?: x11)?(?: style)? licen[sc]e"),
    ("mit", "expat", r"expat licen[sc]e"),
    ("x11", "x11", r"x11 licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("mpl-2", "mozilla", r"mozilla public licen[sc]e v?(?:ersion )?2(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e v?(?:ersion )?1 1"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("mpl-2", "mpl", r"mpl ?v?2(?: 0)?"),
    ("epl-2", "eclipse", r"eclipse public licen[sc]e v?(?:ersion )?2(?: 0)?"),
    ("epl-1", "eclipse", r"eclipse public licen[sc]e(?: v?(?:ersion )?1(?: 0)?)?"),
    ("cddl-1", "distribution", r"common development and distribution licen[sc]e(?: v?(?:ersion )?1(?: [01])?)?"),
    ("cpl-1", "common", r"common public licen[sc]e(?: v?(?:ersion )?1(?: 0)?)?"),
    ("eupl-1.2", "european", r"european union public licen[sc]e(?: v?(?:ersion )?1 [12])?"),
    ("eupl-1.2", "eupl", r"eupl(?: v?1 [12])?"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("bsl-1", "boost", r"boost software licen[sc]e(?: v?(?:ersion )?1(?: 0)?)?"),
    ("busl-1.1", "business", r"business source licen[sc]e(?: v?(?:ersion )?1 1)?"),
    ("sspl-1", "side", r"server side public licen[sc]e(?: v?(?:ersion )?1)?"),
    ("elastic-2", "elastic", r"elastic licen[sc]e(?: v?(?:ersion )?2(?: 0)?)?"),
    ("artistic-2", "artistic", r"artistic licen[sc]e v?(?:ersion )?2(?: 0)?"),
    ("artistic-1", "artistic", r"(?:perl )?artistic licen[sc]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("python-2", "python", r"python(?: software foundation)? licen[sc]e(?: v?(?:ersion )?2)?"),
    ("php-3", "php", r"php licen[sc]e(?: v?(?:ersion )?3(?: 0?1)?)?"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("ofl-1.1", "font", r"(?:sil )?open font licen[sc]e(?: v?(?:ersion )?1 1)?"),
    ("odbl-1", "database", r"open(?: data commons open)? database licen[sc]e(?: v?(?:ersion )?1(?: 0)?)?"),
    ("odc-by-1", "commons", r"open data commons attribution licen[sc]e"),
    ("ogl-3", "government", r"open government licen[sc]e(?: v?(?:ersion )?[123](?: 0)?)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("afl-3", "academic", r"academic free licen[sc]e(?: v?(?:ersion )?3(?: 0)?)?"),
    ("osl-3", "software", r"open software licen[sc]e(?: v?(?:ersion )?3(?: 0)?)?"),
    ("cc0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by", "cc", r"cc by(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "commons", r"creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: [1-4] [05])?"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-nd", "commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: [1-4] [05])?"),
    ("cc-by", "commons", r"creative commons attribution(?: [1-4] [05])?"),
]

#: Kinds of mention, most telling first: weight, a word they need, text before and after the name.
FORMS = [
    (1.0, "spdx", r"spdx licen[sc]e identifier ", r""),
    (0.95, "under", r"(?:licen[sc]ed|released|distributed|published|available|provided|made available|redistributed)"
                    r"(?: \S+){0,3} under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?", r"(?: licen[sc]e)?"),
    (0.9, "licen", r"(?:subject to|governed by|see|covered by|according to) (?:the )?(?:terms of )?(?:the )?", r""),
    (0.7, "", r"", r""),
]

#: Names that mean a licence only where the text says so: label, a word, pattern.
SHORT_NAMES = [
    *((n, n, n) for n in ("mit", "isc", "zlib", "bsd", "0bsd", "x11", "postgresql", "ruby", "openssl")),
    ("php-3", "php", r"php(?: 3(?: 0?1)?)?"),
    ("python-2", "python", r"python 2 0(?: 1)?"),
    ("python-2", "psf", r"psf(?: 2 0)?"),
    ("epl-2", "epl", r"epl 2 0"),
    ("epl-1", "epl", r"epl 1 0"),
    ("cddl-1", "cddl", r"cddl(?: 1 [01])?"),
    ("cpl-1", "cpl", r"cpl 1 0"),
    ("bsl-1", "bsl", r"bsl 1 0"),
    ("busl-1.1", "busl", r"busl 1 1"),
    ("sspl-1", "sspl", r"sspl(?: 1 0)?"),
    ("ofl-1.1", "ofl", r"ofl(?: 1 1)?"),
    ("artistic-2", "artistic", r"artistic 2 0"),
    ("artistic-1", "artistic", r"artistic 1 0"),
    ("elastic-2", "elastic", r"elastic 2 0"),
    ("ms-pl", "ms", r"ms pl"),
    ("ms-rl", "ms", r"ms rl"),
    ("afl-3", "afl", r"afl 3 0"),
    ("osl-3", "osl", r"osl 3 0"),
    ("odbl-1", "odbl", r"odbl(?: 1 0)?"),
    ("odc-by-1", "odc", r"odc by(?: 1 0)?"),
    ("gfdl", "gfdl", r"gfdl(?: 1 [1-3])?"),
]

#: Kinds of mention that give a short name its meaning, as in ``FORMS``.
SHORT_FORMS = [
    (1.0, "spdx", r"spdx licen[sc]e identifier ", r""),
    (0.95, "under", r"licen[sc]ed(?: \S+){0,3} under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?", r""),
    (0.7, "licen", r"", r" licen[sc]ed"),
]

#: Whole sentences that stand for a licence without naming it.
SENTENCES = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsl-1", "hereby", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose"),
    ("0bsd", "hereby", r"permission to use copy modify and or distribute this software for any purpose with or without fee "
                       r"is hereby granted the software is provided"),
    ("postgresql", "permission", r"permission to use copy modify and distribute this software and its documentation for any "
                                 r"purpose without fee and without a written agreement"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", "endorse", r"neither the names? of (?:\S+ ){1,12}may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("artistic-1", "intent", r"the intent of this document is to state the conditions under which a package may be copied"),
    ("ofl-1.1", "font", r"the font software may be sold as part of a larger software package"),
    ("public-domain", "domain", r"(?:released|dedicated|placed) (?:in)?to the public domain"),
    ("all-rights-reserved", "reserved", r"all rights reserved"),
]

#: ASCII letters in lower case and digits; other ASCII becomes a space; the rest stays.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def _keywords(pattern: str, *words: str) -> tuple[bytes, ...]:
    """Beginnings of words that every match of ``pattern`` holds, rare ones first:
    the given ``words``, and that of "licence" unless it is optional."""
    required = pattern
    while (shorter := re.sub(r"\(\?:[^()]*\)\?", "", required)) != required:
        required = shorter
    return tuple(f" {w}".encode() for w in (["licen"] if " licen" in required else []) + [w for w in words if w])


@lru_cache(maxsize=1)
def signatures() -> list[tuple[int, float, str, tuple[bytes, ...], re.Pattern]]:
    """Every rule as ``(priority, weight, label, keywords, pattern)``, in order."""
    rules = [(0, 1.0, label, _keywords(p, word), re.compile(rb"(?<= )" + p.encode() + rb"(?= )"))
             for label, word, p in SENTENCES]
    for names, forms in ((NAMES, FORMS), (SHORT_NAMES, SHORT_FORMS)):
        for kind, (weight, needs, before, after) in enumerate(forms, 1):
            rules += [(kind, weight, label, _keywords(f" {before}{name}{after}", needs, word),
                       re.compile(f"(?<= ){before}{name}{after}(?= )".encode())) for label, word, name in names]
    return rules


def normalised(text: bytes) -> bytes:
    """Lower-case words between single spaces, with one space at either end."""
    return b" " + b" ".join(text.translate(_WORD_BYTES).split()) + b" "


def detections(text: bytes) -> list[tuple[int, int, str, float]]:
    """``(start, end, label, weight)`` of each licence mention in normalised
    ``text``, after resolving overlaps."""
    found: list[tuple[int, int, int, int, str, float]] = []
    present: dict[bytes, bool] = {}

    def holds(word: bytes) -> bool:
        if word not in present:
            present[word] = word in text
        return present[word]

    for priority, weight, label, words, pattern in signatures():
        if all(map(holds, words)):
            found += [(priority, m.start() - m.end(), *m.span(), label, weight) for m in pattern.finditer(text)]
    found.sort(key=lambda d: d[:3])  # stable: between equals the earlier rule
    # None of those that stand holds another, so their ends are in order as well as their starts.
    starts, ends, kept = [], [], []
    for *_, start, end, label, weight in found:
        before, after = bisect_right(starts, start) - 1, bisect_left(starts, start)
        if (before >= 0 and ends[before] >= end) or (after < len(starts) and ends[after] <= end):
            continue
        starts.insert(before + 1, start)
        ends.insert(before + 1, end)
        kept.append((start, end, label, weight))
    return sorted(kept)


def _places(text: bytes, phrase: bytes) -> list[int]:
    places, at, words, counted = [], text.find(phrase), 0, 0
    while at >= 0:
        words += text.count(b" ", counted, at)
        places.append(words)
        counted, at = at, text.find(phrase, at + 1)
    return places


def _scan(texts: pa.Array) -> list[list]:
    phrases = [(f" {p} ".encode(), label) for p, label in BASE_PHRASES.items()]
    rows = []
    for raw in text_values(texts):
        text = normalised(raw)
        places = {label: _places(text, p) for p, label in phrases}
        base = {label for label, at in places.items() if at}
        every = sorted(x for at in places.values() for x in at)
        more = detections(text)
        labels = base | {d[2] for d in more}
        rows.append((max(0, text.count(b" ") - 1) if len(text) > 2 else 0, len(every), every[0] if every else None,
                     every[-1] if every else None, ",".join(sorted(base)), ",".join(sorted(labels)),
                     1.0 if base else max((d[3] for d in more), default=0.0)))
    return [list(c) for c in zip(*rows)] or [[]] * 7


def licences(text: Column | str) -> Column:
    """Struct of a text's licence findings: its words, the places of the base
    phrases, the labels they give, all labels and the strongest evidence."""
    return struct_column("n_words long,n_base long,first_word long,last_word long,base_labels string,labels string,"
                         "score double", _scan, text)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return docs.select("doc_id", licences("text").alias("found")).select("doc_id", "found.*")
