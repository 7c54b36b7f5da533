"""Detect licence notices in texts with ordered signature rules.

A text is reduced to lower-case words, so comment marks, line breaks and punctuation
inside a notice do not matter. A keyword search over the text decides which rules
are tried: those with a keyword of the licence and one of the form in the text. Every rule has a priority; a match that lies inside one of higher
priority, or inside a longer one of the same, is suppressed.

Base phrases are counted apart from the rules: each place where the words of one
stand consecutively, whatever the rules make of it.

Defined results: null and empty texts have no words, no labels and score 0.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vlake.llm.text_arrays import NON_WORD, alphabet, chunks, find_words

BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label, keywords (every form of the name holds one), name as a pattern over lower-case words, identifier as words
LICENSES = [
    ("agpl", "affero", r"(?:gnu )?affero general public", "agpl"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public", "lgpl"),
    ("lgpl", "library general", r"(?:gnu )?library general public", "lgpl 2 0"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation", "gfdl"),
    ("gpl", "general public", r"(?:gnu )?general public", "gpl"),
    ("apache", "apache", r"apache(?: software)?", "apache"),
    ("mit-0", "attribution", r"mit no attribution", "mit 0"),
    ("mit", "mit|expat|x11", r"(?:mit|expat|x11)", "mit"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|original bsd|4 clause bsd)", "bsd 4 clause"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|new bsd|modified bsd|3 clause bsd)", "bsd 3 clause"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|simplified bsd|2 clause bsd)", "bsd 2 clause"),
    ("0bsd", "bsd", r"(?:zero clause bsd|bsd zero clause)", "0bsd"),
    ("bsd", "bsd", r"bsd", "bsd"),
    ("mpl", "mozilla", r"mozilla public", "mpl"),
    ("epl", "eclipse", r"eclipse public", "epl"),
    ("edl", "eclipse", r"eclipse distribution", "edl"),
    ("cddl", "common development", r"common development and distribution", "cddl"),
    ("cpl", "common public", r"common public(?! attribution)", "cpl"),
    ("cpal", "common public attribution", r"common public attribution", "cpal"),
    ("eupl", "european union", r"european union public", "eupl"),
    ("isc", "isc|internet systems", r"(?:isc|internet systems consortium)", "isc"),
    ("zlib", "zlib", r"zlib(?: libpng)?", "zlib"),
    ("libpng", "libpng|png reference", r"(?:libpng|png reference library)", "libpng"),
    ("bsl", "boost", r"boost software", "bsl"),
    ("busl", "business source", r"business source", "busl"),
    ("artistic", "artistic", r"(?:perl )?artistic", "artistic"),
    ("unlicense", "unlicense", r"unlicense", "unlicense"),
    ("wtfpl", "wtfpl|do what the fuck", r"(?:wtfpl|do what the fuck you want to public)", "wtfpl"),
    ("psf", "python", r"python software foundation", "psf"),
    ("python", "python", r"python", "python 2 0"),
    ("ruby", "ruby", r"ruby", "ruby"),
    ("php", "php", r"php", "php"),
    ("openssl", "openssl", r"openssl", "openssl"),
    ("postgresql", "postgresql", r"postgresql", "postgresql"),
    ("ofl", "open font", r"(?:sil )?open font", "ofl"),
    ("ms-pl", "microsoft public", r"microsoft public", "ms pl"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal", "ms rl"),
    ("osl", "open software", r"open software", "osl"),
    ("afl", "academic free", r"academic free", "afl"),
    ("ecl", "educational community", r"educational community", "ecl"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)?", "ncsa"),
    ("upl", "universal permissive", r"universal permissive", "upl"),
    ("mulan", "mulan", r"mulan (?:psl|permissive software)", "mulanpsl"),
    ("odbl", "open database", r"open data(?:base| commons open database)", "odbl"),
    ("sspl", "server side public", r"server side public", "sspl"),
    ("elastic", "elastic", r"elastic", "elastic"),
    ("cc0", "cc0|creative commons zero", r"(?:creative commons zero|cc0)", "cc0"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike", "cc by nc sa"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv\w+", "cc by nc nd"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial", "cc by nc"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike", "cc by sa"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv\w+", "cc by nd"),
    ("cc-by", "creative commons", r"creative commons attribution", "cc by"),
]
# How notices name a licence: keywords, pattern, priority, certainty. {n}: name or identifier, {i}: identifier, {v}: version
VERSION = r"(?: ?(?:v|version )?\d+(?: \d+)?)?(?: or later| only)?"
FORMS = [
    ("spdx", r"spdx license identifier {i}{v}\b", 4, 1.0),
    ("ed under |available under ", r"(?:licen[sc]ed|released|distributed|available|provided) under (?:the )?(?:terms of )?(?:the )?{n}{v}(?: licen[sc]e{v})?\b", 3, 0.95),
    ("license|licence", r"(?:the |under )?{n}{v} licen[sc]e{v}\b", 2, 0.9),
    ("license|licence", r"licen[sc]e (?:is )?{i}{v}\b", 2, 0.7),
]
# Sentences of the licence texts themselves: label, keyword, pattern
SENTENCES = [
    ("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("apache", "apache org", r"(?:www )?apache org licenses license 2 0"),
    ("gpl", "free software", r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public"),
    ("gpl", "gnu org", r"gnu org licenses gpl"),
    ("lgpl", "gnu org", r"gnu org licenses lgpl"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("mpl", "mozilla org", r"mozilla org mpl"),
    ("bsl", "boost org", r"boost org license"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by \d"),
    ("cc0", "creativecommons", r"creativecommons org publicdomain zero"),
    ("proprietary", "rights reserved", r"all rights reserved"),
]


@lru_cache(maxsize=1)
def rules():
    """``(label, priority, certainty, pattern)`` of every rule, the rules by pairs of keywords, and an automaton of these."""
    found, gate = [], {}
    for label, keywords, name, ident in LICENSES:
        either = f"(?:{name}|(?:gnu )?{ident})"
        for openers, form, priority, certainty in FORMS:
            for word in {ident} if "{n}" not in form else {*keywords.split("|"), ident}:
                for opener in openers.split("|"):
                    gate.setdefault(opener, {}).setdefault(word, []).append(len(found))
            found.append((label, priority, certainty, re.compile(r"\b" + form.format(n=either, i=ident, v=VERSION))))
    for label, keyword, pattern in SENTENCES:
        gate.setdefault(keyword, {}).setdefault(keyword, []).append(len(found))
        found.append((label, 5 if label != "proprietary" else 1, 1.0 if label != "proprietary" else 0.5, re.compile(r"\b" + pattern + r"\b")))
    search = ahocorasick.Automaton()
    for word in {*gate, *(w for words in gate.values() for w in words)}:
        search.add_word(word, word)
    search.make_automaton()
    return found, gate, search


def detect(words: str) -> list[tuple[int, int, str, float]]:
    """Start, end, label and certainty of the notices in lower-case words joined by spaces."""
    known, gate, search = rules()
    seen = {word for _, word in search.iter(words)}
    tried = {n for opener in seen & gate.keys() for word in seen & gate[opener].keys() for n in gate[opener][word]}
    matches = sorted((-known[n][1], m.start() - m.end(), m.start(), m.end(), n)
                     for n in tried for m in known[n][3].finditer(words))
    kept: list[tuple[int, int, str, float]] = []
    for _, _, start, end, n in matches:  # higher priority first, then longer, then the rule listed first
        if not any(a <= start and end <= b for a, b, _, _ in kept):
            kept.append((start, end, known[n][0], known[n][2]))
    return sorted(kept)


LETTERS = alphabet(NON_WORD, lower=True)
PHRASE = re.compile("(?<= )(?:" + "|".join(BASE) + ")(?= )")
SPACES = bytes(32 if b in NON_WORD else b + 32 * (65 <= b <= 90) for b in range(256))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): words, places of base phrases, labels and a score."""
    def run(batches):
        for part, data, offsets in chunks(batches, "text"):
            counts = find_words(data, offsets, LETTERS).counts
            n = part.num_rows
            places, first, last = np.zeros(n, np.int64), [None] * n, [None] * n
            base, labels, score = [""] * n, [""] * n, np.zeros(n)
            raw = data.tobytes()
            for i in range(n):
                words = re.sub(" +", " ", f" {raw[offsets[i]:offsets[i + 1]].translate(SPACES).decode()} ")
                hits = [(m.start(), m[0]) for m in PHRASE.finditer(words)]
                notices = detect(words)
                own = {BASE[x] for _, x in hits}
                if hits:
                    places[i] = len(hits)
                    first[i], last[i] = (words.count(" ", 1, hits[k][0]) for k in (0, -1))
                base[i] = ",".join(sorted(own))
                labels[i] = ",".join(sorted(own | {x[2] for x in notices}))
                score[i] = max([0.9 * bool(hits), *(x[3] for x in notices)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(places), pa.array(first, pa.int64()),
                 pa.array(last, pa.int64()), pa.array(base), pa.array(labels), pa.array(score)],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
