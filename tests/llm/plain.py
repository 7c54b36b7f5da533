"""Plain single-process versions of the operators' rules, to compare results with."""

import hashlib
import re
import string

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def secrets(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def contamination(docs, items, size=10):
    """docs: texts; items: (id, text). Per document: words, hit words, items."""
    grams = {}
    for item, text in items:
        w = words(text)
        n = min(size, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            grams.setdefault(tuple(w[i:i + n]), set()).add(str(item))
    lengths, out = {len(g) for g in grams}, []
    for text in docs:
        w, hit, seen = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if found := grams.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    seen |= found
        out.append((len(w), len(hit), sorted(seen)))
    return out


def repeated_passages(docs, size=20):
    """docs: (id, text) in order of id. Per document: words, kept words."""
    seen, out = set(), []
    for _, text in docs:
        w, gone = TOKEN.findall(text or ""), set()
        for i in range(len(w) - size + 1):
            key = tuple(w[i:i + size])
            if key in seen:
                gone.update(range(i, i + size))
            seen.add(key)
        out.append((len(w), [x for i, x in enumerate(w) if i not in gone]))
    return out


def shingles(text, size=3):
    w = TOKEN.findall((text or "").translate(LOWER))
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def components(docs, size=3, percent=90):
    """docs: (id, text). The smallest id that links reach, for each document."""
    sets = [(i, shingles(t, size)) for i, t in docs]
    root = {i: i for i, _ in docs}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = {}
    for n, (i, s) in enumerate(sets):
        for other in {m for x in s for m in holders.get(x, ())}:
            j, t = sets[other]
            if find(i) != find(j) and 100 * len(s & t) >= percent * len(s | t):
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for x in s:
            holders.setdefault(x, []).append(n)
    return {i: find(i) for i, _ in docs}
