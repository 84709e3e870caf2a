"""Plain Python versions of the operators, for comparison on small inputs."""

import hashlib
import re
from collections import Counter

import xxhash

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VISIBLE = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def contamination(docs, items, window=10):
    """{doc id: (words, words hit, sorted item ids)}"""
    windows = {}
    for item, text in items:
        w = ALNUM.findall((text or "").translate(UPPER))
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    sizes = {len(k) for k in windows}
    out = {}
    for doc, text in docs:
        w = ALNUM.findall((text or "").translate(UPPER))
        hit, found = set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if owners := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= owners
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def line_dedup(docs, least=10):
    """{doc id: (lines, dropped, text that stays)}"""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(UPPER)
    holders = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= least:
                holders.setdefault(key(line), set()).add(doc)
    out = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(holders.get(key(x), ())) < 2 or min(holders[key(x)]) == doc]
        out[doc] = (len(lines), len(lines) - len(stay), "\n".join(stay))
    return out


def fingerprint(text, size=4):
    w = VISIBLE.findall((text or "").translate(UPPER))
    shingles = [" ".join(w[i : i + size]) for i in range(max(1, len(w) - size + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits=4):
    """{doc id: smallest id that links of close fingerprints reach}"""
    by_print = {}
    for doc, p in prints.items():
        by_print.setdefault(p, []).append(doc)
    left, out = set(by_print), {}
    while left:
        group, queue = [], [left.pop()]
        while queue:
            p = queue.pop()
            group.append(p)
            near = {q for q in left if (p ^ q).bit_count() <= bits}
            left -= near
            queue += near
        docs = [d for p in group for d in by_print[p]]
        out.update(dict.fromkeys(docs, min(docs)))
    return out


def top_products(queries, vectors, k):
    out = []
    for q, v in queries:
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors if i != q and len(w) == len(v))
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return out


def word_counts(texts):
    return Counter(w for t in texts for w in VISIBLE.findall((t or "").translate(UPPER)))
