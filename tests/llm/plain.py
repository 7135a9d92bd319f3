"""Plain single-machine versions of the text jobs, written from their definitions."""

import hashlib
import re
from collections import Counter, defaultdict

BLANK = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({c: chr(ord(c) + 32) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return [w for w in re.split("[ \t\n\x0b\x0c\r]+", text or "") if w]


def secrets(text):
    """Counts and the digest of the certain kinds of secret."""
    text, found = text or "", []
    assign = r"""((?:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    for rank, (kind, pattern, group, least) in enumerate(
        [("assign", re.compile(assign, re.I | re.A), 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    ):
        found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    count = Counter(f[3] for f in found)
    return count["assign"], count["access"], count["hex"], sha(",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(found)))


def statistics(text):
    w, text = words(text), text or ""
    lines = [line for line in text.split("\n") if words(line)]
    seen = Counter(zip(w, w[1:], w[2:]))
    inside = {i + k for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for k in range(3)}
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


def exact_groups(rows):
    """id -> (keep_id, group_size, kept, digest)."""
    texts = {i: re.sub("[ \t\n\x0b\x0c\r]+", " ", t or "") for i, t in rows}
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    return {i: (min(groups[t]), len(groups[t]), i == min(groups[t]), sha(t)) for i, t in texts.items()}


def line_digests(rows, least_chars=20, least_docs=3):
    key = lambda line: line.strip(BLANK).translate(LOWER)
    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_chars or len(holders[key(x)]) < least_docs or i == max(holders[key(x)])]
        out[i] = len(lines), len(lines) - len(kept), sha("\n".join(kept))
    return out


def targets(size_of, share=1.5, most=2.0):
    """Water filling by repeated resharing; ``size_of`` maps source (or None) to words."""
    names = sorted((s for s in size_of if s is not None), key=lambda s: [ord(c) for c in s]) + [s for s in size_of if s is None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), share * sum(size_of.values()), set(names)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in sorted(free, key=str):
            if target[s] >= most * size_of[s]:
                left += target[s] - most * size_of[s]
                target[s] = most * size_of[s]
                free.discard(s)
    return target


def shingles(text, n):
    w = words((text or "").translate(LOWER))
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def components(rows, n=3, percent=90):
    """id -> (shingles, smallest id reachable by links)."""
    sets = {i: shingles(t, n) for i, t in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    holding = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holding[x].append(i)
    for i, s in sets.items():
        shared = Counter(j for x in s for j in holding[x] if j < i)
        for j, both in shared.items():
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(s), top(i)) for i, s in sets.items()}


def pages(rows, least_bytes=1000):
    """id -> (bytes, digest, type, refers to)."""
    data = {i: (h or "").encode() for i, h in rows}
    last = {}
    for i in sorted(data):
        last[data[i]] = i
    out = {}
    for i, b in data.items():
        again = len(b) >= least_bytes and last[b] != i
        out[i] = len(b), hashlib.sha1(b).hexdigest(), "revisit" if again else "response", last[b] if again else None
    return out


def tokens(rows, folder):
    """id -> (tokens, digest of ids, digest of text), by the tiktoken library."""
    import base64
    import os

    import tiktoken

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    encoding = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    ids = {i: encoding.encode_ordinary(t or "") for i, t in rows}
    return {i: (len(ids[i]), sha(" ".join(map(str, ids[i]))), sha(t or "")) for i, t in rows}


def unigram_scores(rows):
    """id -> (held out, tokens, known tokens, training tokens, log10 probability by smoothed counts)."""
    import math
    import zlib

    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows}
    tokens = {i: [*words((t or "").translate(LOWER)), None] for i, t in rows}
    count = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    n = sum(count.values())
    whole = n + 0.5 * (len(count) + 1)
    return {
        i: (held[i], len(ws), sum(count[w] > 0 for w in ws), n, sum(math.log10((count[w] + 0.5) / whole) for w in ws))
        for i, ws in tokens.items()
    }
