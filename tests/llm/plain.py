"""Plain Python forms of what the operators must return, one text at a time."""

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return WORD.findall(text or "")


def spans(text, pattern, kind, ok=lambda m: True):
    return [(m.start(), kind, m.end()) for m in re.finditer(pattern, text or "") if ok(m)]


def joined(found, kinds):
    order = sorted(found, key=lambda s: (s[0], kinds.index(s[1])))
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in order)


def secret_spans(text):
    assign = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    return (spans(text, assign, "assign", lambda m: len(m[2]) >= 8)
            + spans(text, r"AKIA[A-Z0-9]+", "access", lambda m: len(m[0]) >= 16)
            + spans(text, r"[0-9a-f]+", "hex", lambda m: len(m[0]) >= 32))


def digits(text):
    return re.sub(r"[^0-9]", "", text)


def luhn(number):
    total = sum(sum(divmod(int(d) * 2, 10)) if i % 2 else int(d) for i, d in enumerate(reversed(number)))
    return total % 10 == 0


def personal_spans(text):
    return (spans(text, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "email")
            + spans(text, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "ip",
                    lambda m: all(int(p) <= 255 for p in m[0].split(".")))
            + spans(text, r"[0-9]([\x20-]?[0-9])+", "card",
                    lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0])))
            + spans(text, r"\+[0-9][\x20().0-9-]+[0-9]", "phone", lambda m: 10 <= len(digits(m[0])) <= 15))


def measurements(text):
    text = text or ""
    w = words(text)
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    counts = Counter(windows)
    covered = {j for i, x in enumerate(windows) if counts[x] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if words(x)]
    return {"n_words": len(w), "word_chars": sum(map(len, w)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def simhash(text, size=4):
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
    shingles = [" ".join(w[i:i + size]) for i in range(len(w) - size + 1)] or [" ".join(w)] * bool(w)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    """Smallest reachable id for each (id, fingerprint)."""
    parent = {i: i for i, _ in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for n, (i, a) in enumerate(prints):
        for j, b in prints[:n]:
            if bin(a ^ b).count("1") <= distance:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i, _ in prints}


def exact_groups(rows):
    """(kept id, group size) for each id of (id, text) rows."""
    found = defaultdict(list)
    for i, text in rows:
        found[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    return {i: (min(g)[1], len(g), sha(key)) for key, g in found.items() for _, i in g}


def targets(sizes, share=1.5, most=2.0, cycle=(5, 2, 1)):
    """Target per source by sharing again and again what passes the limits."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: cycle[i % len(cycle)] for i, s in enumerate(order)}
    target, left, rest = {}, set(order), share * sum(sizes.values())
    while left:
        total = sum(weight[s] for s in left)
        full = {s for s in left if rest * weight[s] / total > most * sizes[s]}
        if not full:
            return target | {s: rest * weight[s] / total for s in left}
        target |= {s: most * sizes[s] for s in full}
        rest -= sum(target[s] for s in full)
        left -= full
    return target
