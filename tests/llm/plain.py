"""Plain one-machine versions of the corpus operators, for comparison on small data."""

import hashlib
import math
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def measures(text):
    text = text or ""
    w = WORD.findall(text)
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    seen = Counter(windows)
    repeated = {i + j for i, x in enumerate(windows) if seen[x] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated))


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def personal(text):
    text = text or ""
    digits = lambda s: re.sub("[^0-9]", "", s)
    checks = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [(k, m.start(), m.end()) for k, p, ok in checks for m in re.finditer(p, text) if ok(m[0])]


def repeated_cover(sequences, size):
    """For each sequence, which items lie in a window of ``size`` that starts at
    least twice anywhere."""
    seen = Counter(tuple(s[i:i + size]) for s in sequences for i in range(len(s) - size + 1))
    out = []
    for s in sequences:
        covered = [False] * len(s)
        for i in range(len(s) - size + 1):
            if seen[tuple(s[i:i + size])] > 1:
                covered[i:i + size] = [True] * size
        out.append(covered)
    return out


def next_byte_log10(training, depth, context, byte):
    """Log10 chance of ``byte`` after ``context`` (latest byte first) by context-tree
    weighting over ``training``, a count of (context, next byte)."""
    log_kt = lambda a, b: (math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi))
    total = 0.0
    for place in range(8):
        def counts(short):
            found = [0, 0]
            for (c, x), n in training.items():
                if c[:len(short)] == short and (x | 256) >> (8 - place) == (byte | 256) >> (8 - place):
                    found[x >> (7 - place) & 1] += n
            return found

        def weight(short):
            own = log_kt(*counts(short))
            if len(short) == depth:
                return own
            longer = sum(weight(s) for s in {c[:len(short) + 1] for c, _ in training if c[:len(short)] == short})
            return math.log((math.exp(own) + math.exp(longer)) / 2)

        mixed, left, last = 0.0, 1.0, 0.5
        for d in range(depth + 1):
            zeros, ones = counts(context[:d])
            if zeros + ones == 0:
                break
            last = (ones + .5) / (zeros + ones + 1)
            share = 1 if d == depth else math.exp(log_kt(zeros, ones) - weight(context[:d])) / 2
            mixed, left = mixed + left * share * last, left * (1 - share)
        one = mixed + left * last
        total += math.log10(one if byte >> (7 - place) & 1 else 1 - one)
    return total
