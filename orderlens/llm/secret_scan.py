"""Secrets in texts: known forms, and strings too random to be words.

Known forms are assignments to names like ``password``, cloud access keys and long
hexadecimal strings.  Elsewhere, a window slides over each candidate string and
its Shannon entropy is kept up to date from character counts; windows above the
threshold of the string's character class are merged into one span.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: An assignment to a telling name; its value needs eight characters or more.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: All kinds, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Bits per character from which a window counts as random, by the characters of its string.
HEX_BITS, MIXED_CASE_BITS, ONE_CASE_BITS = 3.0, 3.7, 3.8
#: Words in one case or capitalized, numbers and the signs between them.
PLAIN = re.compile(r"[/_=+-]*+((?>[A-Za-z][a-z]*+|[A-Z]++|[0-9]++)([/_=+-]++|\Z))*+")
#: Candidates that are no secrets: UUIDs, plain words, paths and compound names.  Letters in mixed case count as a word
#: if they are too few for a window.
ALLOWED = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
                     r"|(?>WORD)?+([/_=-]++(?>WORD|[0-9]++))*+[/_=-]*+"
                     .replace("WORD", r"(?:[A-Za-z]{1,%d}+|[A-Za-z][a-z]*+|[A-Z]++)(?![A-Za-z])" % (WINDOW - 1)))
#: Words that mark a string as a sample.  They excuse the part between two signs that they stand in, and neighbouring parts
#: that are too short for a window of their own.
PLACEHOLDER = re.compile(r"(?i)example|placeholder|changeme|xxxx")
PART = re.compile(r"[A-Za-z0-9]{%d,}" % WINDOW)
#: By count of a character; one more than the window holds, as a character enters before another leaves.
_WEIGHTS = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 2))]


def random_from(string: str) -> float:
    """The entropy from which windows of this string count as random, by its character class."""
    if not string.strip("0123456789abcdefABCDEF"):
        return HEX_BITS
    return ONE_CASE_BITS if string in (string.lower(), string.upper()) else MIXED_CASE_BITS


def random_spans(string: str, threshold: float) -> list[tuple[int, int]]:
    """Merged windows of ``string`` whose entropy is ``threshold`` bits per character or more."""
    counts: dict[str, int] = {}
    total, spans = 0.0, []  # entropy is log2(window) - total / window
    most = (math.log2(WINDOW) - threshold) * WINDOW + 1e-9
    for end, char in enumerate(string, 1):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _WEIGHTS[n + 1] - _WEIGHTS[n]
        if end > WINDOW:
            n = counts[string[end - WINDOW - 1]]
            counts[string[end - WINDOW - 1]] = n - 1
            total += _WEIGHTS[n - 1] - _WEIGHTS[n]
        if end >= WINDOW and total <= most:
            if spans and spans[-1][1] >= end - WINDOW:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((end - WINDOW, end))
    return spans


def _merged(spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """The stretches that spans cover, in order and apart from each other."""
    out: list[tuple[int, int]] = []
    for start, end, _ in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _outside(start: int, end: int, covered: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What remains of a span without the ``covered`` stretches, which are in order and apart."""
    out = []
    k = max(0, bisect_left(covered, (start,)) - 1)  # the stretch before may reach into the span
    while k < len(covered) and covered[k][0] < end:
        if start < covered[k][0]:
            out.append((start, covered[k][0]))
        start = max(start, covered[k][1])
        k += 1
    return [*out, (start, end)] if start < end else out


def _judged_parts(candidate: str) -> list[tuple[int, str]]:
    """The stretches of a candidate that can be secret, with their start: all of it, or its long parts beside a placeholder."""
    if ALLOWED.fullmatch(candidate):
        return []
    if not PLACEHOLDER.search(candidate):
        return [(0, candidate)]
    return [(m.start(), m[0]) for m in PART.finditer(candidate) if not PLACEHOLDER.search(m[0]) and not ALLOWED.fullmatch(m[0])]


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of each secret in code points, by start and then kind; null has none.

    The known forms are found on their own, so they can overlap.  Of random strings,
    the stretches outside known forms are added, unless only plain words remain.
    """
    if not text:
        return []
    known = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    known += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    known += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    found = list(known)
    covered = _merged(known)
    for m in CANDIDATE.finditer(text):
        for at, part in _judged_parts(m[0]):
            for a, b in random_spans(part, random_from(part)):
                a, b = m.start() + at + a, m.start() + at + b
                rest = _outside(a, b, covered)
                found += [(c, d, "entropy") for c, d in rest if (c, d) == (a, b) or not PLAIN.fullmatch(text[c:d])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def secrets_of(text: Column) -> Column:
    """Array of (``kind``, ``start``, ``end``) for a text column; empty for null texts."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t)] for t in texts], dtype=object)

    return scan(text)


def mask_secrets(text: str | None, mask: str = "[SECRET]") -> str | None:
    """The text with each secret, or run of overlapping ones, replaced by ``mask``."""
    if not text:
        return text
    parts, at = [], 0
    for start, end, _ in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:]


def without_secrets(text: Column, mask: str = "[SECRET]") -> Column:
    """The text column with secrets masked; null and empty texts stay as they are."""
    return F.pandas_udf(lambda texts: pd.Series([mask_secrets(t, mask) for t in texts], dtype=object), "string")(text)
