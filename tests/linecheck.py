"""A plain-Python reading of the export-line rules, used as a brute-force
check of the Spark ingest jobs."""

from __future__ import annotations

import datetime
import math
import re

MIN_TS, MAX_TS = -62135596800, 253402300799
EPOCH = datetime.datetime(1970, 1, 1)


def fields(line: str) -> list[str]:
    line = line.rstrip(",")
    out, start = [], 0
    for i, ch in enumerate(line):
        if ch == "," and line[i + 1 :].count('"') % 2 == 0:
            out.append(line[start:i])
            start = i + 1
    out.append(line[start:])
    return out


def jtrim(s: str) -> str:
    a, b = 0, len(s)
    while a < b and ord(s[a]) <= 0x20:
        a += 1
    while b > a and ord(s[b - 1]) <= 0x20:
        b -= 1
    return s[a:b]


def as_long(s: str):
    if re.fullmatch(r"[+-]?[0-9]+", s):
        v = int(s)
        if -(2**63) <= v < 2**63:
            return v
    return None


def as_double(s: str):
    if re.fullmatch(r"[+-]?NaN", s):
        return math.nan
    if re.fullmatch(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", s):
        return float(s)
    return None


def year(ts):
    if ts is None or not MIN_TS <= ts <= MAX_TS:
        return None
    return (EPOCH + datetime.timedelta(seconds=ts)).year


def unquote(s: str) -> str:
    if s.startswith('"'):
        s = s[1:]
    if s.endswith('"'):
        s = s[:-1]
    return s


def movie(line: str):
    f = fields(line)
    if len(f) < 3:
        return None
    movie_id = as_long(jtrim(f[0]))
    if movie_id is None:
        return None
    return (movie_id, unquote(jtrim(f[1])), jtrim(f[2]))


def rating(line: str):
    f = fields(line)
    if len(f) < 4:
        return None
    movie_id, value = as_long(jtrim(f[1])), as_double(jtrim(f[2]))
    y = year(as_long(jtrim(f[3])))
    if movie_id is None or value is None or y is None:
        return None
    return (movie_id, y, value)


def tag(line: str):
    f = fields(line)
    if len(f) < 4:
        return None
    movie_id, y = as_long(jtrim(f[1])), year(as_long(jtrim(f[3])))
    if movie_id is None or y is None:
        return None
    return (movie_id, y)
