"""Plain-Python statements of the catalogue rules, used to check the Spark columns row by row."""

from __future__ import annotations

import datetime as dt
import math
import re

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?)?")
US = re.compile(r"([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (AM|PM)")
BARE = re.compile(r"[0-9]{4}")


def coerce_number(text):
    if text is None:
        return None
    t = text.strip()
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return None if math.isinf(v) else v


def parse_date(text):
    if text is None:
        return None
    t = text.strip()
    try:
        if m := ISO.fullmatch(t):
            y, mo, d = int(m[1]), int(m[2]), int(m[3])
            if m[4] is not None:
                dt.time(int(m[4]), int(m[5]), int(m[6]))
            return dt.date(y, mo, d)
        if m := US.fullmatch(t):
            if not 1 <= int(m[4]) <= 12:
                return None
            dt.time(int(m[4]) % 12, int(m[5]), int(m[6]))
            return dt.date(int(m[3]), int(m[1]), int(m[2]))
        if BARE.fullmatch(t):
            return dt.date(int(t), 1, 1)
    except ValueError:
        return None
    return None


def parse_year(text, bounded=True):
    d = parse_date(text)
    if d is None:
        return None
    if bounded and not (dt.date(1677, 9, 22) <= d <= dt.date(2262, 4, 11)):
        return None
    return d.year


RULES = [
    ("p", ("L",), "L-type"),
    ("p", ("H",), "H-type"),
    ("p", ("LL",), "LL-type"),
    ("p", ("CI", "CM", "CR", "CO", "CV", "CK"), "Carbonaceous"),
    ("p", ("EH", "EL"), "Enstatite"),
    ("p", ("Iron", "IAB", "IC", "IID", "IIE", "IIF", "IIG", "IIIAB", "IVA", "IVB"), "Iron"),
    ("p", ("Mesosiderite",), "Mesosiderite"),
    ("p", ("Martian",), "Martian"),
    ("p", ("Lunar",), "Lunar"),
    ("p", ("Pallasite",), "Pallasite"),
    ("p", ("Howardite", "Eucrite", "Diogenite", "Angrite", "Aubrite", "Ureilite"), "Achondrite"),
    ("e", ("Unknown", "Stone-uncl", "Chondrite-ung"), "Unknown"),
]
SPECIFIC_FIRST = RULES[2:11] + RULES[0:2] + RULES[11:]


def classify(text, rules=RULES):
    if text is None:
        return "Unknown"
    t = text.strip()
    for kind, values, group in rules:
        if kind == "p" and t.startswith(values):
            return group
        if kind == "e" and t in values:
            return group
    return "Other"


BANDS = [
    (0, 10, "Microscopic (0-10g)"),
    (10, 100, "Small (10-100g)"),
    (100, 1000, "Medium (100g-1kg)"),
    (1000, 10000, "Large (1-10kg)"),
    (10000, 1000000, "Very Large (10kg-1t)"),
    (1000000, math.inf, "Massive (>1t)"),
]


def mass_category(m):
    if m is None:
        return None
    for lo, hi, label in BANDS:
        if lo < m <= hi:
            return label
    return None


def format_grams(m, sep=" "):
    return "Unknown" if m is None else f"{m:,.2f}{sep}g"


def format_mass_units(m):
    if m >= 1e6:
        return f"{m / 1e6:.2f} tonnes"
    if m >= 1e3:
        return f"{m / 1e3:.2f} kg"
    return f"{m:.2f} g"


def century(y):
    return "Unknown" if y is None else f"{y // 100 + 1}th Century"
