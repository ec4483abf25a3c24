"""Class groups: the rules that map raw class codes to groups, and the group palette."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteorica.functions.text import as_column, strip_whitespace


@dataclass(frozen=True)
class ClassRule:
    """One classification rule: ``kind`` is ``'prefix'`` or ``'equals'``."""

    kind: str
    values: tuple[str, ...]
    group: str


# The classification rules in the order they are tried; the first match wins.  Tests are
# case-sensitive on the stripped class text.  L and H come first, so the LL-type and Lunar
# rules can never match and Howardite falls under H-type.
DEFAULT_RULES: tuple[ClassRule, ...] = (
    ClassRule("prefix", ("L",), "L-type"),
    ClassRule("prefix", ("H",), "H-type"),
    ClassRule("prefix", ("LL",), "LL-type"),
    ClassRule("prefix", ("CI", "CM", "CR", "CO", "CV", "CK"), "Carbonaceous"),
    ClassRule("prefix", ("EH", "EL"), "Enstatite"),
    ClassRule("prefix", ("Iron", "IAB", "IC", "IID", "IIE", "IIF", "IIG", "IIIAB", "IVA", "IVB"), "Iron"),
    ClassRule("prefix", ("Mesosiderite",), "Mesosiderite"),
    ClassRule("prefix", ("Martian",), "Martian"),
    ClassRule("prefix", ("Lunar",), "Lunar"),
    ClassRule("prefix", ("Pallasite",), "Pallasite"),
    ClassRule("prefix", ("Howardite", "Eucrite", "Diogenite", "Angrite", "Aubrite", "Ureilite"), "Achondrite"),
    ClassRule("equals", ("Unknown", "Stone-uncl", "Chondrite-ung"), "Unknown"),
)

# The same rules with the bare L and H prefixes moved after the Achondrite rule, so that the
# specific prefixes (LL, Lunar, Howardite) are tested first.
SPECIFIC_FIRST_RULES: tuple[ClassRule, ...] = DEFAULT_RULES[2:11] + DEFAULT_RULES[0:2] + DEFAULT_RULES[11:]

NULL_GROUP = "Unknown"
FALLBACK_GROUP = "Other"

# The thirteen groups in legend order with their colours.
GROUP_PALETTE: tuple[tuple[str, str], ...] = (
    ("L-type", "#FF6B6B"),
    ("H-type", "#4ECDC4"),
    ("LL-type", "#45B7D1"),
    ("Carbonaceous", "#96CEB4"),
    ("Enstatite", "#FFEEAD"),
    ("Achondrite", "#D4A5A5"),
    ("Iron", "#9A8C98"),
    ("Mesosiderite", "#C9ADA7"),
    ("Martian", "#F08080"),
    ("Lunar", "#87CEEB"),
    ("Pallasite", "#DDA0DD"),
    ("Unknown", "#808080"),
    ("Other", "#FFFFFF"),
)
DEFAULT_GROUP_COLOR = "#FFFFFF"

# Short descriptions of the groups, shown as the dashboard's class guide.
GROUP_DESCRIPTIONS: dict[str, str] = {
    "L-type": "Low-iron ordinary chondrites, the most common stony specimens.",
    "H-type": "High-iron ordinary chondrites, rich in metal grains.",
    "LL-type": "Low-iron, low-metal ordinary chondrites.",
    "Carbonaceous": "Codes that start with C, such as CI, CM and CV; many hold grains older than the planets.",
    "Enstatite": "Chondrites formed under strongly reducing conditions, dominated by enstatite.",
    "Achondrite": "Igneous stony specimens from melted, differentiated parent bodies.",
    "Iron": "Codes such as IAB and IIIAB, told apart by their nickel, gallium and germanium.",
    "Mesosiderite": "Broken and remelted mixtures from collisions between asteroids.",
    "Martian": "Specimens ejected from Mars.",
    "Lunar": "Specimens ejected from the Moon.",
    "Pallasite": "Green to yellow olivine in a metal network; cut slices let light through.",
    "Unknown": "Specimens whose class is missing or unclassified.",
    "Other": "Specimens whose class fits none of the main groups.",
}

# Colours of the sample feed's timeline, keyed by raw class text.
SAMPLE_PALETTE: tuple[tuple[str, str], ...] = (
    ("Iron, ungrouped", "red"),
    ("L-chondrite", "blue"),
)


def _quote(value: str) -> str:
    return "\\Q" + value.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def rules_pattern(rules: tuple[ClassRule, ...]) -> str:
    """One anchored Java regex whose alternatives are the rules' tests, in rule order.

    At a single anchored position the regex engine tries alternatives left to right, so the
    text it matches belongs to the first rule that matches: prefix tests match the prefix,
    equality tests must reach the end of the text.
    """
    parts = []
    for rule in rules:
        if rule.kind == "prefix":
            parts.extend(_quote(v) for v in rule.values)
        elif rule.kind == "equals":
            parts.extend(_quote(v) + "\\z" for v in rule.values)
        else:
            raise ValueError(f"unknown rule kind {rule.kind!r}")
    return "\\A(?:" + "|".join(parts) + ")"


def rules_groups(rules: tuple[ClassRule, ...]) -> dict[str, str]:
    """Matched text -> group; a value listed twice keeps the group of its first rule."""
    groups: dict[str, str] = {}
    for rule in rules:
        for v in rule.values:
            groups.setdefault(v, rule.group)
    return groups


def _lookup(key: Column, mapping: dict[str, str]) -> Column:
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), key)


def classify(c: Column | str, rules: tuple[ClassRule, ...] = DEFAULT_RULES) -> Column:
    """Group of a raw class code: null gives Unknown, else the first matching rule, else Other.

    Rules are tested case-sensitively on the text stripped of white space.  The whole rule
    list is one regex evaluation and one map lookup per row.
    """
    raw = as_column(c)
    matched = F.regexp_extract(strip_whitespace(raw), rules_pattern(rules), 0)
    group = F.coalesce(_lookup(matched, rules_groups(rules)), F.lit(FALLBACK_GROUP))
    return F.when(raw.isNull(), F.lit(NULL_GROUP)).otherwise(group)


def palette_lookup(c: Column | str, palette=GROUP_PALETTE, default: str | None = None) -> Column:
    """Colour of an exact key in a small fixed palette (a literal map, no join needed)."""
    color = _lookup(as_column(c), dict(palette))
    return F.coalesce(color, F.lit(default)) if default is not None else color


def group_ordinal(c: Column | str) -> Column:
    """1-based legend position of a group, null for a group outside the palette."""
    pairs = [F.lit(x) for i, (name, _) in enumerate(GROUP_PALETTE, start=1) for x in (name, i)]
    return F.try_element_at(F.create_map(*pairs), as_column(c))
