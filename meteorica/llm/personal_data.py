"""Personal data in text: fixed rules, and identifiers found by bootstrapped context patterns.

Four fixed rules find e-mail addresses, IPv4 addresses, payment-card numbers and phone
numbers.  These finds are the seeds of a bootstrap.  Every identifier-like string of the
corpus (a word holding a digit) is a node on one side of a graph, every context (the words
around it) a node on the other.  Contexts score by how surely the strings they surround are
identifiers and by how many there are, strings by the contexts they occur in, in turn for a few
rounds.  Strings in contexts of high confidence become finds of kind ``context``.

A key or password that follows a naming word and an assignment sign (``token = "..."``) is a
seed as well.  Null texts count as empty and repeated rows are searched alike.  Spans count code
points and exclude their end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteorica.session import materialise

KINDS = ("email", "ip", "card", "phone", "context")
ROUNDS = 3
MIN_CONFIDENCE = 0.8
MIN_STRINGS = 5

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_STRING = re.compile(r"[A-Za-z0-9+/_-]*[0-9][A-Za-z0-9+/_=-]*")
_NAMED_SECRET = re.compile(r"(?i)(?:key|token|secret|passw(?:or)?d|pwd)\W{0,3}[=:]\W{0,3}$")
_WORD = re.compile(r"\S+")
MIN_STRING_CHARS = 6

Span = tuple[str, int, int]


def emails(text: str) -> Iterator[Span]:
    """Walk from one @ to the next, which takes linear time even in endless words."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield "email", start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """The finds of the fixed rules, by kind and start."""
    spans = list(emails(text)) if "@" in text else []
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def context(text: str, start: int, end: int) -> str:
    """Up to two words before the string and what touches its end, without case and digits."""
    before = _WORD.findall(text, max(0, start - 40), start)[-2:]
    after = text[end : end + 1].strip()
    return _DIGIT.sub("0", " ".join(before).lower()) + " _ " + after


def mentions(text: str, base: list[Span]) -> list[tuple[str, str, int, int, bool]]:
    """(context, string, start, end, whether it is a seed) of the identifier-like strings."""
    found = [(context(text, s, e), text[s:e].lower(), s, e, True) for _, s, e in base]
    if not _DIGIT.search(text):
        return found
    taken = sorted((s, e) for _, s, e in base)
    k = 0
    for m in _STRING.finditer(text):
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        if len(m[0]) >= MIN_STRING_CHARS and not (k < len(taken) and taken[k][0] < m.end()):
            seed = bool(_NAMED_SECRET.search(text, max(0, m.start() - 20), m.start()))
            found.append((context(text, *m.span()), m[0].lower(), *m.span(), seed))
    return found


def find_base(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's key, its fixed-rule spans and its mentions of identifier-like strings."""
    span = "struct<kind: string, start: long, end: long>"
    mention = "struct<context: string, string: string, start: long, end: long, seed: boolean>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            base = [base_spans(t or "") for t in batch["text"]]
            seen = [mentions(t or "", b) for t, b in zip(batch["text"], base, strict=True)]
            as_dicts = lambda rows, names: [[dict(zip(names, r, strict=True)) for r in row] for row in rows]
            yield pd.DataFrame({
                "key": batch["key"].to_numpy(),
                "spans": as_dicts(base, ("kind", "start", "end")),
                "mentions": as_dicts(seen, ("context", "string", "start", "end", "seed")),
            })

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(run, f"key {kind}, spans array<{span}>, mentions array<{mention}>")


def confident_contexts(mentioned: DataFrame, rounds: int = ROUNDS, least: float = MIN_CONFIDENCE, strings: int = MIN_STRINGS) -> DataFrame:
    """Contexts whose strings are identifiers with confidence ``least``.

    ``mentioned`` has (context, string, seed).  The graph holds one edge for a context and a
    string, however often they meet, so a frequent pair weighs no more than a rare one.
    """
    edges = materialise(mentioned.groupBy("context", "string").agg(F.max(F.col("seed").cast("double")).alias("seed")))
    scored = edges.withColumn("belief", F.col("seed"))
    for _ in range(rounds):
        # Each context gets one doubtful string more, so that few strings give no certainty.
        contexts = scored.groupBy("context").agg((F.sum("belief") / (F.count("*") + 1)).alias("score"), F.count("*").alias("n"))
        on_edges = edges.join(contexts, "context")
        best = on_edges.groupBy("string").agg(F.max(F.greatest("seed", F.when(F.col("n") >= strings, F.col("score")).otherwise(0.0))).alias("belief"))
        scored = materialise(edges.join(best, "string"))
    contexts = scored.groupBy("context").agg((F.sum("belief") / (F.count("*") + 1)).alias("score"), F.count("*").alias("n"))
    return contexts.where((F.col("score") >= least) & (F.col("n") >= strings)).select("context", "score")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's key with ``base`` and ``spans``: arrays of (kind, start, end) in order."""
    found = materialise(find_base(docs, key, text))
    # Row numbers of a stored table stay the same, so they tell repeated keys apart.
    found = found.withColumn("row", F.monotonically_increasing_id())
    mentioned = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    good = confident_contexts(mentioned.select("context", "string", "seed"))
    in_base = F.exists("b.spans", lambda s: (s["start"] == F.col("n.start")) & (s["end"] == F.col("n.end")))
    new = found.select("row", "spans", F.explode("mentions").alias("n")).alias("b").where(~in_base)
    new = new.select("row", F.col("n.context").alias("context"), F.struct(F.lit("context").alias("kind"), "n.start", "n.end").alias("span"))
    new = new.join(good, "context").groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("new"))
    out = found.join(new, "row", "left")
    return out.select(F.col("key").alias(key), F.col("spans").alias("base"), F.concat("spans", F.coalesce("new", F.expr("array()"))).alias("spans"))
