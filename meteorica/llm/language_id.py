"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  For each bit a linear classifier over hashed byte
trigrams learns to tell the languages whose codeword has the bit from the others.  A text
takes the language whose codeword costs the classifiers' margins the least logistic loss; a
text on which two codewords cost nearly the same is flagged as ambiguous.

Null texts and texts without a letter are ``und`` with score 0.  Rows without a language or
with such a text teach nothing.  With no usable row, every text is ``und``; with one language,
every text with a letter is that language.  Repeated rows are classified alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteorica.operators.joins import join_small
from meteorica.session import materialise

FEATURES = 4096
# Expected number of labelled rows that a fit gathers, shared equally by the languages.
SAMPLE_ROWS = 4000
UNDETERMINED = "und"

# Bytes of letters stay (all of those above ASCII count as such), anything else is a gap.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (+1 and -1) and a weight column for each bit."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray

    def decode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of features the index of the nearest codeword and its share of belief."""
        margins = features @ self.weights[:-1] + self.weights[-1]
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None]).sum(axis=2)
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), belief.max(axis=1) / belief.sum(axis=1)


def has_letter(text: str | None) -> bool:
    return text is not None and next(filter(str.isalpha, text), None) is not None


def trigram_features(text: str) -> np.ndarray:
    """Square roots of the whole text's hashed trigram counts, scaled to length 1."""
    data = _LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)]
    codes = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    slots = (codes * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.bincount(slots[codes != 0x202020], minlength=FEATURES).astype(np.float32)
    counts = np.sqrt(counts)
    return counts / max(float(np.linalg.norm(counts)), 1e-9)


def codewords(n: int) -> np.ndarray:
    """``n`` codewords: all ways to halve up to six languages, else the best of random codes."""
    if n <= 1:
        return np.ones((n, 1))
    if n <= 6:
        splits = np.arange(1, 2 ** (n - 1))
        return np.vstack([np.ones(len(splits)), *(1 - 2.0 * ((splits >> k) & 1) for k in range(n - 1))])
    rng, length = np.random.default_rng(0), int(np.ceil(10 * np.log2(n)))
    tries = [rng.choice([-1.0, 1.0], (n, length)) for _ in range(200)]
    return max(tries, key=lambda c: -(c @ c.T - np.eye(n) * 1e9).max())


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on a sample of ``labelled`` of about ``sample_rows`` rows, equally many a language.

    Languages are counted over all rows; the rows to learn from are those with the smallest
    hashes of their key, so a fit on the same table gives the same model.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    counts = materialise(rows.groupBy("lang").count())
    wanted = counts.select("lang", (F.lit(sample_rows / max(1, counts.count())) / F.col("count")).alias("wanted"))
    unit = F.pmod(F.xxhash64("key", F.lit(17)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = join_small(rows, wanted, "lang").where(unit < F.col("wanted")).select("text", "lang")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[[has_letter(t) for t in batch["text"]]]
            yield pd.DataFrame({"lang": batch["lang"], "features": [trigram_features(t).astype(np.float16).tobytes() for t in batch["text"]]})

    found = sorted((r.lang, bytes(r.features)) for r in sample.mapInPandas(features, "lang string, features binary").collect())
    languages = tuple(dict.fromkeys(x for x, _ in found))
    codes = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, codes, np.zeros((FEATURES + 1, codes.shape[1])))
    x = np.array([np.frombuffer(f, np.float16) for _, f in found], np.float32)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    of = np.searchsorted(languages, [a for a, _ in found])
    y, weight = codes[of], (1 / np.bincount(of))[of][:, None] / len(languages)
    return LanguageModel(languages, codes, _logistic(x, y.astype(np.float32), weight.astype(np.float32)).astype(np.float64))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 150, decay: float = 1e-5) -> np.ndarray:
    """Logistic regressions for all bits at once, by accelerated gradient steps."""
    w = ahead = np.zeros((x.shape[1], y.shape[1]), np.float32)
    for k in range(steps):
        slope = x.T @ (-y * weight / (1 + np.exp(np.clip(y * (x @ ahead), -30, 30)))) + decay * ahead
        new = ahead - 2.0 * slope  # rows are at most sqrt(2) long, so the curvature is at most 1/2
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.6) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` (score below ``min_score``, or no letter).

    Existing columns of these names are replaced; all other columns are kept.
    """

    @F.pandas_udf("lang_pred string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        usable = [i for i, t in enumerate(texts) if model.languages and has_letter(t)]
        for at in range(0, len(usable), 256):
            part = usable[at : at + 256]
            best, belief = model.decode(np.array([trigram_features(texts.iloc[i]) for i in part]))
            for i, b, s in zip(part, best, belief, strict=True):
                names[i], scores[i] = model.languages[b], min(1.0, float(s))
        return pd.DataFrame({"lang_pred": names, "score": scores})

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "ambiguous")]
    out = docs.select(*(F.col(f"`{c}`") for c in kept), classify(F.col(text)).alias("_found"))
    return out.select(*(F.col(f"`{c}`") for c in kept), "_found.lang_pred", "_found.score", (F.col("_found.score") < min_score).alias("ambiguous"))
