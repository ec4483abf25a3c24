"""Chunks of a text that compress unlike prose."""

from __future__ import annotations

import random

import zstandard

from meteorica.llm.quality_bands import CHUNK_BYTES, measure


def test_the_last_chunk_is_judged():
    draw = random.Random(3)
    words = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9))) for _ in range(600)]
    prose = " ".join(draw.choices(words, k=3000))[:CHUNK_BYTES]
    compressor = zstandard.ZstdCompressor(level=3)
    *_, bad, failed, kept = measure(prose, compressor)
    assert (bad, failed, kept) == (0.0, False, True)
    *_, bad, failed, kept = measure(prose + "=" * 3900, compressor)
    assert (bad, failed, kept) == (0.5, False, False)
