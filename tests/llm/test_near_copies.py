"""Near copies among many documents on one template."""

from __future__ import annotations

import random
import weakref
from types import SimpleNamespace

import pandas as pd

from meteorica.llm import near_copies
from meteorica.llm.near_copies import bag, group_near_copies, similarity


def test_close_pairs_on_a_large_template_are_found(spark):
    draw = random.Random(5)
    template = [f"word{k}" for k in range(300)]
    texts = []
    for i in range(600):
        words = list(template)
        for k in range(10, 300, 37):  # eight fields, filled in anew for each document
            words[k] = f"field{i}x{k}"
        texts.append(words)
    pairs = [(i, i + 1) for i in range(0, 120, 2)]
    for i, j in pairs:  # two fields in common
        for k in draw.sample(range(10, 300, 37), 2):
            texts[j][k] = texts[i][k]
    texts = [" ".join(words) for words in texts]
    assert similarity(bag(texts[0]), bag(texts[1])) >= 0.8 > similarity(bag(texts[0]), bag(texts[2])) > 0.75  # of the template alone
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in group_near_copies(docs).collect()}
    assert got == {i: i for i in range(600)} | {j: i for i, j in pairs}


def test_bags_are_held_one_at_a_time(monkeypatch):
    held, bag = [], near_copies.bag

    def watched(text):
        assert sum(b() is not None for b in held) <= 1
        made = bag(text)
        held.append(weakref.ref(made[0]))
        return made

    monkeypatch.setattr(near_copies, "bag", watched)
    signed = near_copies._signed(SimpleNamespace(mapInPandas=lambda run, schema: run))
    texts = [f"stone number {i} lies in the hall of the museum" for i in range(20)]
    (found,) = signed([pd.DataFrame({"key": range(20), "copy": texts, "text": texts})])
    assert len(found) == len(held) == 20
