"""Operators over whole small tables, against brute force, exact round trips or held-out labels."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from meteorica.llm import jobs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(data_root, request):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return [(r.doc_id, r.text, r.lang, r.source) for r in jobs.read(spark, folder, "documents").collect()]


def test_neighbours_have_high_recall_and_exact_scores(spark, folder):
    rows = jobs.read(spark, folder, "embeddings").collect()
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in rows if r.embedding and None not in r.embedding]
    rows = [(i, v) for i, v in rows if np.isfinite(v).all() and v.any()]
    ids, x = np.array([i for i, _ in rows]), np.stack([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    got = defaultdict(list)
    for r in sorted(jobs.nearest_neighbours(spark, folder).collect(), key=lambda r: (r.query_id, r.rank)):
        got[r.query_id].append((r.vec_id, r.score))
    hits = total = 0
    for q in np.flatnonzero(ids % 50 == 0):
        sims = x @ x[q]
        others = [j for j in np.lexsort((ids, -sims)) if ids[j] != ids[q]][:5]
        hits += len({ids[j] for j in others} & {i for i, _ in got[ids[q]]})
        total += len(others)
        score = {i: s for i, s in zip(ids, sims, strict=True)}
        assert all(math.isclose(s, score[i], abs_tol=1e-9) for i, s in got[ids[q]])
    assert hits >= 0.95 * total


def test_archive_gives_every_page_back(spark, folder):
    pages = [(r.page_id, (r.html or "").encode()) for r in jobs.read(spark, folder, "pages").collect()]
    first = {}
    for i, html in sorted(pages):
        first.setdefault(html, i)
    expected = Counter()
    for i, html in pages:
        again = len(html) >= 100 and first[html] != i
        expected[(i, len(html), hashlib.sha256(html).hexdigest(), "revisit" if again else "response", first[html] if again else None)] += 1
    assert Counter(map(tuple, jobs.archive_pages(spark, folder).collect())) == expected


def test_packing_places_every_token_once(spark, folder, documents):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, total = Counter(), 0
    for i, text, *_ in documents:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        total += len(ids)
        start = 0
        for k, length in enumerate([len(ids) % 1024 or 1024] + [1024] * ((len(ids) - 1) // 1024)):
            pieces[(i, k, start, length, zlib.crc32(ids[start : start + length].tobytes()))] += 1
            start += length
    rows = jobs.pack_documents(spark, folder).collect()
    assert Counter(tuple(r)[:5] for r in rows) == pieces
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= math.ceil(total / 1024) * 1.01 + 1


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.findall("[0-9]", m[0])]
            luhn = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False, "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]:
                yield f"{kind}:{m.start()}:{m.end()}"


def test_personal_data_matches_the_plain_patterns(spark, folder, documents):
    expected = Counter()
    for i, text, *_ in documents:
        spans = list(plain_spans(text or ""))
        expected[(i, *(sum(s.startswith(k) for s in spans) for k in PATTERNS), hashlib.sha256(",".join(spans).encode()).hexdigest())] += 1
    rows = jobs.personal_data_spans(spark, folder).collect()
    assert Counter(tuple(r)[:6] for r in rows) == expected
    assert any("context" in r.spans for r in rows)


def test_repeated_passages_match_a_dictionary_of_windows(spark, folder, documents):
    first = {}
    split = [(i, WORDS.findall(text or "")) for i, text, *_ in documents]
    for i, words in split:
        for k in range(len(words) - 49):
            w = tuple(words[k : k + 50])
            first[w] = min(i, first.get(w, i))
    expected = Counter()
    for i, words in split:
        gone = {j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for j in range(k, k + 50)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        expected[(i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())] += 1
    assert any(n for _, _, n, _ in expected)
    assert Counter(map(tuple, jobs.repeated_passages_removed(spark, folder).collect())) == expected


def test_quality_counts_match_plain_counts(spark, folder, documents):
    expected = Counter()
    for i, text, *_ in documents:
        text = text or ""
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        n = Counter(windows)
        repeats = len({j for k, w in enumerate(windows) if n[w] > 1 for j in range(k, k + 8)})
        failed = len(words) < 20 or 100 * repeats > 30 * len(words)
        expected[(i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeats, failed)] += 1
    rows = jobs.compression_quality(spark, folder).collect()
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(tuple(r[c] for c in names) for r in rows) == expected
    assert not any(r.kept and r.base_failed for r in rows)
    assert sum(r.kept for r in rows) > 0.9 * sum(not r.base_failed for r in rows)


def test_near_copies_match_all_pairs(spark, folder, documents):
    def bag(text):
        words = (text or "").split()
        n = min(5, len(words))
        return Counter(tuple(words[k : k + n]) for k in range(len(words) - n + 1)) if words else Counter()

    texts = {}
    for i, text, *_ in documents:
        texts[text] = min(i, texts.get(text, i))
    bags = [(i, bag(t)) for t, i in texts.items()]
    group = {i: i for i, _ in bags}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    by_run = defaultdict(list)
    for k, (_, b) in enumerate(bags):
        for run in b:
            by_run[run].append(k)
    for i, j in {(i, j) for ks in by_run.values() for i in ks for j in ks if i < j}:
        (a, x), (b, y) = bags[i], bags[j]
        if (x & y).total() >= 0.8 * (x | y).total():
            lo, hi = sorted((root(a), root(b)))
            group[hi] = lo
    expected = {i: root(texts[text]) if (text or "").split() else i for i, text, *_ in documents}
    assert {r.doc_id: r.group_id for r in jobs.near_copy_groups(spark, folder).collect()} == expected


def test_similar_lines_match_a_plain_scan(spark, folder, documents):
    lines, gone = [], set()
    by_word = defaultdict(set)
    for i, text in sorted({(i, t) for i, t, *_ in documents if t is not None}):
        for k, line in enumerate(text.split("\n")):
            words = frozenset(line.split(" ")) - {""}
            if words:
                rare = Counter(n for w in words for n in by_word[w])
                if any(5 * both >= 4 * len(words | lines[n]) for n, both in rare.items()):
                    gone.add((i, text, k))
                for w in words:
                    by_word[w].add(len(lines))
                lines.append(words)
    expected = Counter()
    for i, text, *_ in documents:
        left = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if (i, text, k) not in gone)
        expected[(i, left)] += 1
    assert gone
    assert Counter((r.doc_id, r.text) for r in jobs.similar_lines_removed(spark, folder).collect()) == expected


def test_mix_meets_its_targets(spark, folder, documents):
    rows = jobs.mix_sources(spark, folder).collect()
    source = {i: s for i, _, _, s in documents}
    assert len(rows) == len(documents)
    assert all(r["size"] == n for r, n in ((r, r["size"]) for r in rows)) and sum(r["size"] for r in rows) == sum(len(WORDS.findall(t or "")) for _, t, *_ in documents)
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        assert r.taken <= 2 * r["size"]
        s = source[r.doc_id]
        taken[s] += r.taken
        size[s] += r["size"]
        target[s] = r.target
    names = sorted(size, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    free, expected = set(names), {}
    while True:
        rest = 1.5 * sum(size.values()) - sum(expected.values())
        level = rest / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > 2 * size[s]}
        if not over:
            break
        expected |= {s: 2 * size[s] for s in over}
        free -= over
    expected |= {s: weight[s] * level for s in free}
    for s in names:
        assert math.isclose(target[s], expected[s], rel_tol=1e-9)
        assert abs(taken[s] - target[s]) <= 0.02 * target[s] + 10
    assert Counter(map(tuple, jobs.mix_sources(spark, folder).collect())) == Counter(map(tuple, rows))


def test_languages_of_held_out_documents(spark, folder, documents):
    lang = {i: x for i, _, x, _ in documents}
    text = {i: t for i, t, *_ in documents}
    rows = jobs.identify_languages(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, text[r.doc_id] or ""))) for r in rows)
    held = [r for r in rows if r.held_out and lang[r.doc_id] and r.lang_pred != "und"]
    assert sum(r.lang_pred == lang[r.doc_id] for r in held) >= 0.97 * len(held)
