"""Source mixing, source divergence and importance resampling against brute force, odd inputs included.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from lanerates.llm import crc_words, importance_sampling, mixing, packed_terms, source_divergence
from lanerates.llm.hashing import delimited

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
# Other columns are named like some that the operators use or return.
SCHEMA = "doc_id long, text string, lang string, source string, size int, rank string, part string, number string, value string, weight string, score string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéß日", k=draw.choice([1, 3, 7, 8, 9, 15, 16, 17, 33]))) for _ in range(60)]
    made = [(None, "en", "a"), ("", "en", "a"), (" \n\t ", None, None), ("One2three  ONE\x00two", "en", None), ("x" * 5000 + " y" * 4000, "en", "b"), ("12 34 5", "xx", "lone")]
    for _ in range(150):
        made.append((draw.choice([" ", "\n", ", "]).join(draw.choices(words, k=draw.randint(1, 120))), draw.choice(["en", "en", "de"]), draw.choice(["a", "a", "a", "b", "c", None])))
    made += made[10:20]
    return [(k, *row) for k, row in enumerate(made)] + [(7, *made[7])]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*r, 1, *["x"] * 6) for r in rows], SCHEMA)


def shared_by_hand(sizes):
    """Targets of sources weighing 5, 2, 1 and so on, found by sharing the excess again and again."""
    weights, capped = [(5, 2, 1)[k % 3] for k in range(len(sizes))], set()
    while True:
        left = sum(sizes) - sum(3 * sizes[k] for k in capped)
        free = sum(w for k, w in enumerate(weights) if k not in capped)
        share = {k: left * w / free for k, w in enumerate(weights) if k not in capped}
        over = {k for k, s in share.items() if s > 3 * sizes[k]}
        if not over:
            return [share.get(k, 3.0 * size) for k, size in enumerate(sizes)]
        capped |= over


def test_mix_takes_what_each_source_should_give(spark, documents, rows):
    for sizes in ([0, 1, 10, 1000, 5, 10**6, 7, 300, 300], [10**6, 1, 1, 1], [4]):
        table = spark.createDataFrame([(f"s{k}", size) for k, size in enumerate(sizes)], "source string, size long")
        got = {r.source: r.target for r in mixing.source_targets(table).collect()}
        assert [got[f"s{k}"] for k in range(len(sizes))] == pytest.approx(shared_by_hand(sizes), rel=1e-9)

    taken = mixing.taken_words(documents, block_words=50).collect()
    assert sorted(r.doc_id for r in taken) == sorted(r[0] for r in rows)
    words = Counter()
    for doc_id, text, _, source in rows:
        words[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    by_source = defaultdict(list)
    for r in taken:
        by_source[r.source_size].append(r)
        assert 0 <= r.taken <= 3 * r.size
    assert sorted(by_source) == sorted(words.values())
    for found in by_source.values():
        assert sum(r.taken for r in found) == round(found[0].target)
    assert Counter(map(tuple, taken)) == Counter(map(tuple, mixing.taken_words(documents, block_words=50).collect()))


def test_mix_is_even_and_each_block_full(spark, documents):
    pieces = sorted(mixing.mix(documents, block_words=50).collect(), key=lambda r: (r.slot, r.place))
    slots = defaultdict(list)
    for piece in pieces:
        slots[piece.slot].append(piece)
    assert sorted(slots) == list(range(len(slots)))
    sources = [found[0].source for _, found in sorted(slots.items())]
    assert all(len({p.source for p in found}) == 1 and sum(p.words for p in found) <= 50 for found in slots.values())
    share = Counter(sources)
    for end in range(20, len(sources), 20):
        part = Counter(sources[:end])
        assert all(abs(part[s] - end * share[s] / len(sources)) <= 5 for s in share)


def test_radix_order_is_stable():
    draw = np.random.default_rng(1)
    low, high = draw.integers(0, 3, 500, dtype=np.uint64) << np.uint64(40), draw.integers(0, 4, 500).astype(np.uint32)
    assert packed_terms.radix_order([low, high]).tolist() == np.lexsort((np.arange(500), low, high)).tolist()


def test_divergence_equals_brute_force(documents, rows):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    want = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 10]
        sources = [s for found, s in counts if found == lang]

        def shares(held):
            total = sum(held[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (held[t] + 2) // total for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum((p[s][t] - p[o][t])**2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((-((p[s][t] - q[t])**2 // (p[s][t] + q[t])), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t])[:10]
            want += [(lang, s, part, item.decode(), -value, k + 1) for part, found in (("pair", pairs), ("term", terms)) for k, (value, item) in enumerate(found)]
    got = [tuple(r) for r in source_divergence.audit(documents).collect()]
    assert any(len(item.encode()) > 16 for _, _, part, item, _, _ in got if part == "term")
    assert Counter(got) == Counter(want)


def test_joined_checksums_equal_those_of_the_text():
    texts = ["a bb  CCC", "", "é" * 200 + " tail 1", "one"]
    found = {}
    for first, counts, runs in crc_words.word_runs(pa.array([t + "\n" for t in texts]), 3):
        for row, crc in (pair for run in runs for pair in zip(*run)):
            found.setdefault(first + int(row), []).append(int(crc))
    for k, text in enumerate(texts):
        words = text.translate(LOWER).split()
        want = [crc32(" ".join(words[i:i + n]).encode()) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        assert found.get(k, []) == want


def test_resampling_equals_brute_force(spark, documents, rows):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    target = [rows[40][1], rows[41][1], None]
    corpus, wanted = Counter(), Counter()
    for row in rows:
        corpus.update(features(row[1])[1])
    for text in target:
        wanted.update(features(text)[1])
    scored = []
    for doc_id, text, *_ in rows:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (wanted.total() + 10_000)))) for b in found)
        noise = (int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scored.append((doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise)))))
    able = sorted((-r[4], r[0]) for r in scored if r[1] >= 20)
    got = importance_sampling.resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), percent=20).collect()
    assert Counter(tuple(r)[:5] for r in got) == Counter(scored)
    drawn = sorted((r.rank, -r.score, r.doc_id) for r in got if r.rank)
    assert drawn == [(k + 1, *pair) for k, pair in enumerate(able[:20 * len(able) // 100])]


def test_empty_tables(documents):
    none = documents.limit(0)
    assert mixing.taken_words(none).count() == mixing.mix(none).count() == source_divergence.audit(none).count() == 0
    assert importance_sampling.resample(none, none).count() == 0
    assert none.select(delimited("text")).count() == 0
