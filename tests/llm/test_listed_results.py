"""The corpus jobs that run on a folder of tables, every column compared with a plain computation.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import tempfile
from collections import Counter
from zlib import crc32

import pytest
import sentencepiece
import tokenizers

from lanerates.llm import decontamination, near_duplicates, quality_rules, sentencepiece_codec, shards, token_files, warc

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SYLLABLES = ["ba", "ko", "ri", "ta", "mu", "ne", "so", "lu"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


ITEMS = {3: prose(90, 20), 20: "Short Ünit", 100: prose(91, 13), 101: None, 102: "", 103: prose(92, 40)}
LONG = prose(1, 100)
TEXTS = [None, "", " \n\t ", "one", LONG, LONG, LONG.upper(), LONG + " " + prose(2, 9), prose(3, 20_000), "日本語 🎉 \x01 Ünï",
         prose(4, 30) + " " + ITEMS[3] + "; " + ITEMS[100].upper(), "a short  ünit? no: a SHORT-Ünit", prose(5, 900) + " " + ITEMS[100],
         "\n".join(["# same line", "same * line", "# same line", ""] * 3), " ".join([prose(6, 7)] * 5), "a b", "b a", "a b"]
#: Ids are not in order of their rows, and some lie far apart.
DOCUMENTS = {(k * 7) % 19 + (10**10 if k % 5 == 0 else 0): text for k, text in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="tables-")
    tables = {"documents": ([(k, t, "en", "web") for k, t in DOCUMENTS.items()], "doc_id long, text string, lang string, source string"),
              "benchmark": (list(ITEMS.items()), "item_id long, text string"),
              "pages": ([(k, "http://a.example/", t) for k, t in DOCUMENTS.items()], "page_id long, url string, html string"),
              "labels": ([(k, 1, 0) for k in list(DOCUMENTS)[4:9]], "doc_id long, quality int, toxic int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def listed(df, *columns):
    rows = [tuple(row) for row in df.select(*columns).collect()]
    assert len(rows) == len(DOCUMENTS)
    return {row[0]: row[1:] for row in rows}


def test_archived_pages(spark, folder):
    contents = {k: (t or "").encode() for k, t in DOCUMENTS.items()}
    want = {}
    for page, content in contents.items():
        first = max(k for k, other in contents.items() if other == content)
        digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
        want[page] = (len(content), digest, "response" if page == first else "revisit", None if page == first else first)
    assert listed(warc.archive_pages(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == want


def test_near_duplicate_groups(spark, folder):
    sets = {}
    for doc, text in DOCUMENTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc] = {tuple(words[k:k + 2]) for k in range(max(1, len(words) - 1))} if words else set()
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    want = {doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in sets}
    assert listed(near_duplicates.group_documents(spark, folder), "doc_id", "n_shingles", "component_id", "kept") == want


def test_benchmark_overlap(spark, folder):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = {}
    for item, text in ITEMS.items():
        words = split(text)
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(item)
    want = {}
    for doc, text in DOCUMENTS.items():
        words, hit, items = split(text), set(), set()
        for size in {len(window) for window in windows}:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k:k + size])):
                    hit |= set(range(k, k + size))
                    items |= found
        joined = ",".join(sorted(map(str, items)))
        want[doc] = (len(words), len(hit), len(items), hashlib.sha256(joined.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words))
    assert {row[2] for row in want.values()} >= {0, 1, 2} and {row[1] > 0 and not row[4] for row in want.values()} == {True, False}
    found = decontamination.benchmark_overlap(spark, folder)
    assert listed(found, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_token_files(spark, folder):
    library = tokenizers.Tokenizer.from_file(token_files.default_tokenizer())
    want, start = {}, 0
    for doc in sorted(DOCUMENTS):
        ids = [*library.encode(DOCUMENTS[doc] or "", add_special_tokens=False).ids, 1]
        want[doc] = (start, len(ids), crc32(b"".join(k.to_bytes(4, "little") for k in ids)))
        start += len(ids)
    assert listed(token_files.tokenize_documents(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == want


def test_shards(spark, folder):
    columns = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    rows = listed(shards.shard_documents(spark, folder), *columns)
    slots = {}
    for doc, (size, checksum, law, shard, slot, grown) in rows.items():
        content = (DOCUMENTS[doc] or "").encode()
        assert (size, checksum, law) == (len(content) + 1, crc32(content), "key")
        assert 0 <= shard < 16 and grown in (shard, 16)
        slots.setdefault(shard, []).append(slot)
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())


def test_sentencepiece_digests(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_file=sentencepiece_codec.default_model())
    want = {}
    for doc, text in DOCUMENTS.items():
        ids = library.encode(text or "", add_eos=True)
        want[doc] = (len(ids), *(hashlib.sha256(s.encode()).hexdigest() for s in (" ".join(map(str, ids)), library.decode(ids))))
    assert listed(sentencepiece_codec.encode_corpus(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_rule_measures(spark, folder):
    want = {}
    for doc, text in DOCUMENTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if seen[window] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want[doc] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                     len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    found = listed(quality_rules.judge_documents(spark, folder), *columns)
    assert {doc: row[:-1] for doc, row in found.items()} == want
    assert not any(row[-1] for row in found.values() if row[-2])
