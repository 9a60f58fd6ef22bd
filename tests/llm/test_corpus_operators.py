"""Corpus operators against brute force, round trips and held-out rows, odd inputs included.

All texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from lanerates.llm import (
    components,
    decontamination,
    license_scan,
    near_duplicates,
    quality_model,
    quality_rules,
    sentencepiece_codec,
    shards,
    token_files,
    toxicity,
    warc,
)
from lanerates.session import new_path

# Other columns of a documents table, named like columns that the operators use or return.
EXTRA = "score double, kept string, node int, size string, shard string, label string, component_id string, n_words string"
SCHEMA = f"doc_id long, text string, {EXTRA}"
SYLLABLES = ["ba", "ko", "ri", "ta", "mu", "ne", "so", "lu", "fi", "da"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


def documents(spark, texts):
    rows = [(k, text, 0.5, "x", 1, "x", "x", "x", "x", "x") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    base = prose(1, 120)
    return [None, "", " \n\t ", "one", base, base, base.replace(" ", "  ").upper(), base + " " + prose(2, 8), prose(3, 30_000),
            "x" * 50_000, "Ünï çödé 日本語 🎉 \x00 \x01", prose(4, 60) + "\nReleased under the\nMIT license!\n" + prose(5, 60)]


def test_near_duplicates_match_brute_force(spark, odd_texts):
    draw = random.Random(7)
    texts = list(odd_texts)
    for group in range(6):
        words = prose(100 + group, 80).split()
        for _ in range(6):
            copy = list(words)
            for _ in range(draw.randint(0, 6)):
                copy[draw.randrange(len(copy))] = prose(draw.randrange(10**6), 1)
            texts.append(" ".join(copy))
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(documents(spark, texts), shingle=2).collect()}
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [got[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert [got[k].component_id for k in range(len(texts))] == group
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_every_similar_pair_of_a_bucket_is_linked(spark):
    # Sets share 70 of 130 shingles (54%), but each of the last three nodes has 99 of 101 with an earlier one.
    sets = [[*range(70), *range(1000 * k, 1000 * k + 30)] for k in range(1, 61)]
    twins = {60: 11, 61: 32, 62: 53}
    sets += [[*sets[k][:-1], -k] for k in twins.values()]
    buckets = spark.createDataFrame([(5, k, len(sets), len(sets)) for k in range(len(sets))], "band long, node long, size long, central long")
    listed = spark.createDataFrame(list(enumerate(sets)), "node long, shingles array<long>")
    assert {r.node: r.root for r in near_duplicates._links(buckets, listed, 80).collect()} == twins


def test_grouping_few_documents_takes_few_tasks(spark):
    texts = [prose(300 + k % 10, 60) + " " + prose(400 + k, 2) for k in range(60)]
    partitions, context = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext
    spark.conf.set("spark.sql.shuffle.partitions", 50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    context.setJobGroup("few documents", "near-duplicate groups")
    try:
        groups = near_duplicates.near_duplicate_groups(documents(spark, texts), shingle=2).select("component_id").distinct().count()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("few documents") for stage in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info)
    assert groups == 10
    assert tasks < 1200


def test_signature_estimates_similarity():
    draw = np.random.default_rng(3)
    pool = draw.integers(0, 2**63, 500).astype(np.uint64)
    sets = np.concatenate([pool[:400], pool[100:500]])
    a, b = near_duplicates.super_min_hash(sets, np.array([0, 400, 800]))
    assert abs((a == b).mean() - 0.6) < 0.15
    small = near_duplicates.super_min_hash(pool[:3], np.array([0, 3]))
    assert (small != np.iinfo(np.uint64).max).all()


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(10, 60)]
    star = [(100, k) for k in range(101, 140)]
    links = spark.createDataFrame(chain + star, "a long, b long").repartition(7)
    got = {r.node: r.root for r in components.connected_components(links).collect()}
    assert got == {k: 10 for k in range(11, 61)} | {k: 100 for k in range(101, 140)}


def test_decontamination_marks_shared_windows(spark, odd_texts):
    item, short = prose(50, 20), "Five little words, as one"
    texts = [*odd_texts, prose(51, 40) + " " + item.upper() + " " + prose(52, 40), prose(53, 30) + " " + " ".join(item.split()[:12]),
             "see five little words as one here"]
    bench = spark.createDataFrame([("b", item), ("a", item), ("s", short), ("n", None), (None, item)], "item_id string, text string")
    got = {r.doc_id: r for r in decontamination.contamination(documents(spark, texts), bench).collect()}
    n = len(odd_texts)
    assert (got[n].n_hit, got[n]["items"], got[n].contaminated) == (20, ["a", "b"], True)
    assert (got[n + 1].n_hit, got[n + 1].contaminated) == (0, False)
    assert (got[n + 2].n_hit, got[n + 2]["items"], got[n + 2].n_words) == (5, ["s"], 7)
    assert all(got[k].n_hit == 0 for k in range(n)) and got[0].n_words == 0


def test_rules_match_a_plain_count(spark, odd_texts):
    texts = [*odd_texts, "a b c d e f g a b c d e x y z a b c d e", "same line\nother\nsame line\n\n", "5 $ & 6 < 7 | # %", "w " * 40]
    trusted = spark.createDataFrame([(4,), (4,), (8,)], "doc_id long")
    got = {r.doc_id: r for r in quality_rules.judge(documents(spark, texts), trusted).collect()}
    for k, text in enumerate(texts):
        words = [w for w in __import__("re").findall(r"[^\x20\x09-\x0D]+", text or "")]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
        want = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert (got[k].n_words, got[k].word_chars, got[k].n_symbols, got[k].n_dup_lines, got[k].n_repeat_words) == want
        assert got[k].base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (got[k].base_failed and got[k].kept)


def test_rules_without_trusted_documents_use_the_base_rules(spark):
    got = quality_rules.judge(documents(spark, [prose(1, 50), "short"]), spark.createDataFrame([], "doc_id long")).orderBy("doc_id").collect()
    assert [r.kept for r in got] == [True, False]


def test_license_notices_are_found_anywhere(spark, odd_texts):
    texts = [*odd_texts, *(f"{prose(60 + k, 3 * k)} {notice} {prose(80 + k, 5)}" for k, (_, notice) in enumerate(license_scan.NOTICES))]
    got = {(r.doc_id, r.license) for r in license_scan.scan(documents(spark, texts)).collect()}
    n = len(odd_texts)
    assert got == {(n - 1, "MIT"), *((n + k, name) for k, (name, _) in enumerate(license_scan.NOTICES))}


def test_notices_of_related_licenses_are_told_apart(spark):
    later = "under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    work = "This work is licensed under "
    texts = {later.format("General", "3"): "GPL-3.0-or-later", later.format("General", "1"): None, later.format("Library General", "2"): None,
             work + "the GNU General Public License, version 1": None, "Licensed under the Apache License, Version 1.1": None,
             work + "a Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
             work + "a Creative Commons Attribution-NonCommercial 2.5 International License": None}
    got = {(r.doc_id, r.license) for r in license_scan.scan(documents(spark, [f"{prose(9, 30)} {text} {prose(8, 30)}" for text in texts])).collect()}
    assert got == {(k, name) for k, name in enumerate(texts.values()) if name}


def test_everyday_mentions_and_tags_are_found(spark):
    texts = {"// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: MIT-0": "MIT-0", "SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0",
             "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0-or-later", "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
             "The code is licensed under the MIT License.": "MIT", "Licensed under the Apache License 2.0": "Apache-2.0", "It is released under GPLv3.": "GPL-3.0",
             "available under the terms of the MIT licence": "MIT", "distributed under the BSD 2-Clause License": "BSD-2-Clause", "under the LGPL v3": "LGPL-3.0",
             "He got his driving license under the old rules": None, "The MIT campus has a license": None}
    got = {(r.doc_id, r.license) for r in license_scan.scan(documents(spark, [f"{prose(7, 31)} {text} {prose(6, 30)}" for text in texts])).collect()}
    assert got == {(k, name) for k, name in enumerate(texts.values()) if name}


def test_scan_equals_plain_search_for_telling_phrases(spark):
    """Random mixtures of notices, cut notices and prose against a plain search; a notice of its telling phrase alone needs nothing else."""
    rng = random.Random(5)
    notices = [(name, text) for name, text in license_scan.NOTICES if text.startswith("[") and text.endswith("]")]
    texts = []
    for k in range(150):
        parts = [text.strip("[]").split() for _, text in rng.sample(notices, 3)]
        texts.append(" ".join(prose(k * 5 + j, rng.randrange(6)) + " " + " ".join(part[rng.randrange(2):]) for j, part in enumerate(parts)))

    def words(text):
        return [word for word in re.split(r"[\W_]+", text.lower()) if word]

    want = set()
    for k, text in enumerate(texts):
        inside, spans = words(text), []
        for name, notice in notices:
            phrase = words(notice)
            spans += [(at, at + len(phrase), name) for at in range(len(inside)) if inside[at:at + len(phrase)] == phrase]
        want |= {(k, name) for begin, end, name in spans
                 if not any(b <= begin and end <= e and (b, e) != (begin, end) for b, e, _ in spans)}
    assert {(r.doc_id, r.license) for r in license_scan.scan(documents(spark, texts), notices).collect()} == want


def test_common_licenses_are_known(spark):
    texts = {"ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice",
             "Unlicense": "This is free and unencumbered software released into the public domain.",
             "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999", "GPL-2.0": "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991",
             "BSD-2-Clause": "in the documentation and/or other materials provided with the distribution.\n\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"}
    got = {(r.doc_id, r.license) for r in license_scan.scan(documents(spark, list(texts.values()))).collect()}
    assert got == set(enumerate(texts))


def test_encoding_equals_the_library(spark, odd_texts):
    codec = sentencepiece_codec.PieceEncoder(sentencepiece_codec.default_model())
    texts = [*odd_texts, " a", "a ", "   two   gaps", "▁x▁▁y", " " * 37 + "\n", "aaaaaaaaaaaaaaa", "<s> </s> <0x41> 12,345"]
    got = {r.doc_id: r for r in sentencepiece_codec.encode_documents(documents(spark, texts), sentencepiece_codec.default_model()).collect()}
    for k, text in enumerate(texts):
        ids = [*codec.library.encode(text or ""), codec.end_id]
        assert got[k].ids == ids and got[k].decoded == codec.library.decode(ids)


def test_token_files_round_trip(spark, odd_texts):
    path, model = new_path(spark, "tokens"), token_files.default_tokenizer()
    token_files.write_token_files(documents(spark, odd_texts).repartition(3), path, model)
    plain, start = token_files.WordEncoder(model).tokenizer, 0
    got = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    for k, text in enumerate(odd_texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert np.frombuffer(got[k].ids, "<u4").tolist() == ids and got[k].start == start
        start += len(ids)
    one = token_files.read_token_files(spark, path, [4]).collect()
    assert [(r.doc_id, r.start, r.ids) for r in one] == [(4, got[4].start, got[4].ids)]


def test_shards_are_complete_shuffled_and_grow_in_place(spark, odd_texts):
    path, texts = new_path(spark, "shards"), [*odd_texts, *(prose(k, 20) for k in range(300))]
    shards.write_shards(documents(spark, texts), path, shards=4, bucket_bytes=4000)
    rows = spark.read.parquet(path).withColumn("grown", shards.shard_of("doc_id", 5)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts))) and all(r.text == texts[r.doc_id] for r in rows)
    for shard in range(4):
        own = sorted((r.slot, r.doc_id) for r in rows if r.shard == shard)
        assert [slot for slot, _ in own] == list(range(len(own)))
        assert [doc for _, doc in own] != sorted(doc for _, doc in own)
    assert all(r.grown in (r.shard, 4) for r in rows) and any(r.grown == 4 for r in rows)


def test_archives_round_trip(spark, odd_texts):
    rows = [(k, None if k == 3 else f"http://a.example/{k}\r\nX: y", text) for k, text in enumerate(odd_texts)]
    path = new_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, dt.datetime(2024, 1, 1))
    got = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(spark, path).collect()}
    last = {(text or ""): k for k, text in enumerate(odd_texts)}
    for k, text in enumerate(odd_texts):
        body, keeper = (text or "").encode(), last[text or ""]
        assert got[k].error is None and got[k].payload_bytes == len(body) and got[k].payload_digest == warc.payload_digest(body)
        assert (got[k].record_type, got[k].refers_to) == (("response", None) if k == keeper else ("revisit", f"urn:page:{keeper}"))
        assert k != keeper or bytes(got[k].payload) == body


def test_damaged_records_are_reported():
    good = warc.record_bytes("urn:page:1", "response", "http://a", "2024-01-01T00:00:00Z", b"hello", None)
    assert "error" not in warc.parse_record(good)
    assert "Content-Length" in warc.parse_record(good[:-5] + b"\r\n\r\n")["error"]
    assert "digest" in warc.parse_record(good.replace(b"hello", b"jello"))["error"]
    assert "missing header" in warc.parse_record(good.replace(b"WARC-Date", b"WARC-Data"))["error"]
    frame = zstandard.compress(good)
    assert [x if isinstance(x, bytes) else x[:13] for _, x in warc._frames(frame + frame[:-9])] == [good, "damaged frame"]


def labelled(spark, kind):
    texts = [prose(k, 60) + (kind(k) if k % 4 == 0 else "") for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 4 != 0), int(k % 4 == 0)) for k in range(600)], "doc_id long, quality int, toxic int")
    return documents(spark, [*texts, None, ""]), labels


def test_toxicity_on_held_out_rows(spark):
    # A made-up insult, in several forms.
    docs, labels = labelled(spark, lambda k: f" you zorgwit{prose(k, 1)}.")
    got = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    held = [k for k in range(600) if zlib.crc32(str(k).encode()) % 5 == 0]
    assert len(got) == 602 and np.mean([(got[k] >= 0.5) == (k % 4 == 0) for k in held]) > 0.97 and got[601] < 0.5


def test_quality_on_held_out_rows(spark):
    docs, labels = labelled(spark, lambda k: " | ".join(prose(k, 60).split()))
    got = {r.doc_id: r.score for r in quality_model.measured(docs, quality_model.train(docs, labels)).collect()}
    held = [k for k in range(600) if zlib.crc32(str(k).encode()) % 3 == 1]
    assert len(got) == 602 and np.mean([(got[k] >= 0.5) == (k % 4 != 0) for k in held]) > 0.97


def test_one_class_and_no_labels_give_constant_scores(spark):
    text, docs = pa.array(["a b\n", "\n"]), documents(spark, ["a b", "", "c"])
    labels = spark.createDataFrame([(k, 1) for k in range(3)], "doc_id long, toxic int")
    assert (toxicity.train(docs, labels).scores(text) > 0.5).all()
    assert (toxicity.train(docs, labels.where("false")).scores(text) < 0.5).all()
    assert (quality_model.fit(np.zeros((0, 12)), np.array([])).scores(np.zeros((2, 12))) > 0.5).all()


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([], "item_id long, text string")
    tokens, sharded, archives = (new_path(spark, name) for name in ("tokens", "shards", "archives"))
    token_files.write_token_files(none, tokens, token_files.default_tokenizer())
    warc.write_archives(none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.col("text").alias("html")), archives, dt.datetime(2024, 1, 1))
    shards.write_shards(none, sharded)
    for result in (near_duplicates.near_duplicate_groups(none), decontamination.contamination(none, bench),
                   quality_rules.judge(none, labels.select("doc_id")), license_scan.scan(none), toxicity.score(none, toxicity.train(none, labels)),
                   quality_model.measured(none, quality_model.train(none, labels)),
                   sentencepiece_codec.encode_documents(none, sentencepiece_codec.default_model()),
                   token_files.read_token_files(spark, tokens), warc.read_archives(spark, archives)):
        assert result.count() == 0
