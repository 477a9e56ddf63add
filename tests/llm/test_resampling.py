"""Resampling against a plain count over all words."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from crashlens.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def runs(text, longest):
    words = WORD.findall(lower(text))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, least_words, longest, buckets, seed=2024):
    def counts(texts):
        return Counter(zlib.crc32(r.encode()) % buckets for text in texts for r in runs(text, longest))

    s, t = counts(text for _, text in docs), counts(target)
    total_s, total_t = sum(s.values()), sum(t.values())
    rows, order = {}, []
    for doc_id, text in docs:
        gains = [
            math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets))))
            for b in (zlib.crc32(r.encode()) % buckets for r in runs(text, longest))
        ]
        weight = sum(gains) // len(gains) if gains else 0
        share = (int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(share)))
        rows[doc_id] = [len(gains), weight, score, None]
        if len(WORD.findall(lower(text))) >= least_words:
            order.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(order)[: percent * len(order) // 100], 1):
        rows[doc_id][3] = rank
    return {doc_id: tuple(row) for doc_id, row in rows.items()}


def made_up_documents(number):
    made_up = random.Random(8)
    words = ["Ärger", "zoo", "a", "B2b", "x" * 60, "naïve", *(f"w{i}" for i in range(40))]
    texts = [None, "", " ,;", "one", "long" * 5000]
    texts += [made_up.choice(" -\n").join(made_up.choices(words, k=made_up.randint(1, 30))) for _ in range(number)]
    return list(enumerate(texts, -3))


@pytest.mark.parametrize("percent,longest,buckets", [(10, 1, 10_000), (35, 3, 50), (100, 2, 7)])
def test_resampling_matches_a_plain_count(spark, percent, longest, buckets):
    docs = made_up_documents(600)
    target = [text for _, text in docs[5:40]] + [None]
    rows = spark.createDataFrame([(i, text, i) for i, text in docs], "doc_id long, text string, score long").repartition(5)
    found = resampling.resample(
        rows, spark.createDataFrame([(t,) for t in target], "text string"),
        percent=percent, least_words=5, longest_run=longest, buckets=buckets,
    )
    got = {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in found.collect()}
    assert got == expected(docs, target, percent, 5, longest, buckets)


def test_equal_scores_go_to_the_smaller_id(spark):
    rows = spark.createDataFrame([(7, 1), (5, 1), (9, 1), (1, 2), (2, 0)], "id long, v long")
    assert [resampling.smallest_with(rows, "v", n) for n in range(7)] == [None, 0, 1, 1, 1, 2, None]
    assert [resampling.smallest_with(rows.where("v = 1"), "id", n) for n in (1, 2, 3)] == [5, 7, 9]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(docs, docs.select("text")).collect() == []
    one = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert [r.rank for r in resampling.resample(one, docs.select("text"), percent=100).collect()] == [1]
