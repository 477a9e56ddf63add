"""The text operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import chat, decontamination, jaccard, language_model, licences, packing, pseudonyms, sharding
from crashlens.llm import toxicity, vectors

RANDOM = random.Random(4)
VOCABULARY = ["".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(2, 7))) for _ in range(400)]


def made_up_texts(number: int) -> list[str | None]:
    """Made-up texts with copies, near copies, shared passages, nulls and very short ones."""
    texts: list[str | None] = [None, "", "  \n", "one", "One two", "one two", "é <| ñ 3"]
    while len(texts) < number:
        words = RANDOM.choices(VOCABULARY, k=RANDOM.choice([4, 9, 40, 150, 600]))
        texts.append(" ".join(words))
        for _ in range(RANDOM.choice([0, 0, 1, 4])):
            changed = list(words)
            for _ in range(RANDOM.randint(0, max(1, len(words) // 40))):
                changed[RANDOM.randrange(len(changed))] = RANDOM.choice(VOCABULARY)
            texts.append(" ".join(changed))
    return texts


TEXTS = made_up_texts(250)


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names clash with those that operators use inside."""
    rows = [(i, text, None, i % 3) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, size int").repartition(3)


def components(ids, linked) -> dict:
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in linked:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_packing_covers_every_token_once(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, packing.TOKENIZER_FILE))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, folder).collect():
        pieces[row.doc_id].append((row.start, np.frombuffer(row.token_ids, "<u4").tolist()))
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(TEXTS):
        ids = list(itertools.chain.from_iterable(p for _, p in sorted(pieces[i])))
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert packing.pack_documents(docs.limit(0), folder).count() == 0


def test_jaccard_components_match_brute_force(docs):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}
    linked = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    expected = components(sets, linked)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), expected[i]) for i in sets}
    assert jaccard.similar_documents(docs.limit(0)).count() == 0


def test_vectors_link_like_all_pairs(spark):
    numbers = np.random.default_rng(1)
    base = numbers.normal(size=(2500, 32))
    near = base[:300] + 0.04 * numbers.normal(size=(300, 32))
    # A dense topic, spread over few directions, which several cells share.
    topic = 4 * base[0] + numbers.normal(size=(1500, 3)) @ (2 * base[1:4])
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near, base[:5], 3 * base[5:9], topic]))]
    odd = [(9001, None), (9002, []), (9003, [0.0] * 32), (9004, [None] + [1.0] * 31), (9005, [float("nan")] * 32)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(unit @ unit.T >= 0.95, 1))
    links = np.bincount(np.concatenate([a, b]), minlength=len(rows))
    expected = components([i for i, _ in rows + odd], zip(a.tolist(), b.tolist()))
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(frame).collect()}
    assert got == {i: (int(links[i]) if i < len(rows) else 0, expected[i]) for i in expected}
    assert vectors.near_vectors(frame.where("vec_id > 9000")).where("n_links > 0").count() == 0


def test_decontamination_finds_every_shared_passage(spark, docs):
    words = (TEXTS[next(i for i, t in enumerate(TEXTS) if len((t or "").split()) > 100)] or "").split()
    items = [(1, " ".join(words[10:23])), (2, " ".join(words[30:42] + ["zz"])), (3, " ".join(words[50:54])), (4, None)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    hits = {r.doc_id: r for r in decontamination.benchmark_overlap(docs, bench).collect()}
    assert len(hits) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        own = " " + " ".join(re.findall(r"[0-9a-z\u0080-￿]+", (text or "").lower())) + " "
        assert hits[i]["items"] == [str(k) for k, t in items if t and f" {t} " in own]


def test_pseudonyms_keep_formats_and_links():
    replace = pseudonyms.Pseudonymizer(b"made up for the test")
    # Made up for the test: addresses, numbers and dates of nobody.
    text = "ann.b@mail.example.com 4491382641088554 148.50.187.54 +1 (643) 555-5742 1987-03-12 12/31/1999"
    new = replace(text)
    assert new == replace(text) and len(new) == len(text)
    assert not set(new.split()) & (set(text.split()) - {"+1"})
    card = new.split()[1]
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    kept = "1683436113538828 version 2.0.1, 999.1.2.3, 2021-02-30"
    assert replace(kept) == kept
    permute = pseudonyms.FeistelPermutation(b"key")
    images = [permute("label", x, 1000) for x in range(1000)]
    assert sorted(images) == list(range(1000)) and all(x != y for x, y in enumerate(images))


def test_phone_numbers_of_many_countries_are_replaced():
    replace = pseudonyms.Pseudonymizer(b"made up for the test")
    # Made up for the test: phone numbers of nobody, and other values right behind them.
    phones = ["+49 30 1234567", "+33 1 23 45 67 89", "+44 20 7946 0958", "+49 (0)30 123456-78", "+55 (11) 91234-5678",
              "+7 495 123-45-67", "+32 2.123.45.67", "+4930123456"]
    for phone in phones:
        new = replace(f"call {phone}, or write")[5:-10]
        assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", phone)
        assert new[:2] == phone[:2] and sum(a != b for a, b in zip(new, phone)) > 3
    for other in ["1987-03-12", "148.50.187.54", "4491 3826 4108 8554", "(643) 555-5742", "+33 1 23 45 67 89"]:
        assert replace(f"+49 30 1234567 {other}") == f"{replace('+49 30 1234567')} {replace(other)}"
    kept = "+12 345, +0.12345678, 2 + 2 = 4"
    assert replace(kept) == kept


def test_ways_of_writing_a_value_stay_linked():
    replace = pseudonyms.Pseudonymizer(b"made up for the test")
    # Made up for the test: dates and phone numbers of nobody.
    for year, month, day in [(1999, 12, 31), (1987, 3, 12), (2004, 2, 29), (1950, 7, 13)]:
        new = replace(f"{year}-{month:02d}-{day:02d}").split("-")
        assert replace(f"{day:02d}.{month:02d}.{year}").split(".") == new[::-1]
        assert replace(f"{year}/{month:02d}/{day:02d}").split("/") == new
        if day > 12:
            assert replace(f"{month:02d}/{day:02d}/{year}").split("/") == [*new[1:], new[0]]
    for ways in [["+49 30 1234567", "+49301234567", "+49-30-123-4567", "+49 (0)30 1234567"],
                 ["+1 (643) 555-5742", "+16435555742", "+1 643 555 5742"], ["+353 1 234 5678", "+35312345678"]]:
        assert len({re.sub(r"\D", "", replace(way).replace("(0)", "")) for way in ways}) == 1
        assert replace(ways[0]) != ways[0]


def test_chat_round_trip_over_layouts(spark):
    # Made up for the test: chats in several layouts, some with the template's own marks.
    records = [
        ('{"messages":[{"role":"user","content":"a <| b <\\\\| c"},{"role":"assistant","content":null}],"id":3}', 2),
        ('{"instruction":"<|im_end|>","input":null,"output":"y"}', 2),
        ('{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"z\\n"}]}', 2),
        ('{"other":1}', 0),
        (None, 0),
    ]
    frame = spark.createDataFrame(records, "json string, turns_held int").withColumn("record", F.parse_json("json"))
    turns = chat.canonical_turns(frame)
    back = chat.turns_of_text(chat.formatted_text(chat.chat_segments(F.col("turns"))))
    for row in turns.select("turns_held", "turns", back.alias("back")).collect():
        assert row.turns == row.back and len(row.turns) == row.turns_held


def test_chat_records_with_fields_of_several_layouts(spark):
    # Made up for the test: records that hold more known fields than one layout has.
    records = [
        ('{"instruction":"a","input":"b","output":"c","text":"a b c"}', ["a\nb", "c"]),
        ('{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"r"}],"prompt":"q"}', ["q", "r"]),
        ('{"messages":[{"role":"user","content":"q"}],"prompt":"x","completion":"y"}', ["q"]),
        ('{"prompt":"p","completion":null,"response":"r"}', ["p", "r"]),
        ('{"instruction":null,"input":null,"output":null,"role":null,"text":"t"}', ["t"]),
        ('{"prompt":"p","text":"t"}', []),
    ]
    frame = spark.createDataFrame(records, "json string, texts array<string>").withColumn("record", F.parse_json("json"))
    for row in chat.canonical_turns(frame).collect():
        assert [turn.text for turn in row.turns] == row.texts


def test_shards_are_gapless_and_even(docs):
    rows = sharding.hilbert_shards(docs, ["size", "key"], shards=7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    slots, sizes = defaultdict(list), defaultdict(int)
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r.size for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    order = np.argsort(sharding.hilbert_index(cells, 3))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_licence_notices_are_found_with_their_spans(spark):
    texts = ["é x\nReleased under the MIT License. y", "the licence of mit", None, "licensed UNDER the apache license version 2.0"]
    found = licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: (r.licence, texts[r.doc_id].encode()[r.start : r.start + r.bytes].decode()) for r in found}
    assert spans == {0: ("MIT", "Released under the MIT License"), 3: ("Apache-2.0", texts[3])}


def test_licence_families_and_whole_texts_are_told_apart():
    def found(text):
        scan = next(licences.scan_words(licences.pa.array([text]), licences.LETTER_OR_DIGIT))
        matches = licences.NoticeIndex(licences.NOTICES).find(scan.hashes, licences.LEAST_COVERAGE)
        return [(name, first, len(scan.hashes) - end) for name, _, first, end in matches]

    for licence, texts in licences.NOTICES.items():
        for text in texts:
            assert found(text) == [(licence, 0, 0)]
    for other in ["Licensed under the Apache License, Version 1.1.", "Licensed under the terms of the city.",
                  "under a licence for CC BY 4.0, by 5.0"]:
        assert found(other) == []
    for text, licence in [
        ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"),
        ("// SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"),
        ("you can modify it under the terms of the GNU General Public License version 2 as published by the Free Software"
         " Foundation.", "GPL-2.0"),
        ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc.", "GPL-3.0"),
    ]:
        assert [m[0] for m in found(text)] == [licence]
    lesser = "the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of"
    assert [m[0] for m in found(f"under the terms of {lesser} the License, or (at your option) any later version.")] == ["LGPL-2.1"]


def test_language_model_probabilities_add_up_and_beat_single_words(spark):
    # Made up: every word is followed by its successor most of the time.
    words = [f"w{i}" for i in range(20)]
    texts = []
    for i in range(400):
        at, text = i % 20, []
        for _ in range(60):
            text.append(words[at])
            at = (at + 1) % 20 if RANDOM.random() < 0.9 else RANDOM.randrange(20)
        texts.append((i, " ".join(text)))
    docs = spark.createDataFrame([*texts, (400, None)], "doc_id long, text string")
    rows = language_model.score_documents(docs, F.col("doc_id") % 5 != 0).where("NOT learned").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id == 400} == {1}
    model = language_model.LogBilinearModel(np.array([0.5, 0.3, 0.2]))
    model.parameters["predicted"] += np.arange(48).reshape(3, 16) / 100
    # The third token of the second text can be any class; its chances must add up.
    last = [model.log_probabilities(np.array([0, 1, 2, 0, c]), np.array([2, 3]))[-1] for c in range(3)]
    assert np.isclose(np.exp(last).sum(), 1)


def test_language_model_slopes_follow_the_contexts():
    random = np.random.default_rng(1)
    model = language_model.LogBilinearModel(np.ones(5), size=3)
    classes, counts = random.integers(0, 5, 2500), np.array([1, 1300, 2, 1197])
    for batch in model.batches(classes, counts):
        pull = random.normal(size=(len(batch.classes) - batch.first, 3)).astype(np.float32)
        received = batch.spread(pull, model.parameters["position"])
        # The contexts are linear in the vectors, so both ways of adding up must agree.
        vectors = model.parameters["context"][batch.classes]
        near, far = model.contexts(batch)
        guess = near * model.parameters["position"][0] + (far * model.parameters["position"][1])[batch.blocks]
        assert np.isclose((guess * pull).sum(), (received * vectors).sum(), rtol=1e-3, atol=1e-2)


def test_language_model_learns_from_context_whatever_the_partitions(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    scores = []
    for parts in (1, 32):
        scored = language_model.score_documents(table.repartition(parts), F.col("doc_id") % 10 != 0)
        scores.append(scored.where("NOT learned").agg(F.sum("base_score"), F.sum("score")).first())
    (base, one), (_, many) = scores
    assert one > 0.95 * base  # logarithms are negative
    assert abs(one - many) < 0.01 * abs(one)


def test_severity_orders_grades_on_held_out_documents(spark):
    # Made up: the more of the first ten words a text has, the higher its grade.
    rows = []
    for i in range(1500):
        grade = i % 3
        text = RANDOM.choices(VOCABULARY[50:], k=40) + RANDOM.choices(VOCABULARY[:10], k=3 * grade)
        rows.append((i, " ".join(text), grade))
    frame = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = toxicity.fit_severity(frame, frame.where("doc_id % 5 <> 0"), "grade")
    scored = toxicity.expected_severity(frame.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([round(r.severity) == r.grade for r in scored]) > 0.9
    odd = spark.createDataFrame([(1, None), (2, "")], "severity long, text string")
    assert [r[2] for r in toxicity.expected_severity(odd, model, output="found").collect()] == [0.0, 0.0]
