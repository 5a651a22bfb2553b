"""Corpus operators on small rows, against plain versions of the same task.

All texts, credentials and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sumario.llm import (exact_topk, length_buckets, licences, nearest, ngram_join, passages, quality, secrets,
                         sharding, source_mix)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, copy string"
VECTORS = "vec_id bigint, embedding array<float>, label int"


def _words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Texts with copies, near copies, a shared passage and odd rows."""
    rng = random.Random(1)
    passage, rows = _words(rng, 70), []
    for number in range(40):
        words = _words(rng, 120 if number == 5 else rng.randint(3, 300))
        if number % 8 == 0:
            words[len(words) // 2:len(words) // 2] = passage
        rows.append(" ".join(words))
    near = rows[3].split() + _words(rng, 300)
    rows += [" ".join(near), " ".join(near[:150] + ["changed"] + near[151:]), " ".join(near[:-5]), rows[5], rows[5]]
    rows += [None, "", " \n\t", "one", "ß漢字 🙂 word", "x" * 300_000, "long " * 40_000]
    out = [(i, text, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", 1, "clash")
           for i, text in enumerate(rows)]
    return out + [out[5], (None, "no id here", "en", "s1", 1, None), (None, None, None, None, None, None), (2, "other text", "en", "s0", 1, "")]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


def _vectors(rng, count):
    rows = [(i, [float(np.float32(x)) for x in rng.standard_normal(6)], 0) for i in range(count)]
    return rows + [(count, rows[1][1], 0), (count + 1, None, 0), (count + 2, [1.0, None] * 3, 0),
                   (count + 3, [float("nan")] * 6, 0), (count + 4, [0.0] * 6, 0), (count + 5, [float("inf")] * 6, 0)]


def test_exact_topk_equals_full_search(spark):
    rows = _vectors(np.random.default_rng(2), 300)
    got = exact_topk.exact_topk(spark.createDataFrame(rows, VECTORS), query_every=10, best=7).collect()
    whole = {i: np.floor(np.array(v) * 64).astype(int) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    want = {(q, rank, -score, i) for q in whole if q % 10 == 0 for rank, (score, i) in enumerate(
        sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7], 1)}
    assert {(r.query_id, r["rank"], r.score, r.vec_id) for r in got} == want


def test_nearest_neighbours_recall(spark):
    rows = _vectors(np.random.default_rng(3), 1500)
    got = nearest.nearest_neighbours(spark.createDataFrame(rows, VECTORS), query_every=20).collect()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    found = {(r.query_id, r.vec_id) for r in got}
    want = {(q, i) for q in unit if q % 20 == 0 for _, i in sorted((-(unit[q] @ v), i) for i, v in unit.items() if i != q)[:5]}
    assert len(found) == len(want) and len(found & want) >= 0.9 * len(want)
    assert all(abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-12 for r in got)


def test_searches_of_empty_tables(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert exact_topk.exact_topk(empty, 20).count() == nearest.nearest_neighbours(empty, 20).count() == 0


def test_secrets_are_those_of_a_full_search(spark):
    rows = [(1, 'password = "hunter2hunter2" API-KEY apikey:abcdefgh'), (2, "AKIA" + "A" * 16 + " " + "0f" * 20), (3, None),
            (4, "🙂 Token: 'abc' TOKEN=abcdefghijk"), (None, "secret=12345678"), (4, "ghp_" + "a1" * 20), (5, "")]
    got = secrets.secret_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    every = [(rule, re.compile(rule.pattern, rule.flags)) for rule in secrets.RULES]
    want = [(i, text, secrets.secrets_in(text or "", every)) for i, text in rows]
    assert sorted(map(repr, ((r.doc_id, r.text, [tuple(s) for s in r.secrets]) for r in got))) == sorted(map(repr, want))
    masked = {r.doc_id: r.text for r in secrets.redacted(spark.createDataFrame(rows[:1], "doc_id bigint, text string")).collect()}
    assert masked == {1: "[assign]\" API-KEY [assign]"}


def test_trigram_queries():
    assert secrets.trigram_query("(abcd|abxy)z+") == [[frozenset({"abc", "bcd"}), frozenset({"abx", "bxy"})]]
    assert secrets.trigram_query("[0-9a-f]{32,}") == []


def test_near_duplicates_equal_all_pairs(documents, texts):
    def grams(text: str) -> set:
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    different = {text or "" for _, text, *_ in texts}
    links = dict.fromkeys(different, 0)
    for a, b in combinations(different, 2):
        if (x := grams(a)) and (y := grams(b)) and len(x & y) >= 0.8 * len(x | y):
            links[a], links[b] = links[a] + 1, links[b] + 1
    assert sum(links.values()) >= 4
    found = ngram_join.near_duplicates(documents)
    by_text = documents.select(F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("copy"),
                               F.coalesce("text", F.lit("")).alias("text")).distinct()
    assert {r.text: r.links for r in found.join(by_text, "copy").collect()} == links
    kept = ngram_join.one_of_each_class(documents)
    assert kept.columns == documents.columns
    assert kept.count() == found.select("class_id").distinct().count() + found.where(
        "class_id is null").count() - found.where("class_id is null").limit(1).count() - _shared_ids(found)


def _shared_ids(found) -> int:
    """Classes of different texts that one doc_id names: each keeps its row."""
    heads = found.where("kept_id = class_id")
    return heads.select("class_id").distinct().count() - heads.count()


def test_repeated_passages_are_found_in_every_holder(documents):
    rows = passages.repeated_passages(documents).collect()
    tied = {r.doc_id for r in rows} | {r.other_doc_id for r in rows}
    assert {0, 8, 16, 24, 32, 5, 43, 44, 40, 41, 42} <= tied
    assert not tied & {1, 2, 4, 6, 7, 9}
    assert all(r.end_word - r.start_word >= 50 for r in rows)


def _tied_pages(spark, pages: list[list[str]]) -> list:
    rows = [(i, " ".join(words)) for i, words in enumerate(pages)]
    return passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()


def test_two_passages_with_other_words_between(spark):
    rng = random.Random(6)
    pages = []
    for gap in (20, 40, 70, 90) * 5:
        header, footer = _words(rng, 60), _words(rng, 60)
        pages += [header + _words(rng, gap) + footer for _ in range(2)]
    found = {}
    for r in _tied_pages(spark, pages):
        found.setdefault(r.doc_id // 2, []).append((r.start_word, r.end_word))
    for number, gap in enumerate((20, 40, 70, 90) * 5):
        (start, end), (later, last) = sorted(found[number])
        assert start == 0 and 60 <= end <= 62 and 58 + gap <= later <= 60 + gap and last == 120 + gap


def test_passage_whose_parts_stand_in_other_texts(spark):
    rng = random.Random(7)
    pages = []
    for _ in range(12):
        parts = [_words(rng, 40) for _ in range(2)]
        pages += [_words(rng, 60) + words + _words(rng, 60) for words in (*parts, parts[0] + parts[1], parts[0] + parts[1])]
    assert {frozenset((r.doc_id, r.other_doc_id)) for r in _tied_pages(spark, pages)} == {
        frozenset((i + 2, i + 3)) for i in range(0, len(pages), 4)}


def test_edited_passages_are_found(spark):
    rng = random.Random(8)
    pages = []
    for _ in range(60):
        passage = _words(rng, 60)
        # Ten words of 60 differ, so 0.83 of them are equal.
        changed = set(rng.sample(range(60), 10))
        edited = [_words(rng, 1)[0] + "k" if i in changed else word for i, word in enumerate(passage)]
        pages += [_words(rng, 60) + words + _words(rng, 60) for words in (passage, edited)]
    assert len({r.doc_id // 2 for r in _tied_pages(spark, pages)}) >= 54


def test_edited_passages_whose_parts_stand_in_other_texts(spark):
    rng = random.Random(9)
    pages = []
    for _ in range(40):
        parts = [_words(rng, 25) for _ in range(3)]
        passage = sum(parts, [])
        # Six words of 75 differ.
        changed = set(rng.sample(range(75), 6))
        edited = [_words(rng, 1)[0] + "k" if i in changed else word for i, word in enumerate(passage)]
        pages += [_words(rng, 60) + words + _words(rng, 60) for words in (*parts, passage, edited)]
    found = {(r.doc_id, r.other_doc_id) for r in _tied_pages(spark, pages)}
    assert sum(bool({(i + 3, i + 4), (i + 4, i + 3)} & found) for i in range(0, len(pages), 5)) >= 36


def test_chains_prefer_order_and_small_gaps():
    assert sorted(map(len, passages.chains([0, 10, 20, 21], [5, 15, 25, 2]))) == [1, 3]


def test_batches_hold_their_budget(documents):
    rows = length_buckets.packed(documents, buckets=4, token_budget=600).collect()
    assert len(rows) == documents.count()
    batches = {}
    for r in rows:
        assert r.n_tokens <= r.padded_length
        batches.setdefault((r.bucket, r.batch), []).append(r)
    for batch in batches.values():
        assert len(batch) * batch[0].padded_length <= 600 or len(batch) == 1
        assert sorted(r.place for r in batch) == list(range(len(batch)))


@pytest.mark.parametrize("buckets", [1, 2, 3, 4, 9])
def test_boundaries_pad_least(buckets):
    rng = np.random.default_rng(buckets)
    for _ in range(40):
        lengths = sorted(rng.choice(5000, 8, replace=False).tolist())
        rows = rng.integers(1, 9, 8).tolist()

        def padding(bounds):
            return sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths, rows))

        best = length_buckets.best_boundaries(lengths, rows, buckets)
        assert len(best) == min(buckets, 8)
        assert padding(best) == min(padding([*c, lengths[-1]]) for c in combinations(lengths[:-1], min(buckets, 8) - 1))


def test_mix_meets_its_targets(documents):
    rows = source_mix.mixed(documents).collect()
    assert len(rows) == documents.count()
    by = {}
    for r in rows:
        assert 0 <= r.whole * r["size"] + r.extra <= 2 * r["size"]
        by.setdefault(r.source, []).append(r)
    weights = dict(zip([s for s in sorted(by, key=lambda s: (s is None, s or ""))], (5, 2, 1, 5)))
    sizes, targets = {s: sum(r["size"] for r in x) for s, x in by.items()}, {}
    left, free = 1.5 * sum(sizes.values()), set(by)
    while free:
        share = left / sum(weights[s] for s in free)
        over = {s for s in free if share * weights[s] > 2 * sizes[s]}
        for s in over or free:
            targets[s] = min(2 * sizes[s], share * weights[s])
        left, free = left - sum(targets[s] for s in over), free - over if over else set()
    for s, x in by.items():
        assert x[0].target == pytest.approx(targets[s])
        assert abs(sum(r.whole * r["size"] + r.extra for r in x) - targets[s]) <= 1
    mix = source_mix.repeated(documents)
    assert mix.columns == documents.columns and mix.count() > 0


def test_shards_are_even_and_edits_move_few_slots(spark):
    documents = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 50).cast("int")).alias("text"))
    placed, versions = sharding.sharded(documents, shards=4, slots=256)
    loads = [r.b for r in placed.groupBy("shard").agg(F.sum("size").alias("b")).collect()]
    assert len(loads) == 4 and max(loads) - min(loads) < 0.02 * sum(loads)
    grown, later = sharding.sharded(documents, versions, shards=5, slots=256)
    before, after = ({r.virtual_slot: r.shard for r in v.where(f"version = {n}").collect()} for v, n in ((versions, 2), (later, 3)))
    assert set(before) == set(after) == set(range(256))
    assert sum(before[s] != after[s] for s in before) < 256 / 2
    loads = [r.b for r in grown.groupBy("shard").agg(F.sum("size").alias("b")).collect()]
    assert len(loads) == 5 and max(loads) - min(loads) < 0.02 * sum(loads)


def test_even_shards_keep_their_slots(spark):
    documents = spark.range(30_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 40).cast("int")).alias("text"))
    _, versions = sharded = sharding.sharded(documents, shards=4)
    _, later = sharding.sharded(documents, versions, shards=4)
    _, grown = sharding.sharded(documents, later, shards=5)
    maps = [{r.virtual_slot: r.shard for r in grown.where(f"version = {n}").collect()} for n in (2, 3, 4)]
    assert maps[0] == maps[1] and len(maps[0]) == sharding.SLOTS
    # Slots move to the new shard only.
    assert {maps[2][s] for s in maps[2] if maps[2][s] != maps[1][s]} == {4}
    assert sharded[0].count() == 30_000
    # One document outweighs the rest: its slot stays where it is.
    heavy = documents.withColumn("text", F.when(F.col("doc_id") == 7, F.repeat(F.lit("x"), 500_000)).otherwise(F.col("text")))
    _, first = sharding.sharded(heavy, shards=4, slots=512)
    _, second = sharding.sharded(heavy, first, shards=4, slots=512)
    maps = [{r.virtual_slot: r.shard for r in second.where(f"version = {n}").collect()} for n in (2, 3)]
    assert sum(maps[0][s] != maps[1][s] for s in maps[0]) == 0


def test_licences_by_ordered_sentences(spark):
    mit = " ".join(licences.SENTENCES[s] for s in ("mit-grant", "mit-include", "mit-warranty"))
    wrapped = "Copyright 2020 A. Person\n\n" + re.sub(r"(.{50,60}) ", r"\1\n", mit)
    bsd = [licences.SENTENCES[s].replace("name of *", "name of the copyright holder").replace("of * contributors", "of its contributors")
           for s in ("bsd-permit", "bsd-source", "bsd-binary", "bsd-endorse")]
    rows = [(1, wrapped), (2, "Text.\n" + "\n".join(bsd)), (3, "\n".join(bsd[:3])), (4, bsd[2] + bsd[0]), (5, None),
            (6, "no mark |\nReleased under the MIT License.\nmore"), (7, "")]
    got = licences.licence_matches(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == [(1, "MIT"), (2, "BSD-3-Clause"), (3, "BSD-2-Clause"), (6, "MIT")]


def test_licences_with_names_whole_texts_and_reserved_rights():
    def found(text: str, sentences=licences.SENTENCES, rules=licences.RULES) -> list[str]:
        return [match[0] for match in licences.licences_in(text, licences.SentenceIndex(sentences), rules)]

    bsd = "\n".join(licences.SENTENCES[s] for s in ("bsd-permit", "bsd-source", "bsd-binary", "bsd-endorse"))
    bsd = bsd.replace("name of *", "name of Example, Inc.").replace("of * contributors", "of its contributors")
    assert found("Copyright 2020 Example, Inc. All rights reserved.\n" + bsd) == ["BSD-3-Clause"]
    assert found("Some words.\nAll rights reserved.\nMore") == found("Copyright 2020 A. Person, all rights reserved") == ["All-Rights-Reserved"]
    assert found("This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy") == ["MPL-2.0"]
    assert found("To the extent possible under law, A. Person has waived all copyright and related or neighboring rights to This Work.") == ["CC0-1.0"]
    assert found("This is free and unencumbered software released into the public domain.") == ["Unlicense"]
    for kind, licence in (("lgpl-redistribute-2.1", "LGPL-2.1-or-later"), ("agpl-redistribute-3", "AGPL-3.0-or-later")):
        assert found(licences.SENTENCES[kind]) == [licence]
    whole = "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nPreamble\n" + licences.SENTENCES["gpl-redistribute-3"]
    assert found(whole + "\n" + licences.SENTENCES["gpl-warranty"]) == ["GPL-3.0-only"]
    assert found("                 Apache License\n           Version 2.0, January 2004\n  http://www.apache.org/licenses/") == ["Apache-2.0"]
    # Rights are reserved only where no licence grants them.
    reserved = "Copyright (c) Example Corp. All rights reserved."
    mit = "\n".join(licences.SENTENCES[s] for s in ("mit-title-2", "mit-grant", "mit-include", "mit-warranty"))
    assert found(reserved + " Licensed under the MIT License.") == found(f"{reserved}\n\n{mit}") == ["MIT"]
    assert found(mit.replace("MIT License", "MIT License\n" + reserved, 1)) == ["MIT"] and found(reserved) == ["All-Rights-Reserved"]
    # A name may have any length, but not run into the next paragraph.
    holders = "the Example Society of Long Names, " * 40
    assert found(bsd.replace("Example, Inc.", holders)) == ["BSD-3-Clause"]
    assert found(f"Copyright {holders}, all rights reserved") == ["All-Rights-Reserved"]
    assert found(f"Copyright A. Person\n\n{mit}\n\nNo part of it, all rights reserved") == ["MIT"]
    assert found("Take it, it is yours.", {"gift": "Take it, it is yours."}, [("Gift", ["gift"])]) == ["Gift"]


def test_quality_on_held_out_documents(spark, documents):
    rng = random.Random(5)

    def text(good: bool) -> str:
        words = _words(rng, 80)
        return " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words)

    rows = [(i, text(i % 4 > 0), "en", "s") for i in range(600)]
    pages = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)], "doc_id bigint, quality int")
    got = {r.doc_id: r.keep for r in quality.scored(pages, labels).collect()}
    assert sum(got[i] == (i % 4 > 0) for i in range(300, 600)) >= 295
    unlabelled = quality.scored(documents, labels.limit(0))
    assert unlabelled.where("keep and score is null").count() == documents.count()
    assert quality.scored(documents.limit(0), labels).count() == 0
    assert {r.keep for r in quality.scored(pages.withColumn("text", F.lit("")).limit(3).union(pages), labels)
            .where("text = ''").collect()} == {False}


def test_lessons_come_from_all_unlabelled_documents(spark):
    """The lessons of a round are what ranking every document gives."""
    rng = np.random.default_rng(8)
    content, page = rng.standard_normal((2, 900, 3)).astype(np.float32) * 3
    content[1], page[1] = content[0], page[0]
    rows = [(i, content[i].tobytes(), page[i].tobytes()) for i in range(900)]
    views = quality.View(content), quality.View(page)
    for view in views:
        view.weights = np.array([1.0, -2.0, 0.5, 0.1])
    known = [np.array([4, 7]), np.arange(100)]
    got = quality._surest(spark.createDataFrame(rows, "doc_id bigint, content binary, page binary").repartition(7),
                          views, known, (5, 20))
    want = set()
    for pupil, teacher in enumerate((views[1].logit(page), views[0].logit(content))):
        for label, count, sign in ((0, 5, -1), (1, 20, 1)):
            free = [(-sign * teacher[i], i) for i in range(900) if i not in known[pupil] and sign * teacher[i] > 2]
            want |= {(pupil, label, i) for _, i in sorted(free)[:count]}
    assert set(zip(got["pupil"], got["label"], got["doc_id"])) == want and len(got) == len(want) == 50
    assert all(np.array_equal(quality.matrix([r.features])[0], (content, page)[r.pupil][r.doc_id]) for r in got.itertuples())


def test_empty_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (ngram_join.one_of_each_class(none), passages.repeated_passages(none), length_buckets.packed(none),
                   source_mix.repeated(none), sharding.sharded(none)[0], licences.licence_matches(none), secrets.redacted(none)):
        assert result.count() == 0
