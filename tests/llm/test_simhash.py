"""SimHash groups against a comparison of all pairs.  All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from sumario.llm import simhash

SCHEMA = "doc_id bigint, text string, fingerprint string, part int"


def _plain(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def _plain_groups(values: list[int], errors: int) -> list[int]:
    """For each value, the number of the first one it hangs together with."""
    groups = list(range(len(values)))
    for a, one in enumerate(values):
        for b in range(a):
            if (one ^ values[b]).bit_count() <= errors and groups[a] != groups[b]:
                least, most = sorted((groups[a], groups[b]))
                groups = [least if group == most else group for group in groups]
    return groups


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)

    def words(count: int) -> list[str]:
        return ["".join(rng.choices("abcdeABC", k=4)) for _ in range(count)]

    texts = [" ".join(words(rng.randint(1, 200))) for _ in range(60)]
    for _ in range(20):
        near = texts[7].split()
        near[rng.randrange(len(near))] = "changed"
        texts.append("  ".join(near))
    texts += [texts[3].upper(), None, "", " \n\t", "one", "ONE", "É é one two three", "x" * 200_000, "again " * 30_000]
    out = [(i, text, "clash", i) for i, text in enumerate(texts)]
    return out + [out[4], (None, texts[5], None, None), (None, "only here, without an id", None, None)]


def test_groups_equal_all_pairs(spark, rows):
    rng = random.Random(5)
    rng.shuffle(rows)
    got = sorted(map(repr, ((r.doc_id, r.fingerprint % 2 ** 64, r.component_id)
                            for r in simhash.simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect())))
    values = [_plain(text) for _, text, *_ in rows]
    groups = _plain_groups(values, 4)
    least = {g: min((row[0] for row, other in zip(rows, groups) if other == g and row[0] is not None), default=None) for g in groups}
    assert got == sorted(map(repr, ((row[0], value, least[g]) for row, value, g in zip(rows, values, groups))))


@pytest.mark.parametrize("errors", [0, 1, 4, 7])
def test_tries_cut_into_small_parts_lose_no_link(spark, errors):
    rng = random.Random(errors)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(400):
        value = rng.choice(values)
        for _ in range(rng.randint(1, errors + 2)):
            value ^= 1 << rng.randrange(64)
        values.append(value)
    values = sorted(set(values))
    prints = spark.createDataFrame([(v - 2 ** 64 if v >= 2 ** 63 else v,) for v in values], "fingerprint bigint")
    want = _plain_groups(values, errors)
    for part in (simhash.PART, 3):
        links = [(r.src % 2 ** 64, r.dst % 2 ** 64) for r in simhash.near_fingerprints(prints, errors, part).collect()]
        assert all((a ^ b).bit_count() <= 64 for a, b in links)
        place, groups = {v: i for i, v in enumerate(values)}, list(range(len(values)))
        for a, b in links:
            least, most = sorted((groups[place[a]], groups[place[b]]))
            groups = [least if group == most else group for group in groups]
        assert groups == want


def test_dense_group_is_tied_in_pieces(monkeypatch):
    monkeypatch.setattr(simhash, "_NODES_AT_ONCE", 500)
    rng = np.random.default_rng(1)
    leaves = np.unique(rng.integers(0, 2 ** 12, 3000, dtype=np.uint64) << np.uint64(20))
    start = np.array([0, len(leaves), 0, len(leaves), 0])[:, None]
    assert not simhash.trie_groups(leaves, start, 8).any()


def test_empty_table(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0
