"""The corpus reports over whole tables, column by column, against plain
versions of the same task."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest

from sumario.llm import secrets, sharding, source_mix
from sumario.llm.common import read

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def _base_spans(text: str) -> list[tuple[int, int, str]]:
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m.group(2)) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 32]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


@pytest.fixture(params=["sf0.001", "odd"])
def source(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


def test_secret_report(spark, source):
    texts = {r.doc_id: r.text or "" for r in read(spark, source, "documents").collect()}
    got = secrets.secret_scan_job(spark, source).collect()
    assert len(got) == len(texts)
    for r in got:
        spans = _base_spans(texts[r.doc_id])
        kinds = Counter(kind for *_, kind in spans)
        named = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert r.base_sha256 == hashlib.sha256(",".join(named).encode()).hexdigest()
        assert set(named) <= set(r.spans.split(","))


def test_shard_report(spark, source):
    texts = {r.doc_id: r.text for r in read(spark, source, "documents").collect()}
    shards = {}
    for r in sharding.byte_shards_job(spark, source).collect():
        raw = (texts.pop(r.doc_id) or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(raw) + 1, zlib.crc32(raw), "bytes", None)
        shards.setdefault(r.shard, []).append((r.slot, r["size"]))
    assert not texts and set(shards) == set(range(8))
    assert all(sorted(slot for slot, _ in rows) == list(range(len(rows))) for rows in shards.values())
    loads = [sum(size for _, size in rows) for rows in shards.values()]
    assert max(loads) - min(loads) < 0.02 * sum(loads)


def test_mix_report(spark, source):
    documents = {r.doc_id: r for r in read(spark, source, "documents").collect()}
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for i, r in documents.items()}
    sources, taken, targets = Counter(), Counter(), {}
    for i, r in documents.items():
        sources[r.source] += sizes[i]
    got = source_mix.source_mix_job(spark, source).collect()
    assert len(got) == len(documents)
    for r in got:
        name = documents[r.doc_id].source
        assert r["size"] == sizes[r.doc_id] and r.source_size == sources[name] and 0 <= r.taken <= 2 * r["size"]
        assert r.target == targets.setdefault(name, r.target) <= 2 * sources[name] + 1e-6
        taken[name] += r.taken
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[name] - target) <= 1 for name, target in targets.items())
