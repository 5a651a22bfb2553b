"""Filing sequences, status periods, shared cases and released counts on small
rows made up for the tests, against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest

from sumario.operators import cases, disclosure, filings, sequences, sketches
from sumario.sources.tables import SCHEMAS, Fleet


@pytest.fixture(scope="module")
def entries():
    """Rows of many short cases and a busy one, some of them repeated, on the same
    day, without a known id or without a valid day."""
    rng = random.Random(4)
    days = [f"202401{day:02d}" for day in range(1, 9)] + ["20240231", None, "2024"]
    rows = [("saex", i, 0 if i % 4 == 0 else rng.randint(1, 40), rng.choice([1, 2, None]), rng.choice([1, 2, 3, 4, 9, None]),
             rng.choice([1, 2, 3, 9, None]), rng.choice(days), None, None, None) for i in range(-60, 200)]
    rows = rows + rows[::9]
    rng.shuffle(rows)
    return rows


LABELS = {1: "a", 2: "b", 3: "a", 4: None}


def _frames(spark, entries, lookup):
    labels = spark.createDataFrame([("saex", i, label) for i, label in LABELS.items()], SCHEMAS[lookup])
    return spark.createDataFrame(entries, SCHEMAS["hist"]).repartition(5), labels


def _labelled(entries, column):
    """case -> its (day, row id, label), in order."""
    found = defaultdict(set)
    for row in entries:
        if row[6] in [f"202401{day:02d}" for day in range(1, 9)] and LABELS.get(row[column]):
            found[row[2]].add((row[6], row[1], LABELS[row[column]]))
    return {case: sorted(rows) for case, rows in found.items()}


def test_sequences_equal_all_combinations(spark, entries):
    want, known = Counter(), {c: r for c, r in _labelled(entries, 4).items() if len(r) > 1}
    for rows in known.values():
        want.update({s for size in (2, 3) for s in itertools.combinations([r[2] for r in rows], size)})
    for share in (0.0, 0.3):
        got = sequences.filing_sequences(*_frames(spark, entries, "ties"), share).collect()
        assert {tuple(r.sequence): (r.cases, r.share) for r in got} == {
            s: (n, n / len(known)) for s, n in want.items() if n / len(known) >= share}
        assert len(got) == len({tuple(r.sequence) for r in got}) > 0


def test_a_day_has_the_status_of_its_last_row(spark, entries):
    periods = defaultdict(list)
    for r in cases.status_periods(*_frames(spark, entries, "esta")).collect():
        periods[r.causid].append(r)
    want = _labelled(entries, 5)
    assert periods.keys() == want.keys()
    for case, rows in want.items():
        for day in range(1, 12):
            date = dt.date(2024, 1, day)
            upto = [r[2] for r in rows if r[0] <= f"{date:%Y%m%d}"]
            held = [p.estado for p in periods[case] if p.valid_from <= date and (p.valid_to is None or date <= p.valid_to)]
            assert held == upto[-1:]
        ordered = sorted(periods[case], key=lambda p: p.valid_from)
        assert all(a.estado != b.estado for a, b in zip(ordered, ordered[1:]))


def test_shared_cases_within_the_stated_error(spark, data_dir):
    f = Fleet(spark, data_dir + "/sf0.01")
    units = defaultdict(set)
    for r in f.hist.join(f.juzg.where("dscr is not null"), ["db", "juzgid"]).select("db", "dscr", "causid").distinct().collect():
        units[r.db, r.dscr].add(r.causid)
    pairs = {(a[0], a[1], b[1]) for a in units for b in units if a[0] == b[0] and a[1] < b[1]}
    # Small sketches too, so that some are really estimates.
    for lg_k, error in ((14, 0.05), (8, 0.35)):
        got = sketches.shared_cases(sketches.unit_summaries(f.hist, f.juzg, lg_k), lg_k).collect()
        assert len(got) == len(pairs) and {(r.db, r.unit_a, r.unit_b) for r in got} == pairs
        for r in got:
            a, b = units[r.db, r.unit_a], units[r.db, r.unit_b]
            assert abs(r.shared_approx - len(a & b)) <= error * len(a | b)
            assert abs(r.either_approx - len(a | b)) <= error * len(a | b)


@pytest.mark.parametrize("totals, shown, everything", [
    ({"a": 9, "b": 7}, {"a": 9, "b": 7}, 16),
    # One small count takes the next smallest along, of equal ones the first.
    ({"a": 9, "b": 7, "c": 7, "d": 4}, {"a": 9, "c": 7}, 27),
    ({"a": 9, "b": 1, "c": 2}, {}, 12),
    ({"a": 9, "b": 3, "c": 2}, {"a": 9}, 14),
    ({"a": 4}, {}, None),
    ({"a": 2, "b": 2}, {}, None),
    ({"a": 3, "b": 2}, {}, 5),
])
def test_no_hidden_count_can_be_found(spark, totals, shown, everything):
    rows = [("saex", unit, "2024", "1", "t", total) for unit, total in totals.items()]
    got = {r.unidad: r.total for r in disclosure.released(spark.createDataFrame(
        rows, "db string, unidad string, anio string, cuatrimestre string, tipo_escrito string, total bigint")).collect()}
    assert got == {unit: shown.get(unit) for unit in totals} | {None: everything}


def test_cube_counts_the_cases_of_every_level_without_copying_their_rows(spark, capsys):
    rng = random.Random(7)
    dbs, units, states = ("saex", "saey"), {1: "Juzgado 1", 2: "Juzgado 2", 3: "Juzgado 1"}, {1: "firme", 2: "en letra", 3: None}
    rows = [(rng.choice(dbs), i, rng.choice([1, 1, *range(2, 30)]), rng.choice([1, 2, 3]), 1, rng.choice([1, 2, 3, 9, None]),
             rng.choice(["20230110", "20230615", "20240110", "20241201"]), None, None, None) for i in range(300)]
    total, known = Counter(), defaultdict(set)
    for db, _, case, unit, _, state, day, *_ in rows:
        period = {"01": "1", "06": "2", "12": "3"}[day[4:6]]
        for place, time, by_status in itertools.product(("fleet", "db", "unit"), ("all", "year", "period"), (False, True)):
            key = (place, time, by_status, db if place != "fleet" else None, units[unit] if place == "unit" else None,
                   day[:4] if time != "all" else None, period if time == "period" else None, states.get(state) if by_status else None)
            total[key] += 1
            known[key].add((db, case))

    def lookup(name, labels):
        return spark.createDataFrame([(db, i, label) for db in dbs for i, label in labels.items()], SCHEMAS[name])

    cube = filings.filings_cube(
        spark.createDataFrame(rows, SCHEMAS["hist"]).repartition(3), lookup("ties", {1: "Escritos Ingresados"}), lookup("juzg", units),
        lookup("esta", states), spark.createDataFrame([(db, False) for db in dbs], SCHEMAS["db_catalog"]))
    capsys.readouterr()
    cube.explain()
    # What stands above a step gets its rows: those copied for each level are counts, not cases.
    plan = capsys.readouterr().out
    assert "Generate" in plan and "causid" not in plan[:plan.rindex("Generate")]
    got = [tuple(r) for r in cube.collect()]
    assert len(got) == len(total) and {r[:8]: r[8:] for r in got} == {k: (n, len(known[k])) for k, n in total.items()}
