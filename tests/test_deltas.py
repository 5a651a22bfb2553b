"""Changes between two deliveries against a comparison of all rows."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sumario.plans import deltas
from sumario.sources.tables import Fleet

from .compare import normalized


def _all_changes(before, after) -> dict:
    names = [c for c in before.columns if c not in deltas.KEYS]
    old, new = ({(r.db, r.histid): r for r in rows.collect()} for rows in (before, after))
    out = {}
    for key in old.keys() | new.keys():
        if key not in old or key not in new:
            out[key] = ("deleted" if key in old else "inserted", [])
        elif different := sorted(c for c in names if old[key][c] != new[key][c]):
            out[key] = ("changed", different)
    return out


def _found(changes) -> dict:
    rows = changes.collect()
    found = {(r.db, r.histid): (r.change, r.changed_columns) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_equal_a_comparison_of_all_rows(spark, data_dir, scratch_dir, folder):
    hist = Fleet(spark, os.path.join(data_dir, folder)).hist.where("db in ('saeciv', 'saefam', 'saelab')")
    # Made-up edits: lost, new and altered rows, and a value that moves to the next column.
    before = hist.where("histid % 50 <> 0 or histid > 800").withColumn("fepf", F.when(F.col("histid") % 31 == 0, F.col("fepf")).otherwise(F.col("febo")))
    after = hist.where("histid % 70 <> 0").withColumn("fepf", F.when(F.col("histid") % 31 == 0, F.col("fefi")).otherwise(F.col("febo"))).withColumn(
        "fefi", F.when(F.col("histid") % 31 == 0, F.col("fepf")).otherwise(F.col("fefi")))
    one, other = scratch_dir + "/one", scratch_dir + "/other"
    deltas.store_delivery(before, one, range_ids=500)
    deltas.store_delivery(after.orderBy(F.desc("histid")).unionByName(after.limit(40)), other, range_ids=500)
    changes = deltas.delivery_diff(spark, one, other)
    want = _all_changes(before, after)
    assert len({change for change, _ in want.values()}) == 3 and _found(changes) == want
    opposite = {"inserted": "deleted", "deleted": "inserted", "changed": "changed"}
    assert _found(deltas.delivery_diff(spark, other, one)) == {k: (opposite[c], names) for k, (c, names) in want.items()}
    changes.write.parquet(scratch_dir + "/changes")
    for _ in range(2):
        deltas.apply_changes(spark.read.parquet(scratch_dir + "/changes"), one, range_ids=500)
        assert normalized(deltas.read_delivery(spark, one).collect()) == normalized(after.dropDuplicates(deltas.KEYS).collect())
    assert deltas.delivery_diff(spark, one, other).count() == 0


def test_ranges_without_changes_are_not_read(spark, data_dir, scratch_dir):
    hist = Fleet(spark, os.path.join(data_dir, "sf0.001")).hist.where("db = 'saeciv'").dropDuplicates(deltas.KEYS)
    ids = [r.histid for r in hist.select("histid").orderBy("histid").collect()]
    chosen, size = ids[len(ids) // 2], max(1, ids[-1] // 8)
    one, other = scratch_dir + "/one", scratch_dir + "/other"
    deltas.store_delivery(hist, one, size)
    deltas.store_delivery(hist.withColumn("obse", F.when(F.col("histid") == chosen, "altered").otherwise(F.col("obse"))), other, size)
    assert [tuple(r) for r in deltas.differing_ranges(spark, one, other).collect()] == [("saeciv", chosen // size)]
    # Rows of other ranges can't be read any more.
    spoilt = [path for path in glob.glob(f"{one}/rows/load=*/db=*/key_range=*/*.parquet") if f"key_range={chosen // size}/" not in path]
    assert len(spoilt) >= 7
    for path in spoilt:
        with open(path, "wb") as file:
            file.write(b"spoilt for the test")
        os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
    assert _found(deltas.delivery_diff(spark, one, other)) == {("saeciv", chosen): ("changed", ["obse"])}


def test_rows_move_between_tasks_once_to_be_stored_and_once_to_be_updated(spark, data_dir, scratch_dir, monkeypatch, capsys):
    hist, moves, parquet = Fleet(spark, os.path.join(data_dir, "sf0.001")).hist, [], DataFrameWriter.parquet

    def counted(writer, path, *args, **kwargs):
        if "/rows/" in path:
            capsys.readouterr()
            writer._df.explain()
            moves.append(capsys.readouterr().out.count("Exchange"))
        return parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    one, other = scratch_dir + "/one", scratch_dir + "/other"
    deltas.store_delivery(hist.where("histid % 5 <> 0"), one)
    deltas.store_delivery(hist.where("histid % 7 <> 0"), other)
    deltas.delivery_diff(spark, one, other).write.parquet(scratch_dir + "/changes")
    deltas.apply_changes(spark.read.parquet(scratch_dir + "/changes"), one)
    assert moves == [1, 1, 1]
    assert deltas.delivery_diff(spark, one, other).count() == 0
