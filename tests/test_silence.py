"""Alerts of missed deliveries: raised without a row of the database, once for
each silence, also after a restart."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from sumario.streaming.io import read_batch_log
from sumario.streaming.silence import ALERT_SCHEMA, silence_alerts

SCHEMA = "db string, audiid bigint, causid bigint, created_at timestamp_ntz, delivered_on date"
FIRST = dt.date(2026, 1, 5)


def _day(number: int) -> dt.date:
    # Deliveries needn't be evenly spaced.
    return FIRST + dt.timedelta(days=7 * number + (3 if number % 4 == 1 else 0))


def _deliver(spark, land: str, number: int, databases: str) -> None:
    # Made-up hearings, two equal rows for each database.
    rows = [(db, number, 1, None, _day(number)) for db in databases] * 2
    path = f"{land}/hearing_deliveries-{number:04d}.parquet"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)


def _plain(deliveries: list[str]) -> set[tuple]:
    out = set()
    for db in set("".join(deliveries)):
        came = [n for n, dbs in enumerate(deliveries) if db in dbs]
        for at, following in zip(came, [*came[1:], None]):
            if (len(deliveries) if following is None else following) - at > 2:
                out.add((db, _day(at), _day(at + 2), None if following is None else _day(following)))
    return out


@pytest.mark.parametrize("together", [1, None])
def test_one_alert_for_each_silence(spark, scratch_dir, together):
    deliveries = ["ab", "abc", "a", "a", "ac", "ab", "a", "ab", "a", "a", "a"]
    land, root = scratch_dir + "/land", scratch_dir + "/alerts"
    for start, end in ((0, 3), (3, 4), (4, 11)):
        for number in range(start, end):
            _deliver(spark, land, number, deliveries[number])
        got = silence_alerts(spark, land, root, max_files_per_trigger=together).collect()
        assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == _plain(deliveries[:end])
    # The batch of the fourth delivery holds no row of b or c, and raised both.
    if together:
        raised = read_batch_log(spark, f"{root}/alerts", ALERT_SCHEMA).where("batch_id = 3").collect()
        assert {(r.db, r.raised_on) for r in raised} == {("b", _day(3)), ("c", _day(3))}
    # A stop before the last batch was committed: it runs again.
    last = max(int(os.path.basename(p)) for p in glob.glob(f"{root}/checkpoint/commits/[0-9]*"))
    for path in (f"{root}/checkpoint/commits/{last}", f"{root}/checkpoint/commits/.{last}.crc"):
        if os.path.exists(path):
            os.remove(path)
    again = silence_alerts(spark, land, root, max_files_per_trigger=together).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
