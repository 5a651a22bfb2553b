"""Column helpers on hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sumario.functions import dates, scope, sqltext
from sumario.functions.text import normal_label


def _one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text,valid", [
    ("20210304", True), ("20200229", True), ("00010101", True),
    ("20210231", False), ("20213104", False), ("2021-03-04", False), ("2021034", False),
    (" 20210304", False), ("20210304 ", False), ("00000000", False), ("0", False),
    ("", False), (None, False), ("2021030４", False), ("20210304\n", False)])
def test_text_dates(spark, text, valid):
    assert _one(spark, dates.is_text_date, text) is valid
    parsed = _one(spark, dates.text_to_date, text)
    assert (parsed is not None) == valid


@pytest.mark.parametrize("day,period", [
    ("20190101", "1"), ("20190430", "1"), ("20190501", "2"), ("20190831", "2"),
    ("20190901", "3"), ("20191231", "3"), ("20190431", "3"), ("2019", "3")])
def test_four_month_period(spark, day, period):
    assert _one(spark, dates.four_month_period, day) == period


def test_cutover_label(spark):
    df = spark.createDataFrame([("20200614",), ("20200615",), ("20200616",)], "d string")
    got = [r.s for r in df.select(dates.cutover_label("d", F.lit("20200615")).alias("s")).collect()]
    assert got == ["lex", "sae", "sae"]


@pytest.mark.parametrize("day,lookback", [
    (dt.date(2026, 12, 7), 3),   # Monday
    (dt.date(2026, 12, 6), 2),   # Sunday
    (dt.date(2026, 12, 5), 1),   # Saturday
    (dt.date(2026, 12, 8), 1)])  # Tuesday
def test_accepted_days(spark, day, lookback):
    got = _one(spark, dates.accepted_day_texts, day, "date")
    want = [(day - dt.timedelta(days=i)).strftime("%Y%m%d") for i in range(lookback, -1, -1)]
    assert got == want


def test_weekday_arithmetic(spark):
    days = [dt.date(2026, 11, 27) + dt.timedelta(days=i) for i in range(12)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select("d", dates.weekdays_before("d").alias("w"),
                     dates.next_weekday("d").alias("n"),
                     dates.previous_weekday("d").alias("p")).collect()
    for a in rows:
        for b in rows:
            if a.d < b.d:
                brute = sum(1 for i in range(1, (b.d - a.d).days)
                            if (a.d + dt.timedelta(days=i)).weekday() < 5)
                assert b.w - (a.w + (1 if a.d.weekday() < 5 else 0)) == brute
        assert a.n.weekday() < 5 and a.n > a.d and (a.n - a.d).days <= 3
        assert a.p.weekday() < 5 and a.p < a.d and (a.d - a.p).days <= 3


def test_scope_rules(spark):
    names = ["saeciv", "saemed1", "saeoga1", "saesup", "saepencam", "ogacap", "SAEarchivo",
             " saecor", "saeciv_2024", "civ_202301", "plain", None]
    df = spark.createDataFrame([(n,) for n in names], "db string")
    rows = {r.db: r for r in df.select("db", scope.in_report("db").alias("rep"),
                                       scope.in_audit("db").alias("aud"),
                                       scope.snapshot_family("db").alias("fam")).collect()}
    assert rows["saeciv"].rep and rows["saeciv"].aud
    assert not rows["saemed1"].rep and not rows["saeoga1"].aud
    assert not rows["saesup"].rep and rows["saesup"].aud
    assert rows["saepencam"].rep and not rows["saepencam"].aud
    assert not rows["ogacap"].rep and rows["ogacap"].aud
    assert not rows["SAEarchivo"].rep and not rows[" saecor"].rep
    assert rows[None].rep is False and rows[None].aud is False
    assert rows["saeciv_2024"].fam == "saeciv_" and rows["plain"].fam == ""
    assert rows["civ_202301"].fam == "civ_"


@pytest.mark.parametrize("raw,normal", [
    ("  Fiscalía   de  Instrucción ", "fiscalia de instruccion"),
    ("FISCALÍA", "fiscalia"), ("Juzgado Civil N° 1 ", "juzgado civil n° 1"),
    ("Escritos\tIngresádos", "escritos ingresados"), ("", ""), (None, None)])
def test_normal_label(raw, normal):
    assert normal_label(raw) == normal


def test_normal_form_column_matches_python(spark):
    from sumario.functions.text import normal_form
    values = ["Cámara  de Apelaciones", " ñandú ", "Ü", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.n for r in df.select(normal_form("v").alias("n")).collect()]
    assert got == [normal_label(v) for v in values]


@pytest.mark.parametrize("sql,single", [
    ("SELECT 1", True), ("select 1;", True), ("SELECT 1; -- done", True),
    ("WITH x AS (SELECT 1 AS a) SELECT a FROM x", True),
    ("SELECT 'a;b' AS marca FROM juzg", True), ("SELECT 'D''Orvia'", True),
    ("(SELECT 1)", True), ("SELECT 1; SELECT 2", False), ("DROP TABLE hist", False),
    ("DELETE FROM hist", False), ("INSERT INTO hist SELECT * FROM hist", False),
    ("-- comment\nSELECT 1", True), ("/* x; y */ SELECT 1", True), ("", False)])
def test_single_query(sql, single):
    assert sqltext.is_single_query(sql) is single


def test_subquery_wrapping_keeps_trailing_comment_out(spark):
    wrapped = sqltext.as_subquery("SELECT 1 AS a -- trailing")
    assert spark.sql(wrapped).first().a == 1


def test_schema_is_dropped_before_table_names_only():
    from sumario.functions.sqltext import without_schema
    assert without_schema("""select 'public.x' from public."HIST" h, "public".juzg""") == \
        """select 'public.x' from "HIST" h, juzg"""
    assert without_schema("select republic.x, a.public.y -- public.z") == "select republic.x, a.public.y -- public.z"


def test_broadcast_is_bounded_by_bytes(spark):
    from pyspark.sql import functions as F
    from sumario.sources.tables import bounded_broadcast

    def hinted(width):
        small = spark.range(10).select("id", F.repeat(F.lit("x"), F.lit(width)).alias("wide"))
        plan = bounded_broadcast(small, max_bytes=1000)._jdf.queryExecution().logical().toString()
        return "broadcast" in plan

    assert hinted(10) and not hinted(1000)
