"""Reference SQL of the reports, in DuckDB's dialect.

Each ``<report>.sql`` states independently what a report returns, over the
tables registered as views under their own names.  The tests run them with
DuckDB and compare them with the Spark operators.  Shared pieces are written
``{{name}}`` or ``{{name:column}}`` and expanded by ``reference_sql``.
"""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

_HERE = Path(__file__).parent

# Text that is exactly eight ASCII digits forming a real calendar day.
VALID = ("coalesce(length({x}) = 8 AND regexp_full_match({x}, '[0-9]{{8}}') "
         "AND try_strptime({x}, '%Y%m%d') IS NOT NULL, false)")
AS_DATE = "CASE WHEN {valid} THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END"
IN_REPORT = ("coalesce(starts_with({x}, 'sae') AND NOT starts_with({x}, 'saemed') "
             "AND NOT starts_with({x}, 'saeoga') "
             "AND {x} NOT IN ('saejes', 'saesup', 'saepjt', 'saeori'), false)")
IN_AUDIT = ("coalesce((starts_with({x}, 'sae') OR starts_with({x}, 'oga')) "
            "AND NOT starts_with({x}, 'saemed') AND NOT starts_with({x}, 'saeoga') "
            "AND {x} NOT IN ('saejes', 'saepjt', 'saeori', 'saepencam'), false)")
PERIOD = ("CASE WHEN right({x}, 4) BETWEEN '0101' AND '0430' THEN '1' "
          "WHEN right({x}, 4) BETWEEN '0501' AND '0831' THEN '2' ELSE '3' END")
NORMAL = "lower(strip_accents(trim(regexp_replace({x}, '\\s+', ' ', 'g'))))"

BLOCKS = {
    # Parameter rows the filings report runs.
    "accepted": """accepted AS (
  SELECT db, unidad, fecha_implementacion FROM (
    SELECT u.*, count(*) OVER (PARTITION BY u.db, u.unidad) AS copies,
           u.db IN (SELECT db FROM db_catalog WHERE NOT is_template) AS known
    FROM unit_params u) p
  WHERE db IS NOT NULL AND coalesce(known, false) AND {{in_report:db}}
    AND unidad IS NOT NULL AND unidad <> '' AND copies = 1
    AND {{valid:fecha_implementacion}})""",
    # History rows counted for the accepted parameter rows.
    "counted": """counted AS (
  SELECT h.db, a.unidad, h.febo, t.dscr AS tipo_escrito, e.dscr AS estado,
         CASE WHEN h.febo < a.fecha_implementacion THEN 'lex' ELSE 'sae' END AS sistema
  FROM hist h
  JOIN ties t ON t.db = h.db AND t.tiesid = h.tiesid
  JOIN juzg j ON j.db = h.db AND j.juzgid = h.juzgid
  JOIN accepted a ON a.db = h.db AND a.unidad = j.dscr
  LEFT JOIN esta e ON e.db = h.db AND e.estaid = h.estaid
  WHERE t.dscr ILIKE 'Escritos Ingre%dos%' AND left(h.febo, 4) >= '2019'
    AND j.dscr NOT ILIKE '%fisc%')""",
    # Incoming filings of every unit of every reported database.
    "incoming": """incoming AS (
  SELECT h.db, j.dscr AS unidad, h.febo, t.dscr AS tipo_escrito, h.estaid, h.causid
  FROM hist h
  JOIN ties t ON t.db = h.db AND t.tiesid = h.tiesid
  JOIN juzg j ON j.db = h.db AND j.juzgid = h.juzgid
  WHERE h.db IN (SELECT db FROM db_catalog WHERE NOT is_template AND {{in_report:db}})
    AND t.dscr ILIKE 'Escritos Ingre%dos%' AND left(h.febo, 4) >= '2019'
    AND j.dscr IS NOT NULL AND j.dscr NOT ILIKE '%fisc%')""",
    # Audited databases with their family.
    "audited": """audited AS (
  SELECT db, CASE WHEN starts_with(db, 'oga') THEN 'oga' ELSE 'sae' END AS family
  FROM db_catalog WHERE NOT is_template AND {{in_audit:db}})""",
}

_COLUMN_MACROS = {
    "valid": lambda x: VALID.format(x=x),
    "date": lambda x: AS_DATE.format(x=x, valid=VALID.format(x=x)),
    "in_report": lambda x: IN_REPORT.format(x=x),
    "in_audit": lambda x: IN_AUDIT.format(x=x),
    "period": lambda x: PERIOD.format(x=x),
    "normal": lambda x: NORMAL.format(x=x),
}


def _literal(value) -> str:
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def expand(sql_text: str, /, **params) -> str:
    text = sql_text
    for _ in range(3):
        text = re.sub(r"\{\{(\w+)\}\}",
                      lambda m: BLOCKS[m.group(1)] if m.group(1) in BLOCKS
                      else _literal(params[m.group(1)]), text)
    return re.sub(r"\{\{(\w+):([\w.]+)\}\}",
                  lambda m: _COLUMN_MACROS[m.group(1)](m.group(2)), text)


# Reports that compute the same rows as another report: a stream or an
# incremental run must end where the batch report is.
SAME_AS = {
    "streaming_daily_filings": "daily_activity",
    "streaming_dedup_hist": "hist_upsert",
    "incremental_filings_report": "filings_report",
}


def reference_sql(name: str, **params) -> str:
    """The reference SQL of report ``name`` with parameters filled in."""
    file = SAME_AS.get(name, name)
    return expand((_HERE / f"{file}.sql").read_text(encoding="utf-8"), **params).strip()


def available() -> list[str]:
    return sorted([p.stem for p in _HERE.glob("*.sql")] + list(SAME_AS))
