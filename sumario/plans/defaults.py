"""Default job parameters.

The audit day is a Monday, so the weekend rule is exercised; the calendar
covers the weeks around it.  Callers pass their own values in production.
"""

import datetime as dt

AS_OF = dt.date(2026, 12, 7)
CALENDAR_FROM = dt.date(2026, 11, 2)
CALENDAR_TO = dt.date(2026, 12, 31)
MATCH_TEXT = "civ_2023"
MIN_GAP_WEEKDAYS = 5
MIN_EXPECTED_ROWS = 10
MIN_LEVEL_WEEKS = 8
LABEL_MAX_DISTANCE = 2
SCOPED_DB = "saeciv"
SCOPED_SQL = ("SELECT j.dscr AS unidad, left(h.febo, 4) AS anio, count(*) AS filas "
              "FROM hist h LEFT JOIN juzg j ON j.juzgid = h.juzgid "
              "GROUP BY j.dscr, left(h.febo, 4)")
# Filings per unit and type label, written for one database.
FLEET_SQL = """
select current_database() as base, j.dscr, t.dscr, count(*) as "total"
from public."HIST" h
left join public."JUZG" j on h."juzgid" = j."juzgid"
left join public."TIES" t on h."tiesid" = t."tiesid"
group by j.dscr, t.dscr
"""
