"""Which databases of the fleet a job covers, decided from their names.

Names are compared exactly as stored: prefixes are case-sensitive and white
space counts.  The default lists are the fleet's conventions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Databases covered by the filings report: case-history databases ('sae'),
# except the mediation and hearings-office ones and four special courts.
REPORT_PREFIXES = ("sae",)
REPORT_EXCLUDED_PREFIXES = ("saemed", "saeoga")
REPORT_EXCLUDED_NAMES = ("saejes", "saesup", "saepjt", "saeori")

# Databases covered by the freshness audit: case-history and hearings ('oga')
# databases, with a slightly different exclusion list.
AUDIT_PREFIXES = ("sae", "oga")
AUDIT_EXCLUDED_PREFIXES = ("saemed", "saeoga")
AUDIT_EXCLUDED_NAMES = ("saejes", "saepjt", "saeori", "saepencam")

HEARINGS_PREFIX = "oga"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def select_databases(col, prefixes, excluded_prefixes=(), excluded_names=()) -> Column:
    """True when the name starts with one of ``prefixes``, with none of
    ``excluded_prefixes``, and is none of ``excluded_names``.  Never NULL."""
    c = _c(col)
    keep = F.lit(False)
    for p in prefixes:
        keep = keep | c.startswith(p)
    for p in excluded_prefixes:
        keep = keep & ~c.startswith(p)
    if excluded_names:
        keep = keep & ~c.isin(list(excluded_names))
    return F.coalesce(keep, F.lit(False))


def in_report(col="db") -> Column:
    return select_databases(col, REPORT_PREFIXES, REPORT_EXCLUDED_PREFIXES,
                            REPORT_EXCLUDED_NAMES)


def in_audit(col="db") -> Column:
    return select_databases(col, AUDIT_PREFIXES, AUDIT_EXCLUDED_PREFIXES,
                            AUDIT_EXCLUDED_NAMES)


def audit_family(col="db") -> Column:
    """'oga' for hearings databases, 'sae' for the others."""
    return F.when(_c(col).startswith(HEARINGS_PREFIX), F.lit("oga")).otherwise(F.lit("sae"))


def snapshot_family(col="db") -> Column:
    """The name up to and including its first '_'; '' when it has none."""
    c = _c(col)
    return F.substr(c, F.lit(1), F.instr(c, "_"))


def contains_text(col, text: str) -> Column:
    """Case-sensitive substring match, white space significant."""
    return F.coalesce(_c(col).contains(text), F.lit(False))
