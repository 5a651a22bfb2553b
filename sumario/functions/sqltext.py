"""Checks on SQL text taken from a manifest, before Spark sees it.

A manifest row must hold one read-only query.  The text is scanned for ';'
outside string literals, quoted identifiers and comments (one trailing ';' is
allowed), and its first keyword must start a query.  Spark then parses and
analyzes the text wrapped as a subquery, which also refuses DDL and DML; the
statement is never executed as written.
"""

from __future__ import annotations

import re

QUERY_KEYWORDS = ("select", "with", "values", "table", "from")


# Literals, quoted names and comments.  A backslash is a character like any other.
_OTHER = re.compile(r"""'(?:[^']+|'')*+(?:'|\Z)|"(?:[^"]+|"")*+(?:"|\Z)|`(?:[^`]+|``)*+(?:`|\Z)|--[^\n]*|/\*.*?(?:\*/|\Z)""", re.DOTALL)


def _code_mask(sql: str) -> list[bool]:
    """For each character, whether it is SQL code (not inside a literal,
    quoted identifier or comment)."""
    mask = [True] * len(sql)
    for part in _OTHER.finditer(sql):
        mask[part.start():part.end()] = [False] * (part.end() - part.start())
    return mask


def with_plain_backslashes(sql: str) -> str:
    """Write the backslashes in literals as Spark wants them, which reads one as
    the start of an escape."""
    return _OTHER.sub(lambda m: m.group().replace("\\", "\\\\") if m.group().startswith("'") else m.group(), sql)


def strip_trailing_semicolon(sql: str) -> str:
    """Drop one ';' that ends the statement, with any space or comment after it."""
    mask = _code_mask(sql)
    for i in range(len(sql) - 1, -1, -1):
        if not mask[i] or sql[i].isspace():
            continue
        if sql[i] == ";":
            return sql[:i] + sql[i + 1:]
        break
    return sql


def first_keyword(sql: str) -> str:
    mask = _code_mask(sql)
    word = []
    for ch, code in zip(sql, mask):
        if not code:
            if word:
                break
            continue
        if ch.isalpha() or ch == "_":
            word.append(ch)
        elif word:
            break
        elif ch.isspace() or ch == "(":
            continue
        else:
            break
    return "".join(word).lower()


def is_single_query(sql: str) -> bool:
    """True for one statement whose first keyword starts a query."""
    body = strip_trailing_semicolon(sql)
    if any(ch == ";" and code for ch, code in zip(body, _code_mask(body))):
        return False
    return first_keyword(body) in QUERY_KEYWORDS and _main_keyword(body) in QUERY_KEYWORDS


# The named queries that WITH introduces, and the word after them.
_NAMED_QUERIES = re.compile(r"\s*with\s+(?:recursive\s+)?(?:\w+\s*(?:\(\)\s*)?as\s*(?:(?:not\s+)?materialized\s*)?\(\)\s*,?\s*)+(\w+)")


def _main_keyword(sql: str) -> str:
    """The keyword of the statement itself, which may follow named queries."""
    plain = _OTHER.sub(lambda m: " " if m.group()[:2] in ("--", "/*") else "x", sql).lower()
    depth, outside = 0, []
    for ch in plain:
        depth -= ch == ")"
        if depth == 0:
            outside.append(ch)
        depth += ch == "("
    text = "".join(outside)
    if re.match(r"\s*from\b.*\binsert\s+(?:into|overwrite)\b", text, re.DOTALL):
        return "insert"
    found = _NAMED_QUERIES.match(text)
    return found.group(1) if found else first_keyword(sql)


def without_schema(sql: str, schema: str = "public") -> str:
    """Drop ``schema`` before table names, in code only: the tables of the
    database at hand have no schema here."""
    mask = _code_mask(sql)
    named = re.compile(rf"""(?<![\w."])(?:{schema}|"{schema}")\s*\.\s*(?=[\w"])""", re.IGNORECASE)

    def drop(m: re.Match) -> str:
        quoted = sql[m.start()] == '"'
        is_code = (m.start() == 0 or mask[m.start() - 1]) if quoted else mask[m.start()]
        return "" if is_code else m.group()

    return named.sub(drop, sql)


def naming_database(sql: str, function: str) -> str:
    """Call ``function`` where the code asks for ``current_database()``."""
    mask = _code_mask(sql)
    return re.sub(r"(?<![\w.])current_database(?=\s*\()",
                  lambda m: function if mask[m.start()] else m.group(), sql, flags=re.IGNORECASE)


def as_subquery(sql: str) -> str:
    """Wrap a query so that only a query can parse; the newline keeps a
    trailing line comment from swallowing the closing parenthesis."""
    return "SELECT * FROM (\n" + strip_trailing_semicolon(sql) + "\n) AS scoped_query"
