"""Find secrets in whole texts through a trigram index.

Each rule is a regular expression.  From its syntax follow trigrams that every
match must hold, as a Boolean query: all factors, each with one of its
alternatives, each with all of its trigrams.  An inverted index lists the
documents of those trigrams; intersecting the lists leaves the candidates,
which alone are searched with the expression.  A rule without such trigrams,
such as one for long hexadecimal numbers, searches every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser as parser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import few_at_once, read, stored, with_row


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length that ``group``
    of a match must have; shorter matches are dropped."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    flags: int = re.ASCII


# Assignments, cloud access keys and long hexadecimal numbers.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         8, 2, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
)
# Formats with a fixed start, as their issuers document them.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + FORMAT_RULES

# A set of strings larger than this is treated as "anything".
_MOST_STRINGS = 64


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams, in lower case, that any text with a match must hold: for each
    factor, at least one of its alternatives in full.  Empty: no condition."""
    factors: list[list[frozenset[str]]] = []

    def close(strings: set[str]) -> None:
        alternatives = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if alternatives and all(alternatives):
            # An alternative that asks for more than another adds nothing.
            factors.append(sorted((a for a in alternatives if not any(b < a for b in alternatives)), key=sorted))

    def strings_of(item: tuple) -> set[str] | None:
        """Every string that a piece of the expression matches, if they are few."""
        kind, value = item
        if kind is syntax.LITERAL:
            return {chr(value).lower()}
        if kind is syntax.IN and all(k is syntax.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind is syntax.SUBPATTERN:
            return joined(value[3])
        if kind is syntax.BRANCH:
            parts = [joined(branch) for branch in value[1]]
            return None if None in parts else set().union(*parts)
        if kind is syntax.MAX_REPEAT and value[1] <= 2:
            once = joined(value[2])
            if once is not None:
                out, grown = set(), {""}
                for times in range(value[1] + 1):
                    out |= grown if times >= value[0] else set()
                    grown = {a + b for a in grown for b in once}
                return out
        return None

    def joined(items) -> set[str] | None:
        out = {""}
        for item in items:
            more = strings_of(item)
            if more is None or len(out) * len(more) > _MOST_STRINGS:
                return None
            out = {a + b for a in out for b in more}
        return out

    run = {""}
    for item in parser.parse(pattern):
        more = strings_of(item)
        if more is None or len(run) * len(more) > _MOST_STRINGS:
            close(run)
            run = {""} if more is None else more
        else:
            run = {a + b for a in run for b in more}
    close(run)
    return factors


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row (trigram, doc_id) for each of ``trigrams``
    that the text holds, whatever its case.  Others are never looked up."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                lowered = text.lower()
                found.extend((t, doc) for t in trigrams if t in lowered)
            yield pd.DataFrame(found, columns=["trigram", "doc_id"])

    return (documents.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
            .mapInPandas(scan, "trigram string, doc_id bigint"))


def candidates(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, rules): the numbers of the rules whose trigram query a document
    meets.  Rules without a query are not listed."""
    wanted = [(trigram, number, factor, choice, len(alternative))
              for number, rule in enumerate(rules)
              for factor, alternatives in enumerate(trigram_query(rule.pattern))
              for choice, alternative in enumerate(alternatives) for trigram in sorted(alternative)]
    factors = {number: len(trigram_query(rule.pattern)) for number, rule in enumerate(rules)}
    # The rules alone decide the size of this table.
    terms = documents.sparkSession.createDataFrame(
        wanted, "trigram string, rule int, factor int, choice int, needed int")
    met = (trigram_postings(documents, sorted({t[0] for t in wanted})).distinct()
           .join(F.broadcast(terms), "trigram")
           .groupBy("doc_id", "rule", "factor", "choice").agg(F.count("*").alias("held"), F.first("needed").alias("needed"))
           .where("held = needed")
           .groupBy("doc_id", "rule").agg(F.countDistinct("factor").alias("met")))
    needed = F.element_at(F.create_map(*[F.lit(x) for pair in factors.items() for x in pair]), F.col("rule"))
    return met.where(F.col("met") == needed).groupBy("doc_id").agg(F.collect_set("rule").alias("rules"))


def secrets_in(text: str, rules: list[tuple[Rule, re.Pattern]]) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each match, by start, then in the order of the rules."""
    found = [(m.start(), place, m.end(), rule.kind) for place, (rule, pattern) in enumerate(rules)
             for m in pattern.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _ruled(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Add ``_rules`` to ``documents``: the numbers of the rules to search with."""
    open_rules = F.array(*[F.lit(n) for n, rule in enumerate(rules) if not trigram_query(rule.pattern)])
    found = stored(candidates(documents, rules), "secret-candidates").withColumnRenamed("rules", "_rules")
    every = F.array(*[F.lit(n) for n in range(len(rules))])
    none = F.array().cast("array<int>")
    return documents.join(found, "doc_id", "left").withColumn(
        "_rules", F.when(F.col("doc_id").isNull(), every)
        .otherwise(F.array_sort(F.array_union(open_rules.cast("array<int>"), F.coalesce("_rules", none)))))


def _search(rules: tuple[Rule, ...], each):
    """A function of texts and rule numbers that gives ``each(text, secrets)``."""
    def scan(texts: pd.Series, listed: pd.Series) -> pd.Series:
        compiled = [(rule, re.compile(rule.pattern, rule.flags)) for rule in rules]
        return pd.Series([None if text is None else each(text, secrets_in(text, [compiled[n] for n in numbers]))
                          for text, numbers in zip(texts, listed)], dtype=object)

    return scan


def secret_spans(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets`` to ``documents`` (doc_id, text, ...): an array of
    (start, end, kind), in code points, end exclusive.

    Every row given comes back once, repeated rows too.  NULL and empty texts
    hold no secrets.  A row without an id has no place in the index, so all
    rules search it.
    """
    kind = "array<struct<start:bigint,end:bigint,kind:string>>"
    spans = F.pandas_udf(_search(rules, lambda text, found: [
        {"start": start, "end": end, "kind": kind} for start, end, kind in found]), kind)
    return (_ruled(few_at_once(documents), rules)
            .withColumn("secrets", F.coalesce(spans("text", "_rules"), F.array().cast(kind))).drop("_rules"))


def _masked(text: str, found: list[tuple[int, int, str]]) -> str:
    parts, at = [], 0
    for start, end, kind in found:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with each secret replaced by its kind in brackets; where
    secrets overlap, one mark stands for all of them."""
    masked = F.pandas_udf(_search(rules, _masked), "string")
    return (_ruled(few_at_once(with_row(documents, "doc_id", "text")), rules)
            .select(F.col("_row").withField("text", masked("text", "_rules")).alias("_row")).select("_row.*"))


def secret_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its secrets: counts of the base kinds, a digest of
    their spans, and all spans as text."""
    base = [rule.kind for rule in BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256)
    found = secret_spans(read(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *map(count, base), digest.alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
