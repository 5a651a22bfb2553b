"""Find passages that repeat across documents, edits included.

Some k-mers of each text, chosen by their hash so that equal passages choose
equal ones, are its seeds.  Each seed is tied to its first holder, and to the
first of those holders where the words after it are the same too, for a short
and a long run of words.  So documents that share a long passage meet, even if
others hold its parts, and a passage in n documents gives a few times n matches
and not all pairs.  The matches between
two documents are chained: both positions must rise, and gaps cost.  The best
predecessor of a match comes from a Fenwick tree of prefix maxima.  Chains are
then aligned on the words themselves and grown at both ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SPACES, read, stored, whole_groups
from .words import gram_hashes, run_hashes, word_hashes

SEED_WORDS = 5
# Of this many k-mers in a row, the one with the least hash is a seed.
WINDOW = 5
LEAST_WORDS = 50
SHORT_RUN = 16
IDENTITY = 0.8
GAP_COST = 0.05
WIDEST_GAP = 100
# More unequal words than this between two seeds can end a passage.
WIDEST_CHANGE = 8
# At the ends of a passage, an unequal word outweighs so many equal ones.
EDIT_COSTS = (1, 2)
# Seeds are handed on in pieces of about this many.
SEEDS_AT_ONCE = 1_000_000
# A task ties the seeds of about so many bytes of text.
TASK_BYTES = 1 << 26
_SEED_TYPES = {"seeds": np.uint64, "docs": np.int64, "places": np.uint32, "short_runs": np.uint32, "long_runs": np.uint32}


def seeds_of(text: str, least_words: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and word positions of the seeds of a text, and short hashes of
    the short and the long run of words that each one starts."""
    words = word_hashes(text)
    grams = gram_hashes(words, SEED_WORDS)
    if len(grams) < WINDOW:
        return grams[:0], np.empty(0, dtype=np.uint32), *[np.empty(0, dtype=np.uint32)] * 2
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    # A passage of the least length has a seed that starts a long run in it.
    runs = run_hashes(words, places, SHORT_RUN, max(least_words - WINDOW + 1, SHORT_RUN))
    return grams[places], places.astype(np.uint32), *[run.astype(np.uint32) for run in runs]


def _packed(found: list[tuple[np.ndarray, ...]], ranges: int) -> pd.DataFrame:
    """Seeds as bytes, in one row for each range of their hashes."""
    columns = [np.concatenate(column) for column in zip(*found)]
    at = (columns[0] % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(at, kind="stable")
    columns, at = [column[order] for column in columns], at[order]
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    return pd.DataFrame({"range": at[starts]} | {
        name: [part.tobytes() for part in np.split(column, starts[1:])] for name, column in zip(_SEED_TYPES, columns)})


def ties(seeds: np.ndarray, docs: np.ndarray, places: np.ndarray, *runs: np.ndarray) -> pd.DataFrame:
    """Each seed with its place in the first document that holds it, and in the
    first that holds it with the same run of words, for each kind of run."""
    order = np.argsort(seeds)
    sorted_seeds = seeds[order]
    same = sorted_seeds[1:] == sorted_seeds[:-1]
    shared = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    seeds, docs, places = seeds[shared], docs[shared], places[shared]
    out = []
    for run in (np.zeros(len(shared), dtype=np.uint32), *(run[shared] for run in runs)):
        order = np.lexsort((places, docs, run, seeds))
        s, r = seeds[order], run[order]
        new = np.concatenate([[True], (s[1:] != s[:-1]) | (r[1:] != r[:-1])])[:len(s)]
        first = order[np.maximum.accumulate(np.where(new, np.arange(len(s)), 0))]
        other = docs[order] != docs[first]
        order, first = order[other], first[other]
        out.append(pd.DataFrame({"doc": docs[order], "place": places[order].astype(np.int32),
                                 "other": docs[first], "other_place": places[first].astype(np.int32)}))
    return pd.concat(out, ignore_index=True).drop_duplicates()


def chains(xs: list[int], ys: list[int], weight: float = SEED_WORDS, gap_cost: float = GAP_COST) -> list[list[int]]:
    """Collinear chains of the matches (x, y), given by rising x; each is a
    list of match numbers, and no match is in two."""
    ranks = {y: rank for rank, y in enumerate(sorted(set(ys)), 1)}
    # tree[r]: the best (score before gap costs, match) among some lower ranks.
    tree: list[tuple[float, int]] = [(-1.0, -1)] * (len(ranks) + 1)
    scores, before, waiting = [], [], []
    for match, (x, y) in enumerate(zip(xs, ys)):
        # Matches at the same x can't follow each other.
        while waiting and xs[waiting[0]] < x:
            ready = waiting.pop(0)
            entry, rank = (scores[ready] + gap_cost * (xs[ready] + ys[ready]), ready), ranks[ys[ready]]
            while rank < len(tree):
                tree[rank] = max(tree[rank], entry)
                rank += rank & -rank
        best, rank = (-1.0, -1), ranks[y] - 1
        while rank:
            best = max(best, tree[rank])
            rank -= rank & -rank
        gain = best[0] - gap_cost * (x + y)
        scores.append(weight + max(gain, 0.0))
        before.append(best[1] if gain > 0 else -1)
        waiting.append(match)
    used, found = set(), []
    for match in sorted(range(len(xs)), key=lambda m: -scores[m]):
        chain = []
        while match >= 0 and match not in used:
            used.add(match)
            chain.append(match)
            match = before[match]
        if chain:
            chain.reverse()
            # A long chain can pay for any gap, but such a gap ends a passage.
            cuts = [0, *(i for i in range(1, len(chain)) if max(
                xs[chain[i]] - xs[chain[i - 1]], ys[chain[i]] - ys[chain[i - 1]]) > WIDEST_GAP), len(chain)]
            found += [chain[a:b] for a, b in zip(cuts, cuts[1:])]
    return found


# The chains of two documents: the first and last word of their seeds on each
# side, then as 32-bit numbers the seeds in each chain and their words.
CHAIN_SCHEMA = ("doc bigint, other bigint, x_first int, x_last int, y_first int, y_last int, "
                "lengths binary, xs binary, ys binary")


def _chained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chains of the matches of a partition, sorted by pair and position."""
    for frame in whole_groups(batches, "pair"):
        pairs, out = frame["pair"].to_numpy(), []
        starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1], [True]]))
        columns = {c: frame[c].to_numpy() for c in ("doc", "other", "place", "other_place")}
        # Equal steps on both sides, each worth less than the seed it comes from,
        # leave a single chain.
        step = np.diff(columns["place"], append=0)
        plain = (step > 0) & (step == np.diff(columns["other_place"], append=0)) & (2 * GAP_COST * step < SEED_WORDS)
        plain[starts[1:] - 1] = True
        for start, end, single in zip(starts, starts[1:], np.logical_and.reduceat(plain, starts[:-1])):
            xs, ys = columns["place"][start:end].tolist(), columns["other_place"][start:end].tolist()
            kept = [range(end - start)] if single else sorted(chains(xs, ys), key=lambda c: (-len(c), xs[c[0]]))
            order = [match for chain in kept for match in chain]
            out.append((columns["doc"][start], columns["other"][start], min(xs), max(xs), min(ys), max(ys),
                        *(np.array(part, dtype=np.int32).tobytes() for part in (
                            [len(chain) for chain in kept], [xs[m] for m in order], [ys[m] for m in order]))))
        yield pd.DataFrame(out, columns=[name.split()[0] for name in CHAIN_SCHEMA.split(", ")])


def _common(a: list[str], b: list[str]) -> int:
    """Words that two short stretches share in order."""
    if a == b:
        return len(a)
    if len(a) == len(b):
        same = sum(x == y for x, y in zip(a, b))
        if same * 2 >= len(a):
            return same
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for at, y in enumerate(b, 1):
            last, row[at] = row[at], last + 1 if x == y else max(row[at], row[at - 1])
    return row[-1]


def _grown(a: list[str], b: list[str], cost: float) -> tuple[int, int]:
    """How far two stretches run alike from their start, if an unequal word
    outweighs ``cost`` equal ones: the length and the equal words in it."""
    shorter = min(len(a), len(b))
    if a[:shorter] == b[:shorter]:
        return shorter, shorter
    best, score, top, same = (0, 0), 0.0, 0.0, 0
    for at, (x, y) in enumerate(zip(a, b), 1):
        same += x == y
        score += 1 if x == y else -cost
        if score > top:
            best, top = (at, same), score
        elif score < top - WIDEST_CHANGE * cost:
            break
    return best


def passages_around(a: list[str], b: list[str], xs: list[int], ys: list[int], least_words: int = LEAST_WORDS,
                    identity: float = IDENTITY) -> list[tuple[int, int, int, int, int]]:
    """(start and end in ``a``, start and end in ``b``, equal words) of each
    passage along a chain of seeds.

    A chain can run from one passage into the next, so it is cut at stretches
    that are mostly unequal, and where it is least alike if it fails as a whole.
    """
    same = [_common(a[x:next_x], b[y:next_y]) for x, next_x, y, next_y in zip(xs, xs[1:], ys, ys[1:])]
    unequal = [max(next_x - x, next_y - y) - alike for x, next_x, y, next_y, alike in zip(xs, xs[1:], ys, ys[1:], same)]
    cuts = [0, *(i for i, (alike, other) in enumerate(zip(same, unequal), 1)
                 if other > WIDEST_CHANGE and other > alike - SEED_WORDS), len(xs)]
    found, left = [], list(zip(cuts, cuts[1:]))
    while left:
        first, end = left.pop()
        last = end - 1
        # Grown far at first; if that takes in too many changes, less far.
        for cost in (*EDIT_COSTS, identity / max(1 - identity, 1e-3)):
            before, before_same = _grown(a[:xs[first]][::-1], b[:ys[first]][::-1], cost)
            after, after_same = _grown(a[xs[last]:], b[ys[last]:], cost)
            x, end_x, y, end_y = xs[first] - before, xs[last] + after, ys[first] - before, ys[last] + after
            equal = before_same + after_same + sum(same[first:last])
            alike = equal >= identity * max(end_x - x, end_y - y)
            if alike or end_x - x < least_words:
                break
        if end_x - x < least_words:
            continue
        if alike:
            found.append((x, end_x, y, end_y, equal))
        elif first < last:
            cut = max(range(first, last), key=unequal.__getitem__) + 1
            left += [(first, cut), (cut, end)]
    return found


def repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS, identity: float = IDENTITY) -> DataFrame:
    """Passages of ``documents`` (doc_id, text, ...) that another one holds too.

    Each row ties a passage, in words from ``start_word`` to ``end_word``
    (exclusive), to the same one in a document that holds its seeds, or longer
    runs of its words, first.
    Passages have at least ``least_words`` words, of which a share of
    ``identity`` is equal.  Every holder but the first has a row.  NULL, empty
    and short texts have no passages.  Rows equal in doc_id and text are one
    document; rows without an id are documents with a NULL doc_id.
    """
    texts = documents.where(F.col("text").isNotNull()).select(
        F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "text")

    # Tasks grow in number with the texts, not in size.  Several ranges for each
    # make them about even.
    usual = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(usual, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TASK_BYTES)
    ranges = 4 * tasks

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, count = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc"].to_numpy(), batch["text"]):
                seeds, *rest = seeds_of(text, least_words)
                if len(seeds):
                    found.append((seeds, np.full(len(seeds), doc), *rest))
                    count += len(seeds)
                if count >= SEEDS_AT_ONCE:
                    yield _packed(found, ranges)
                    found, count = [], 0
        if found:
            yield _packed(found, ranges)

    def tied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "range"):
            for _, rows in frame.groupby("range"):
                found = ties(*(np.frombuffer(b"".join(rows[name]), dtype=kind) for name, kind in _SEED_TYPES.items()))
                for start in range(0, len(found), SEEDS_AT_ONCE):
                    yield found.iloc[start:start + SEEDS_AT_ONCE]

    seeds = texts.select("doc", "text").mapInPandas(scan, "range bigint, " + ", ".join(f"{name} binary" for name in _SEED_TYPES))
    dealt = seeds.repartition("range") if tasks == usual else seeds.repartition(tasks, "range")
    matches = (dealt.sortWithinPartitions("range")
               .mapInPandas(tied, "doc bigint, place int, other bigint, other_place int")
               .withColumn("pair", F.xxhash64("doc", "other")))
    found = stored(matches.repartition("pair").sortWithinPartitions("pair", "place", "other_place")
                   .mapInPandas(_chained, CHAIN_SCHEMA), "chains")

    def first_word(side: str) -> Column:
        return F.greatest(F.col(f"{side}_first") - least_words, F.lit(0))

    # Words one space apart, so that stretches can be cut out by counting spaces.
    lines = texts.select("doc", "doc_id", F.regexp_replace(
        F.btrim("text", F.lit(SPACES)), f"[{SPACES[1:]}][{SPACES}]*| [{SPACES}]+", " ").alias("line"))

    def words(side: str) -> Column:
        """The words around all chains of a pair, in one line."""
        start = first_word(side)
        count = F.col(f"{side}_last") + least_words + SEED_WORDS - start
        before = F.call_function("substring_index", F.col("line"), F.lit(" "), start)
        rest = F.when(start == 0, F.col("line")).otherwise(F.substr("line", F.length(before) + 2))
        return F.call_function("substring_index", rest, F.lit(" "), count)

    one = found.join(lines, "doc").select("doc_id", *found.columns[1:], words("x").alias("a"))
    others = lines.select(F.col("doc").alias("other"), F.col("doc_id").alias("other_doc_id"), "line")
    both = one.join(others, "other").select(
        "doc_id", "other_doc_id", "lengths", "xs", "ys", "a", words("y").alias("b"),
        first_word("x").alias("x0"), first_word("y").alias("y0"))

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                a, b = row.a.split(" "), row.b.split(" ")
                done = np.zeros(len(a), dtype=bool)
                ends = np.cumsum(np.frombuffer(row.lengths, np.int32))[:-1]
                places = (np.split(np.frombuffer(column, np.int32) - first, ends)
                          for column, first in ((row.xs, row.x0), (row.ys, row.y0)))
                for xs, ys in zip(*places):
                    if done[xs].all():
                        continue
                    for start, end, other_start, other_end, same in passages_around(
                            a, b, xs.tolist(), ys.tolist(), least_words, identity):
                        if not done[start:end].all():
                            done[start:end] = True
                            out.append((row.doc_id, start + row.x0, end + row.x0, row.other_doc_id,
                                        other_start + row.y0, other_end + row.y0, same))
            yield pd.DataFrame(out, columns=["doc_id", "start_word", "end_word", "other_doc_id", "other_start",
                                             "other_end", "equal_words"]).astype({"doc_id": "Int64", "other_doc_id": "Int64"})

    return both.mapInPandas(aligned, "doc_id bigint, start_word bigint, end_word bigint, other_doc_id bigint, "
                                     "other_start bigint, other_end bigint, equal_words bigint").distinct()


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repeated passage of 50 words or more in the documents."""
    return repeated_passages(read(spark, source_dir, "documents"))
