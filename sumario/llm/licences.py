"""Recognise licences by their sentences.

A text is cut into sentences; each that is known, once normalised, becomes the
identifier of a licence sentence.  A licence is a rule: an ordered sequence of
identifiers.  Rules match on the sequence of the identifiers of a text, so
line breaks, case, punctuation and spacing don't matter, and neither do
sentences that no rule knows, such as names and years.  A ``*`` in a known
sentence stands for any name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from .common import few_at_once, read

# Known licence sentences by identifier, as the public licence texts have them.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-title": "The MIT License (MIT)",
    "mit-title-2": "MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-include": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-redistribute-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-redistribute-2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "cc-by-nc-4-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-4-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-4-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-4-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-4-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-4-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "bsd-permit": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of * nor the names of * contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "rights-reserved": "All rights reserved.",
    "rights-reserved-by": "Copyright * all rights reserved.",
    "lgpl-redistribute-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-redistribute-3": "This * is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-redistribute-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc0-waiver": "To the extent possible under law, * waived all copyright and related or neighboring rights to *",
    "unlicense-release": "This is free and unencumbered software released into the public domain.",
    "apache-title": "Apache License Version 2.0, January 2004",
    "gpl-title-3": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "gpl-title-2": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "lgpl-title-3": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl-title-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "agpl-title-3": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "mpl-title": "Mozilla Public License Version 2.0",
    "cc0-title": "CC0 1.0 Universal",
}

# Licences by the ordered sentences that state them; of two rules that match at
# one place, the longer counts.
RULES = [
    ("MIT", ["mit-notice"]), ("MIT", ["mit-notice-2"]), ("MIT", ["mit-grant", "mit-include", "mit-warranty"]),
    ("MIT", ["mit-title", "mit-grant", "mit-include", "mit-warranty"]),
    ("MIT", ["mit-title-2", "mit-grant", "mit-include", "mit-warranty"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-notice"]), ("Apache-2.0", ["apache-header", "apache-comply"]),
    ("Apache-2.0", ["apache-header", "apache-comply", "apache-copy"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-3.0-or-later", ["gpl-redistribute-3"]), ("GPL-3.0-or-later", ["gpl-redistribute-3", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl-redistribute-2"]), ("GPL-2.0-or-later", ["gpl-redistribute-2", "gpl-warranty"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-notice"]), ("CC-BY-NC-4.0", ["cc-by-nc-4-long"]),
    ("CC-BY-4.0", ["cc-by-4-notice"]), ("CC-BY-4.0", ["cc-by-4-long"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-notice"]), ("CC-BY-SA-4.0", ["cc-by-sa-4-long"]),
    ("BSD-2-Clause", ["bsd-permit", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-permit", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("LGPL-2.1-or-later", ["lgpl-redistribute-2.1"]), ("LGPL-3.0-or-later", ["lgpl-redistribute-3"]),
    ("AGPL-3.0-or-later", ["agpl-redistribute-3"]), ("AGPL-3.0-or-later", ["agpl-redistribute-3", "gpl-warranty"]),
    ("MPL-2.0", ["mpl-notice"]), ("CC0-1.0", ["cc0-waiver"]), ("Unlicense", ["unlicense-release"]),
    # Whole licence texts; most end by showing the notice to put into a program.
    ("Apache-2.0", ["apache-title"]), ("Apache-2.0", ["apache-title", "apache-header", "apache-comply", "apache-copy"]),
    ("GPL-3.0-only", ["gpl-title-3"]), ("GPL-3.0-only", ["gpl-title-3", "gpl-redistribute-3", "gpl-warranty"]),
    ("GPL-2.0-only", ["gpl-title-2"]), ("GPL-2.0-only", ["gpl-title-2", "gpl-redistribute-2", "gpl-warranty"]),
    ("LGPL-3.0-only", ["lgpl-title-3"]),
    ("LGPL-2.1-only", ["lgpl-title-2.1"]), ("LGPL-2.1-only", ["lgpl-title-2.1", "lgpl-redistribute-2.1"]),
    ("AGPL-3.0-only", ["agpl-title-3"]), ("AGPL-3.0-only", ["agpl-title-3", "agpl-redistribute-3", "gpl-warranty"]),
    ("MPL-2.0", ["mpl-title"]), ("MPL-2.0", ["mpl-title", "mpl-notice"]), ("CC0-1.0", ["cc0-title"]),
    ("All-Rights-Reserved", ["rights-reserved"]), ("All-Rights-Reserved", ["rights-reserved-by"]),
]
# BSD texts customarily start by reserving the rights that they then grant.
RULES += [(licence, [reserved, *rule]) for licence, rule in RULES if licence.startswith("BSD")
          for reserved in ("rights-reserved", "rights-reserved-by")]

_WORDS = re.compile(r"[^\W_]+")
# A sentence ends at its mark or at a line break; one that the line break only
# wraps is put together again by joining neighbours.
_PIECE = re.compile(r"[^\n.!?;:]+(?:[.!?;:](?!\s|$)[^\n.!?;:]*)*")
_RESERVED = "All-Rights-Reserved"
_BLANK_LINE = re.compile(r"\n[^\S\n]*\n")
MATCH_SCHEMA = "doc_id bigint, licence string, sentences array<string>, start bigint, end bigint"


def _normal(text: str) -> str:
    return " ".join(_WORDS.findall(text.lower()))


class SentenceIndex:
    """Known sentences by their normal form, cut into pieces as texts are."""

    def __init__(self, sentences: dict[str, str] = SENTENCES):
        whole = {name: [_normal(part) for part in text.split("*")] for name, text in sentences.items()}
        self.known = {parts[0]: name for name, parts in whole.items() if len(parts) == 1}
        # Sentences with a name in them, by their first word.
        self.named: dict[str, list[tuple[list[str], str]]] = {}
        for name, parts in whole.items():
            if len(parts) > 1:
                self.named.setdefault(parts[0].split()[0], []).append((parts, name))
        self.firsts = {text.split()[0] for text in self.known} | set(self.named)
        self.longest = max(map(len, self.known), default=0)
        # A text without the longest word of any sentence holds none of them.
        self.signs = {max(" ".join(parts).split(), key=len) for parts in whole.values()}

    def sequence(self, text: str) -> list[tuple[str, int, int]]:
        """The known sentences of ``text`` in order, with their code points."""
        lower = text.lower()
        if not any(sign in lower for sign in self.signs):
            return []
        pieces = [(n, p.start(), p.end()) for p in _PIECE.finditer(text) if (n := _normal(p.group()))]
        found, at, paragraph = [], 0, (0, "", {})
        while at < len(pieces):
            best, joined, first = None, "", pieces[at][0].split(" ", 1)[0]
            if first in self.firsts:
                for end in range(at, len(pieces)):
                    joined = f"{joined} {pieces[end][0]}".strip()
                    if len(joined) > self.longest:
                        break
                    if joined in self.known:
                        best = (self.known[joined], end)
            if best is None and first in self.named:
                if at >= paragraph[0]:
                    paragraph = self._paragraph(text, pieces, at)
                best = self._with_name(first, at, paragraph)
            if best:
                found.append((best[0], pieces[at][1], pieces[best[1]][2]))
                at = best[1]
            at += 1
        return found

    @staticmethod
    def _paragraph(text: str, pieces: list[tuple[str, int, int]], at: int) -> tuple[int, str, dict[int, int]]:
        """From piece ``at`` to the next blank line: the piece after it, the
        normal form, and the place in it where each piece ends."""
        end = at + 1
        while end < len(pieces) and not _BLANK_LINE.search(text, pieces[end - 1][2], pieces[end][1]):
            end += 1
        places = accumulate(len(piece) + 1 for piece, _, _ in pieces[at:end])
        return end, " ".join(piece for piece, _, _ in pieces[at:end]), {place - 1: at + i for i, place in enumerate(places)}

    def _with_name(self, first: str, at: int, paragraph: tuple[int, str, dict[int, int]]) -> tuple[str, int] | None:
        """The sentence with a name that starts at piece ``at``, and the piece
        that ends it.  A name may have any length within its paragraph."""
        _, whole, ends = paragraph
        start = next((place + 1 for place, piece in ends.items() if piece == at - 1), 0)
        for parts, name in self.named[first]:
            place = start + len(parts[0])
            if not whole.startswith(parts[0] + " ", start):
                continue
            for part in parts[1:-1]:
                found = whole.find(f" {part} ", place + 2)
                place = found + 1 + len(part) if found >= 0 else len(whole)
            # The sentence ends where a piece does.
            end = place + 1
            while (end := whole.find(f" {parts[-1]}" if parts[-1] else " ", end + 1)) >= 0 and parts[-1]:
                if end + 1 + len(parts[-1]) in ends:
                    return name, ends[end + 1 + len(parts[-1])]
            if not parts[-1] and place + 1 < len(whole):
                return name, min(piece for stop, piece in ends.items() if stop > place + 1)
        return None


def licences_in(text: str, index: SentenceIndex, rules: list[tuple[str, list[str]]]) -> list[tuple]:
    """(licence, sentence identifiers, start, end) of each rule that matches."""
    sequence, found, at = index.sequence(text), [], 0
    names = [name for name, _, _ in sequence]
    while at < len(names):
        fits = [(licence, rule) for licence, rule in rules if names[at:at + len(rule)] == rule]
        if fits:
            licence, rule = max(fits, key=lambda fit: len(fit[1]))
            found.append((licence, rule, sequence[at][1], sequence[at + len(rule) - 1][2]))
            at += len(rule) - 1
        at += 1
    # Rights that a licence after them grants aren't reserved.
    last = max((n for n, match in enumerate(found) if match[0] != _RESERVED), default=-1)
    return [match for n, match in enumerate(found) if match[0] != _RESERVED or n > last]


def licence_matches(documents: DataFrame, sentences: dict[str, str] = SENTENCES,
                    rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """One row for each licence statement in the whole text of ``documents``
    (doc_id, text, ...): the licence, the sentences that state it, and the code
    points it spans, end exclusive.

    Texts without one, and NULL and empty texts, give no row.  Repeated rows
    give their matches each time, and rows without an id a NULL doc_id.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = SentenceIndex(sentences)
        for batch in batches:
            yield pd.DataFrame(
                [(doc, *match) for doc, text in zip(batch["doc_id"].astype("Int64"), batch["text"])
                 if text for match in licences_in(text, index, rules)],
                columns=["doc_id", "licence", "sentences", "start", "end"]).astype({"doc_id": "Int64"})

    return few_at_once(documents).select("doc_id", "text").mapInPandas(scan, MATCH_SCHEMA)


def licence_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence statement in the documents."""
    return licence_matches(read(spark, source_dir, "documents"))
