"""Finding licence wording in texts with templates.

A template is wording with three kinds of markup: ``[...]`` holds words that may be
left out, ``(...|...)`` holds alternatives, and ``{n}`` stands for up to ``n`` words of
any kind, such as a name.  Alternatives may stand inside optional words.  All other words are mandatory and must follow one another exactly; case, punctuation
and spacing don't count.  Each template is compiled to an automaton over words that
reads a text from each place where the template can begin.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import words


class Template(NamedTuple):
    label: str
    text: str
    kind: str = "notice"  # "phrase": a bare name; "notice": wording that grants a licence


# Names of licences.
PHRASES = [
    Template("mit", "mit license", "phrase"),
    Template("apache", "apache license", "phrase"),
    Template("gpl", "general public license", "phrase"),
]

_GRANTED = "(licensed|released|distributed|published|available|provided|offered|covered|modify {3}|redistribute {3}) "
_LICENSE = "(license|licence)"

# Notices that put a text under a licence, and wording that only the licences' own texts have.
NOTICES = [
    Template("mit-notice", "[licensed] [released] [distributed] under the [terms of the] mit license"),
    Template("mit-notice", _GRANTED + "under [the] [terms of the] mit"),
    Template("apache-2.0-notice", f"under [the] [terms of the] apache [software] [{_LICENSE}] [version] [v] (2|v2) [0] [{_LICENSE}]"),
    Template(
        "gpl-notice",
        _GRANTED + "under [the] [terms of] [the] [version {4} of the] [gnu] [(lesser|library|affero)] "
        "(general public license|general public licence|gpl|lgpl|agpl|gplv2|gplv3|lgplv2|lgplv3|agplv3) "
        "[as published by the free software foundation] [either] [version {1}]",
    ),
    Template("mpl-notice", f"(subject to|under) the [terms of the] mozilla public {_LICENSE} [(version|v)] [(1|2) (0|1)]"),
    Template("bsd-notice", f"under (a|the) [terms of the] {{3}} bsd {{3}} {_LICENSE}"),
    Template("bsd-notice", f"governed by a bsd [style] {_LICENSE}"),
    Template("isc-notice", f"under the [terms of the] isc {_LICENSE}"),
    Template(
        "cc-notice",
        _GRANTED + "under [(a|an|the)] [terms of (a|the)] (creative commons|cc|cc0) [(by|attribution)] "
        "[(nc|noncommercial|non commercial)] [(nd|noderivs|noderivatives|no derivatives|no derivative works)] "
        f"[(sa|sharealike|share alike)] [(zero|0)] [(1|2|3|4) (0|1|5)] [{{2}} {_LICENSE}]",
    ),
    Template("cc-notice", "creativecommons org (licenses|publicdomain) {3} (1|2|3|4) (0|1|5)"),
    *(
        Template(f"{label}-notice", f"spdx license identifier {names}")
        for label, names in {
            "mit": "[apache 2 0 or] mit", "apache-2.0": "[mit or] apache 2 0", "gpl": "(gpl|lgpl|agpl)", "mpl": "mpl",
            "bsd": "(bsd|0bsd)", "isc": "isc", "cc": "(cc|cc0)",
        }.items()
    ),
    Template(
        "mit-text",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files [the software] to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
        "and this permission notice [including the next paragraph] shall be included in all copies or substantial portions "
        "of the software",
    ),
    Template(
        "bsd-text",
        "redistribution and use [of this software] in source and binary forms with or without modification are permitted "
        "[subject to the limitations in the disclaimer below] provided that the following conditions are met "
        "{1} redistributions of source code must retain the above copyright notice this list of conditions and the following "
        "disclaimer [{1} redistributions in binary form must reproduce the above copyright notice this list of conditions and "
        "the following disclaimer in the documentation and or other materials provided with the distribution] "
        "[{1} neither the name of {20} may be used to endorse or promote products derived from this software without specific "
        "prior written permission]",
    ),
    Template(
        "isc-text",
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "bsd-text",  # without conditions
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted "
        "the software is provided as is",
    ),
    Template(
        "apache-2.0-text",
        "license shall mean the terms and conditions for use reproduction and distribution as defined by sections 1 through 9 "
        "of this document",
    ),
    Template("gpl-text", "general public (license is|licenses are) intended to guarantee your freedom to share and change"),
    Template(
        "gpl-text",
        "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu "
        "general public license",
    ),
    Template("mpl-text", "covered software means source code form to which the initial contributor has attached the notice in exhibit a"),
    Template("mpl-text", "covered code means the original code or modifications or the combination of the original code and modifications"),
    Template("cc-text", "creative commons corporation [creative commons] is not a law firm and does not provide legal services"),
    Template("cc-text", "the work as defined below is provided under the terms of this creative commons public license"),
    Template("cc-text", "by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this creative commons"),
]

# Wording that takes a notice back: shortly before it, and right after it ("MIT-style terms").
_DENIED = {b"not", b"never", b"cannot", b"neither", b"nor", b"isn", b"aren", b"wasn"}
_LIKENED = {b"style", b"like", b"compatible"}
_DENIED_WITHIN = 3  # words

MATCHES = "n_words long, matches array<struct<label: string, kind: string, first: long, words: int>>"


class TokenAutomaton:
    """Accepts the word sequences that a template describes."""

    def __init__(self, template: str):
        self._next: list[list[tuple[bytes | None, int]]] = [[]]  # by place: (word or None for any, place after it)
        self._skips: list[list[int]] = [[]]  # by place: places reached without a word
        opened = fork = None
        ends: list[int] = []  # of the alternatives read so far
        for token in re.findall(r"[\[\]()|]|\{\d+\}|[^\[\](){}|]+", template):
            if token == "[":
                opened = len(self._next) - 1
            elif token == "]":
                self._skips[opened].append(len(self._next) - 1)
            elif token == "(":
                fork, ends = len(self._next) - 1, []
            elif token == "|":
                ends.append(len(self._next) - 1)
                self._place()
                self._skips[fork].append(len(self._next) - 1)
            elif token == ")":
                self._place()
                for end in (*ends, len(self._next) - 2):
                    self._skips[end].append(len(self._next) - 1)
            elif token[0] == "{":
                end = len(self._next) - 1 + int(token[1:-1])
                for _ in range(int(token[1:-1])):
                    self._skips[len(self._next) - 1].append(end)
                    self._step(None)
            else:
                for word in words(token):
                    self._step(word)
        self._final = len(self._next) - 1
        self._moves: dict[tuple[frozenset[int], bytes | None], frozenset[int]] = {}
        self._named = {w for steps in self._next for w, _ in steps if w}
        self.start = self._closed({0})
        self.first_words = {w for place in self.start for w, _ in self._next[place]}

    def _step(self, word: bytes | None) -> None:
        self._next[-1].append((word, len(self._next)))
        self._place()

    def _place(self) -> None:
        self._next.append([])
        self._skips.append([])

    def _closed(self, places: set[int]) -> frozenset[int]:
        waiting = list(places)
        while waiting:
            for place in self._skips[waiting.pop()]:
                if place not in places:
                    places.add(place)
                    waiting.append(place)
        return frozenset(places)

    def match(self, text: Sequence[bytes], start: int) -> int:
        """Words in the longest match that begins at ``start``; 0 if there is none."""
        state, longest = self.start, 0
        for i in range(start, len(text)):
            word = text[i] if text[i] in self._named else None
            after = self._moves.get((state, word))
            if after is None:
                after = self._closed({n for place in state for w, n in self._next[place] if w is None or w == word})
                self._moves[state, word] = after
            if not after:
                break
            state = after
            if self._final in state:
                longest = i + 1 - start
        return longest


def _grants(text: Sequence[bytes], first: int, n: int) -> bool:
    """Whether the words around a notice leave it standing."""
    return _DENIED.isdisjoint(text[max(0, first - _DENIED_WITHIN) : first]) and _LIKENED.isdisjoint(text[first + n : first + n + 1])


class LicenseScanner:
    """Finds every place where one of some templates matches."""

    def __init__(self, templates: Sequence[Template]):
        self._templates = [(t, TokenAutomaton(t.text)) for t in templates]
        self._by_first: dict[bytes, list[tuple[Template, TokenAutomaton]]] = {}
        for template, automaton in self._templates:
            if None in automaton.first_words or not automaton.first_words:
                raise ValueError(f"template {template.label} must begin with a word")
            for word in automaton.first_words:
                self._by_first.setdefault(word, []).append((template, automaton))

    def scan(self, text: str | None) -> tuple[int, list[tuple[str, str, int, int]]]:
        """The number of words, and label, kind, first word and length of each match."""
        found = words(text)
        starts = self._by_first
        return len(found), [
            (template.label, template.kind, i, n)
            for i in [i for i, w in enumerate(found) if w in starts]
            for template, automaton in starts[found[i]]
            if (n := automaton.match(found, i)) and (template.kind != "notice" or _grants(found, i, n))
        ]


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = (*PHRASES, *NOTICES), doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_words`` and ``matches`` (label, kind, first word, number of words) of every row.

    Null and empty texts have no words and no matches.
    """

    @F.pandas_udf(MATCHES)
    def scan(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner(templates)
        for texts in parts:
            rows = [scanner.scan(t) for t in texts]
            matches = [[dict(zip(("label", "kind", "first", "words"), m, strict=True)) for m in row[1]] for row in rows]
            yield pd.DataFrame({"n_words": [r[0] for r in rows], "matches": matches})

    return documents.select(F.col(doc_id).alias("doc_id"), scan(F.col(text)).alias("s")).select("doc_id", "s.*")
