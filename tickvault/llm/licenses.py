"""License notices, matched by templates with optional and replaceable regions.

In a template ``[words]`` may be absent, ``one|other`` is either word and ``{n}`` stands
for up to ``n`` words of any kind, such as a holder's name. Everything else is mandatory
wording. Licenses that are given by their text are held whole, with all conditions and
the disclaimer; where only the opening sentence matches, that is told apart. Each
template is compiled into an automaton over words, which accepts a place in a text
only if the mandatory words follow one another exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from tickvault.llm.common import map_rows, struct

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Phrases that name a license by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Curly quotation marks, which count as part of a word.
QUOTES = re.compile(rb"\xe2\x80[\x98-\x9f]")
#: The sentences that whole license texts begin with, by label.
OPENINGS = {
    "mit-opening": "permission is hereby granted free of charge to any person obtaining a copy of {12} to deal in {4} without restriction",
    "bsd-opening": "redistribution and use in source and binary forms with or without modification are permitted provided that",
    "isc-opening": "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted",
}
_BSD_CONDITIONS = """ the following conditions are met
    [1] [a] [i] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
    [2] [b] [ii] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
    in the documentation and or other materials provided with the distribution """
_BSD_NAMES = """[3] [4] [c] [iii] neither the name|names of {12} nor the names of its|any|their contributors may be used to endorse or promote products
    derived from this software without specific prior written permission """
_BSD_DISCLAIMER = """this software is provided by {12} as is and any express|expressed or implied warranties including but not limited to
    the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be liable for any
    direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or
    services loss of use data or profits or business interruption however caused and on any theory of liability whether in contract strict
    liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the
    possibility of such damage"""
#: Usual notices, by label.
TEMPLATES = {
    "mit-notice": [
        "released under the [terms of the] mit license",
        "licensed under the [terms of the] mit license",
        OPENINGS["mit-opening"] + """ including without limitation the rights to use copy modify merge publish distribute sublicense and or
        sell copies of {4} and to permit persons to whom {4} is furnished to do so subject to the following conditions
        the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or substantial
        portions of {4} the software is provided as is without warranty of any kind express|expressed or implied including but not limited to
        the warranties of merchantability fitness for a particular purpose and non|noninfringement [infringement]
        in no event shall {12} be liable for any claim damages or other liability whether in an action of contract tort or otherwise
        arising from out of or in connection with the software or the use or other dealings in the software""",
    ],
    "apache-2.0-notice": ["licensed under the apache license version 2 0 [the license]"],
    "gpl-notice": [
        "licensed under the [terms of the] gnu [lesser] general public license [as published by the free software foundation] [either] version {1}",
        "redistribute it and or modify it under the terms of the gnu [lesser] general public license",
    ],
    "cc-notice": ["licensed under [a] [the] cc by [nc] [sa] [nd] {2}", "licensed under [a] [the] creative commons attribution {6} license"],
    "bsd-2-clause-notice": [OPENINGS["bsd-opening"] + _BSD_CONDITIONS + _BSD_DISCLAIMER],
    "bsd-3-clause-notice": [OPENINGS["bsd-opening"] + _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER],
    "isc-notice": [
        OPENINGS["isc-opening"] + """ provided that the above copyright notice and this permission notice appear in all copies
        the software is provided as is and {12} disclaim|disclaims all warranties with regard to this software including all implied
        warranties of merchantability and fitness in no event shall {12} be liable for any special direct indirect or consequential
        damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other
        tortious action arising out of or in connection with the use or performance of this software""",
    ],
}


class Automaton:
    """States are places in a template; each has steps by a word, by any word, or by none."""

    def __init__(self, template: str):
        self.by_word: list[dict[bytes, int]] = [{}]
        self.by_any: list[int | None] = [None]
        self.free: list[list[int]] = [[]]
        optional = None
        for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
            here = len(self.by_word) - 1
            if part == "[":
                optional = here
            elif part == "]":
                self.free[optional].append(here)
            elif part[0] == "{":
                first = here
                for state in range(first, first + int(part[1:-1])):
                    after = self._add()
                    self.by_any[state] = after
                last = len(self.by_word) - 1
                for state in range(first, last):
                    self.free[state].append(last)
            else:
                after = self._add()
                self.by_word[here] |= dict.fromkeys(part.encode().split(b"|"), after)
        self.end = len(self.by_word) - 1
        self.first = next(iter(self.by_word[0]))  # a template starts with a mandatory word

    def _add(self) -> int:
        self.by_word.append({})
        self.by_any.append(None)
        self.free.append([])
        return len(self.by_word) - 1

    def _reach(self, states: set[int]) -> set[int]:
        open_, seen = list(states), set(states)
        while open_:
            for after in self.free[open_.pop()]:
                if after not in seen:
                    seen.add(after)
                    open_.append(after)
        return seen

    def match(self, words: list[bytes], start: int) -> int | None:
        """Where the longest match that begins at ``start`` ends, or None."""
        states, end = self._reach({0}), None
        for at in range(start, len(words)):
            word = words[at]
            states = {s for state in states for s in (self.by_word[state].get(word), self.by_any[state]) if s is not None}
            if not states:
                break
            states = self._reach(states)
            if self.end in states:
                end = at + 1
        return end


def scan_words(words: list[bytes], automata: list[tuple[str, Automaton]]) -> list[tuple[str, int, int]]:
    """``(label, start, end)`` of every template found."""
    places: dict[bytes, list[int]] = {a.first: [] for _, a in automata}
    for i, word in enumerate(words):
        if word in places:
            places[word].append(i)
    return [(label, i, end) for label, a in automata for i in places[a.first] if (end := a.match(words, i))]


def scan_licenses(df: DataFrame, templates: dict[str, list[str]] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scan every text for license phrases and notices.

    Returns the id, ``n_words``, ``phrases``, ``notices`` and ``openings``, arrays of
    ``label``, ``start`` and ``end`` in words from 0. Openings are those that no whole
    notice follows from; own ``templates`` have none. Null and empty texts have no words
    and nothing found; repeated rows return repeatedly.
    """
    sentences = {} if templates else OPENINGS
    chosen = [(label, t) for label, texts in (templates or TEMPLATES).items() for t in texts]

    def rows(stream):
        automata = [(label, Automaton(t)) for label, t in chosen]
        phrases = [(label, Automaton(p)) for p, label in PHRASES.items()]
        openings = [(label, Automaton(t)) for label, t in sentences.items()]
        starts = {a.first for _, a in automata + phrases + openings}
        for key, text in stream:
            data = (text or "").encode().lower()  # bytes: only A-Z change
            words = WORD.findall(data)
            named = whole = begun = []
            if any(s in data for s in starts):
                bare = [QUOTES.sub(b"", w) for w in words] if QUOTES.search(data) else words
                named, whole = scan_words(words, phrases), scan_words(bare, automata)
                at = {start for _, start, _ in whole}
                begun = [x for x in scan_words(bare, openings) if x[1] not in at]
            yield key, len(words), *([{"label": x, "start": s, "end": e} for x, s, e in group] for group in (named, whole, begun))

    found = "array<struct<label:string,start:long,end:long>>"
    return map_rows(df.select(id_col, text_col), rows, struct(df, id_col, f"n_words long, phrases {found}, notices {found}, openings {found}"))
