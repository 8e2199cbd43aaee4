"""License scan by template matching.

A license template is text with two kinds of markup: ``<<optional>> ...
<</optional>>`` may be left out, and ``<<var N>>`` stands for up to N words of
any wording, such as the names of copyright holders. Each template is compiled
once into a chain automaton over words. A text contains the license when the
automaton can walk it from the first to the last mandatory word without any
other deviation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, SparkSession

from millwright.llm.frames import arrow_column, slices, utf8

#: Bytes that separate words: ASCII except digits and letters. Capitals become small letters.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_MARKUP = re.compile(r"<<(optional|/optional|var \d+)>>")

#: Short statements that name a license, as (label, wording).
PHRASES: tuple[tuple[str, str], ...] = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

#: License texts and notices in their public wording, as (label, template).
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("gpl", "licensed under the <<optional>>terms of the<</optional>> GNU General Public License"),
    ("lgpl", "licensed under the <<optional>>terms of the<</optional>> GNU Lesser General Public License"),
    ("mpl-2", "subject to the terms of the Mozilla Public License <<optional>>v.<</optional>> <<optional>>version<</optional>> 2.0"),
    ("apache-2", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        <<var 3>> except in compliance with the License. You may obtain a copy of the License at
        <<optional>>http://www.apache.org/licenses/LICENSE-2.0<</optional>>
        <<optional>>https://www.apache.org/licenses/LICENSE-2.0<</optional>>
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License."""),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice
        <<optional>>(including the next paragraph)<</optional>> shall be included in all copies or substantial
        portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
        IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
        AND NONINFRINGEMENT. IN NO EVENT SHALL <<var 12>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
        WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("isc", """Permission to use, copy, modify, and<<optional>>/or<</optional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<var 12>> DISCLAIMS ALL WARRANTIES WITH
        REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
        <<var 12>> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
        RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
        ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: <<optional>>1.<</optional>> Redistributions of source code must retain
        the above copyright notice, this list of conditions and the following disclaimer. <<optional>>2.<</optional>>
        Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution.
        <<optional>><<optional>>3.<</optional>> Neither the name of <<var 20>> nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior written
        permission.<</optional>> THIS SOFTWARE IS PROVIDED BY <<var 20>> "AS IS" AND ANY EXPRESS OR IMPLIED
        WARRANTIES"""),
    ("cc0", "dedicated <<var 8>> to the public domain <<optional>>worldwide<</optional>> under <<optional>>the<</optional>> CC0"),
)

RESULT = "struct<n_words: bigint, covered: bigint, matches: array<struct<label: string, stated: boolean, start: bigint, words: bigint>>>"


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII digits, ASCII letters and non-ASCII characters."""
    return (text or b"").translate(_WORDS).split()


class Automaton(NamedTuple):
    """A chain of word steps; ``skips[i]`` lists the later steps reachable from i without reading a word."""

    label: str
    stated: bool
    anchor: bytes
    first: int
    steps: list[bytes | None]
    skips: list[list[int]]

    def walk(self, words: list[bytes], at: int) -> int:
        """Number of words read by the longest accepted walk from word ``at``, 0 if none is accepted."""
        states, read, longest, end = self._closure({self.first}), 0, 0, len(self.steps)
        while states:
            if end in states:
                longest = read
            if at + read >= len(words):
                break
            word = words[at + read]
            states = self._closure({s + 1 for s in states if s < end and self.steps[s] in (None, word)})
            read += 1
        return longest

    def _closure(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for target in self.skips[todo.pop()]:
                if target not in states:
                    states.add(target)
                    todo.append(target)
        return states


def compile_template(label: str, template: str, stated: bool = False) -> Automaton:
    """Compile a template; its wording must hold at least one mandatory word.

    Optional parts and variables before the first mandatory word never decide
    a match, so the walk starts at that word.
    """
    steps: list[bytes | None] = []
    jumps: list[tuple[int, int]] = []
    mandatory: list[int] = []
    opened: list[int] = []
    for i, part in enumerate(_MARKUP.split(template)):
        if i % 2 == 0:
            words = split_words(part.encode())
            if not opened:
                mandatory += range(len(steps), len(steps) + len(words))
            steps += words
        elif part == "optional":
            opened.append(len(steps))
        elif part == "/optional":
            jumps.append((opened.pop(), len(steps)))
        else:
            for _ in range(int(part.split()[1])):
                jumps.append((len(steps), len(steps) + 1))
                steps.append(None)
    if opened or not mandatory:
        raise ValueError(f"template of {label!r} has an open optional part or no mandatory word")
    first = last = mandatory[0]
    while last + 1 in mandatory and last - first < 5:
        last += 1
    skips: list[list[int]] = [[] for _ in range(len(steps) + 1)]
    for start, end in jumps:
        skips[start].append(end)
    # an optional part right behind a mandatory word ends the anchor
    for i in range(first + 1, last + 1):
        if skips[i]:
            last = i - 1
            break
    return Automaton(label, stated, b" " + b" ".join(steps[first : last + 1]) + b" ", first, steps, skips)


def find_licenses(text: bytes | None, automata: list[Automaton]) -> dict:
    """All places where a license is stated or its template matches."""
    words = split_words(text)
    line = b" " + b" ".join(words) + b" "
    matches = []
    for automaton in automata:
        at, counted, start = line.find(automaton.anchor), 0, 0
        while at >= 0:
            start += line.count(b" ", counted, at)
            counted = at
            if n := automaton.walk(words, start):
                matches.append({"label": automaton.label, "stated": automaton.stated, "start": start, "words": n})
            at = line.find(automaton.anchor, at + 1)
    covered = end = 0
    for start, stop in sorted((m["start"], m["start"] + m["words"]) for m in matches):
        covered += max(0, stop - max(start, end))
        end = max(end, stop)
    return {"n_words": len(words), "covered": covered, "matches": matches}


def license_matches(
    spark: SparkSession, text: str | Column = "text", phrases: tuple[tuple[str, str], ...] = PHRASES, templates: tuple[tuple[str, str], ...] = TEMPLATES
) -> Column:
    """A struct column with the licenses found in a text.

    ``matches`` lists every place with its label, whether it is one of the
    short statements (``stated``), its first word (from 0) and its length in
    words. ``covered`` counts the words inside matches. A null or empty text
    has no words and no matches.
    """
    automata = [compile_template(label, wording, True) for label, wording in phrases]
    automata += [compile_template(label, wording) for label, wording in templates]
    kind = pa.struct([
        ("n_words", pa.int64()),
        ("covered", pa.int64()),
        ("matches", pa.list_(pa.struct([("label", pa.string()), ("stated", pa.bool_()), ("start", pa.int64()), ("words", pa.int64())]))),
    ])

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([find_licenses(text, automata) for part in slices(batch) for text in part], type=kind)

    return arrow_column(spark, scan, RESULT, utf8(text))
