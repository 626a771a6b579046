"""Find licence notices by template markup.

A template is licence wording in which `<<beginOptional>> ... <<endOptional>>` may be left out and `<<var;words=a-b>>`
stands for a to b words of any kind. It is compiled to an automaton over words. A place in a text is accepted if all
other wording is there exactly, letter case and punctuation aside.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortlab.llm.buffers import byte_hashes, slices, text_buffer, word_spans

#: Short names that count as a licence wherever their words stand next to each other, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Published licence wording: (label, template).
TEMPLATES = (
    ("apache-2.0", "licensed under the Apache License<<beginOptional>>, Version<<endOptional>> 2.0 <<beginOptional>>(the \"License\")<<endOptional>>"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "<<beginOptional>>(subject to the limitations in the disclaimer below)<<endOptional>> provided that the following conditions are met: "
            "<<var;words=0-1>> Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer. <<var;words=0-1>> Redistributions in binary form must reproduce the above copyright notice, this list of "
            "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
            "<<beginOptional>><<var;words=0-1>> All advertising materials mentioning features or use of this software must display the following "
            "acknowledgement: This product includes software developed by <<var;words=1-20>>.<<endOptional>> "
            "<<beginOptional>><<var;words=0-1>> Neither the name of <<var;words=1-15>> nor the names of <<var;words=1-2>> contributors may be used "
            "to endorse or promote products derived from this software without specific prior written permission.<<endOptional>> "
            "<<beginOptional>>NO EXPRESS OR IMPLIED LICENSES TO ANY PARTY'S PATENT RIGHTS ARE GRANTED BY THIS LICENSE.<<endOptional>> "
            "THIS SOFTWARE IS PROVIDED BY <<var;words=1-15>> \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE "
            "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var;words=1-15>> BE "
            "LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT "
            "OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
            "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
            "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-nc", "CC BY-NC<<beginOptional>>-SA<<endOptional>> 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0"),
    ("gpl-2.0", "GNU General Public License <<beginOptional>>as published by the Free Software Foundation<<endOptional>> "
                "<<beginOptional>>either<<endOptional>> version 2"),
    ("gpl-3.0", "GNU General Public License <<beginOptional>>as published by the Free Software Foundation<<endOptional>> "
                "<<beginOptional>>either<<endOptional>> version 3"),
    ("isc", "Permission to use, copy, modify, <<beginOptional>>and<<beginOptional>>/or<<endOptional>><<endOptional>> distribute this software for any purpose with or without "
            "fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
            "THE SOFTWARE IS PROVIDED \"AS IS\" AND <<var;words=1-15>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
            "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var;words=1-15>> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
            "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
            "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"<<var;words=1-3>>\"), to deal in the <<var;words=1-3>> without restriction, including without limitation the rights "
            "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the <<var;words=1-3>>, and to permit persons "
            "to whom the <<var;words=1-3>> is furnished to do so, subject to the following conditions: The above copyright notice and this "
            "permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial "
            "portions of the <<var;words=1-3>>. THE <<var;words=1-3>> IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, "
            "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
            "SHALL <<var;words=1-15>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
            "ARISING FROM, OUT OF OR IN CONNECTION WITH THE <<var;words=1-3>> OR THE USE OR OTHER DEALINGS IN THE <<var;words=1-3>>"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, <<beginOptional>>v. <<endOptional>><<beginOptional>>version <<endOptional>>2.0"),
)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;words=\d+-\d+)>>")
_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@dataclass
class Automaton:
    """States are places in a template; `steps` reads a word (None: any), `skips` leads on without one."""

    label: str
    steps: list[tuple[str | None, int]] = field(default_factory=list)
    skips: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))
    wording: int = 0

    @classmethod
    def compile(cls, label: str, template: str) -> Automaton:
        own, opened = cls(label), []
        for part, markup in zip(*[iter([*_MARKUP.split(template), ""])] * 2):
            for word in _WORDS.findall(part.lower()):
                own.steps.append((word, len(own.steps) + 1))
                own.wording += 1
            if markup == "beginOptional":
                opened.append(len(own.steps))
            elif markup == "endOptional":
                own.skips[opened.pop()].append(len(own.steps))
            elif markup:
                least, most = map(int, markup.partition("=")[2].split("-"))
                for k in range(most):
                    if k >= least:
                        own.skips[len(own.steps)].append(len(own.steps) + most - k)
                    own.steps.append((None, len(own.steps) + 1))
        if opened or not own.steps:
            raise ValueError(f"template {label} has no wording or an optional region that does not end")
        return own

    def reach(self, states: dict[int, int]) -> dict[int, int]:
        """Add the states that skips lead to; each keeps the most template words read on a way to it."""
        todo = list(states)
        while todo:
            state = todo.pop()
            for on in self.skips.get(state, ()):
                if states.get(on, -1) < states[state]:
                    states[on] = states[state]
                    todo.append(on)
        return states

    def first_words(self) -> set[str]:
        """Words that a match can start with."""
        words = {self.steps[s][0] for s in self.reach({0: 0}) if s < len(self.steps)}
        if None in words or len(self.steps) in self.reach({0: 0}):
            raise ValueError(f"template {self.label} must start with wording")
        return words

    def match(self, words: Iterator[str]) -> tuple[int, float]:
        """How many words the longest match from here takes (0: none), and the share of the template's wording in it."""
        states, best = self.reach({0: 0}), (0, 0.0)
        for count, word in enumerate(words, 1):
            after: dict[int, int] = {}
            for state, read in states.items():
                if state < len(self.steps) and self.steps[state][0] in (None, word):
                    on = self.steps[state][1]
                    after[on] = max(after.get(on, 0), read + (self.steps[state][0] is not None))
            states = self.reach(after)
            if not states:
                break
            if len(self.steps) in states:
                best = count, states[len(self.steps)] / self.wording
        return best


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """For every document: doc_id, n_words and `places`, all matches (label, phrase, first_word, words, share) by first word.

    `phrase` tells matches of the short names from those of the templates;
    `share` is the part of a template's wording, optional regions included, that
    the text has. Texts that are null or have no word have no places.
    """
    automata = [(True, Automaton.compile(label, phrase)) for phrase, label in phrases.items()]
    automata += [(False, Automaton.compile(label, template)) for label, template in templates]
    starting: dict[str, list] = defaultdict(list)
    for phrase, automaton in automata:
        for word in automaton.first_words():
            starting[word].append((phrase, automaton))
    place = T.StructType([T.StructField("label", T.StringType()), T.StructField("phrase", T.BooleanType()), T.StructField("first_word", T.LongType()),
                          T.StructField("words", T.LongType()), T.StructField("share", T.DoubleType())])
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_words", T.LongType()), T.StructField("places", T.ArrayType(place))])
    as_arrow = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()), ("words", pa.int64()), ("share", pa.float64())]))

    def hashes(words: list[bytes]) -> np.ndarray:
        ends = np.cumsum([len(w) for w in words])
        return byte_hashes(np.frombuffer(b"".join(words), np.uint8), np.r_[0, ends[:-1]], ends)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.sort(hashes([w.encode() for w in starting]))
        marks = np.zeros(1 << 16, bool)
        marks[wanted & np.uint64(0xFFFF)] = True
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                data, offsets = text_buffer(part.column("text"))
                data = _LOWER[data]
                starts, ends, of = word_spans(data, offsets, _IS_WORD)
                own = byte_hashes(data, starts, ends)
                likely = np.flatnonzero(marks[own & np.uint64(0xFFFF)])
                likely = likely[np.isin(own[likely], wanted)]
                text = data.tobytes()
                word = lambda k: text[starts[k]: ends[k]].decode()
                found: list[list] = [[] for _ in range(part.num_rows)]
                for k, row in zip(likely.tolist(), (np.searchsorted(of, likely, side="right") - 1).tolist()):
                    for phrase, automaton in starting.get(word(k), ()):
                        words, share = automaton.match(map(word, range(k, int(of[row + 1]))))
                        if words:
                            found[row].append({"label": automaton.label, "phrase": phrase, "first_word": k - int(of[row]), "words": words, "share": share})
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(of)), pa.array(found, as_arrow)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(scan, schema)
