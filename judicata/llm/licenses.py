"""Find license statements in documents: full texts, notices and short names.

A text compresses well after a template that it resembles, so the licenses for
one place are ranked by how much it shrinks after the wordings of each of them,
and a word by word comparison confirms the choice.  The places are found first:
full license texts by the runs of words they share with a document, notices and
short forms by words that may name a license, with customary words between these.
"""

from __future__ import annotations

import difflib
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from judicata.sources.tables import read_table

# Customary statements by which public licenses are applied to a work.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Artistic-2.0": "Licensed under the Artistic License 2.0.",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0.",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "Released under CC0 1.0 Universal.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "ISC": "Released under the ISC License.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
        "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
        "option) any later version.")
HEADERS = {name: [_GNU.format(kind, name.split("-")[1].removesuffix(".0"))] for name, kind in {
    "AGPL-3.0": "Affero ", "GPL-2.0": "", "GPL-3.0": "", "LGPL-2.1": "Lesser ", "LGPL-3.0": "Lesser "}.items()}
# Words that name a license, in this order.  Those after "?" need a word on licensing in or beside them.
NAMES = {
    "Apache-2.0": "?apache 2|version 2 apache|apache2|alv2|apache.org 2",
    "Artistic-2.0": "?artistic 2",
    "BSD-2-Clause": "bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd",
    "BSD-3-Clause": "bsd 3 clause|3 clause bsd|three clause bsd|?new bsd|?modified bsd|?revised bsd",
    "CC0-1.0": "cc0|creative commons zero|creativecommons.org zero 1",
    "AGPL-3.0": "gnu affero general 3|version 3 gnu affero general|agpl 3|agplv3|agpl3",
    "GPL-2.0": "gnu general 2|version 2 gnu general|gpl 2|gplv2|gpl2",
    "GPL-3.0": "gnu general 3|version 3 gnu general|gpl 3|gplv3|gpl3",
    "LGPL-2.1": "gnu lesser general 2.1|version 2.1 gnu lesser general|lgpl 2.1|lgplv2.1",
    "LGPL-3.0": "gnu lesser general 3|version 3 gnu lesser general|lgpl 3|lgplv3|lgpl3",
    "ISC": "?isc",
    "MIT": "?mit|?expat",
    "MPL-2.0": "?mozilla 2|version 2 mozilla|mpl 2|mplv2|mozilla.org mpl 2",
    "Unlicense": "unlicense|free and unencumbered software released into the public domain|unlicense.org",
}
for _code, _long in {"BY": "", "BY-NC": "noncommercial", "BY-NC-ND": "noncommercial noderivatives",
                     "BY-NC-SA": "noncommercial sharealike", "BY-ND": "noderivatives", "BY-SA": "sharealike"}.items():
    _short = _code.lower().replace("-", " ")
    _forms = {_long, _long.replace("sharealike", "share alike"), _long.replace("noncommercial", "non commercial"),
              _long.replace("noderivatives", "noderivs"), _long.replace("noderivatives", "no derivatives"),
              _long.replace("noncommercial", "non commercial").replace("sharealike", "share alike")
              .replace("noderivatives", "no derivatives")}
    NAMES[f"CC-{_code}-4.0"] = "|".join([f"cc {_short} 4", f"creative commons {_short} 4", f"creativecommons.org {_short} 4",
                                         *(f"{x}attribution {y} 4" for x in ("creative commons ", "") for y in sorted(_forms))])
# Every name and every full text holds one of these stems.
STEMS = (r"(?i)licen[sc]|released|apache|alv2|artistic|bsd|cc0|\bcc\W+by|creative\W*commons|gpl|gnu|mpl|mozilla|"
         r"attribution|unencumbered|(?:distributed|available)\s+under|permission\s+to\s+use|"
         r"redistribution\s+and\s+use")
# Words that may stand between the words of a name.
BETWEEN = {"as", "by", "either", "foundation", "free", "licence", "license", "licenses", "of", "public", "publicdomain",
           "published", "software", "the", "v", "version"}
# Words that may stand before a name without changing which license is meant.
FILLER = {"a", "an", "and", "are", "as", "at", "available", "by", "code", "content", "covered", "distributed", "document",
          "either", "file", "form", "foundation", "free", "identifier", "in", "into", "is", "it", "library", "licence",
          "licenced", "license", "licensed", "licenses", "made", "of", "page", "program", "project", "public",
          "publicdomain", "published", "released", "software", "source", "spdx", "subject", "terms", "text", "the",
          "this", "to", "under", "v", "version", "work"}
LICENSING = {"available", "distributed", "licence", "licenced", "license", "licensed", "licenses", "released"}
AFTER = {"bsd", "international", "licence", "licenced", "license", "licensed", "public", "universal"}
# A notice may differ from a license's wording in these.
CUSTOMARY = BETWEEN | FILLER | AFTER - {"bsd"}
# A text that differs from a template in one of these is another license.
TELLING = {"affero", "lesser", "noncommercial", "noderivatives", "sharealike"}
RUN = 5          # words that a document and a full text share, for a first sign
DRIFT = 50       # words that may be put in or left out between two such runs
COVERED = 0.6    # least share of a full text's runs found in order
CHANGED = 0.2    # largest share of changed words in a full text
CLAUSE = 8       # so many words put in or left out in one place make another license
TIE = 0.1        # templates whose reductions differ by less are compared word by word

_WORD = re.compile(r"[^\W_]+(?:\.[^\W_]+)*")
_BREAK = re.compile("\r\n|[\n\x0b\f\r\x85\u2028\u2029]")
_DENIED = re.compile(r"(?i)(?:\b(?:not|never|cannot|no\s+longer)|n['\u2019]t)\s+\Z")


@lru_cache(1 << 16)
def _normal(word: str) -> str:
    """Lower case, with v2.0 and 2.0 as 2."""
    word = word.lower()
    return re.sub(r"(?<=\d)(?:\.0)+$", "", word[1:] if word[0] == "v" and word[1:2].isdigit() else word)


def _words(text: str) -> list[str]:
    return [_normal(w) for w in _WORD.findall(text)]


def full_texts() -> dict[str, str]:
    """The license texts that come with this package."""
    return {f.name.removesuffix(".txt"): f.read_text("utf-8")
            for f in resources.files("judicata.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")}


def _matched(have: list[str], want: list[str]) -> list[difflib.Match]:
    return [b for b in difflib.SequenceMatcher(None, have, want, autojunk=False).get_matching_blocks() if b.size]


def differences(text: str, template: str) -> tuple[list[str], list[str]]:
    """(template words missing from the text, words between its matched parts that the template lacks)."""
    return _differences(_words(text), _words(template))


def _differences(have: list[str], want: list[str]) -> tuple[list[str], list[str]]:
    blocks = _matched(have, want)
    if not blocks:
        return want, have
    matched = {i for b in blocks for i in range(b.b, b.b + b.size)}
    inside = set(range(blocks[0].a, blocks[-1].a + blocks[-1].size))
    for b in blocks:
        inside -= set(range(b.a, b.a + b.size))
    return [w for i, w in enumerate(want) if i not in matched], [have[i] for i in sorted(inside)]


def _other_clauses(text: str, template: str) -> bool:
    """Whether a clause was put in or left out between the first and the last matched words."""
    blocks = [b for b in _matched(_words(text), _words(template)) if b.size > 2]
    return any(abs((y.a - x.a) - (y.b - x.b)) >= CLAUSE for x, y in zip(blocks, blocks[1:]))


class Statement(NamedTuple):
    """Where a text names a license (character range), and how it differs from the template."""
    start: int
    end: int
    license: str
    reduction: float
    missing: list[str]
    added: list[str]


class Scanner:
    """Finds all license statements of a text."""

    def __init__(self, statements: dict[str, str], texts: dict[str, str]):
        import zstandard as zstd

        def after(text: str, level: int = 3) -> zstd.ZstdCompressor:
            data = zstd.ZstdCompressionDict(text.encode(), dict_type=zstd.DICT_TYPE_RAWCONTENT)
            return zstd.ZstdCompressor(level=level, dict_data=data, write_content_size=False)

        self.alone = zstd.ZstdCompressor(level=3, write_content_size=False)
        # Notices are compared with the customary sentences and the short forms, texts with the full text.
        self.statements = {name: [text, f"License: {name}", name, *HEADERS.get(name, ())] for name, text in statements.items()}
        forms = {name: [x.lstrip("?") for x in NAMES[name].split("|")] for name in statements}
        self.wordings = {name: [_words(x) for x in (*found, *forms[name])] for name, found in self.statements.items()}
        # A notice is short: only a high level finds its short matches.
        self.notices = {name: after("\n".join([*forms[name], *found[::-1]]), 19) for name, found in self.statements.items()}
        self.texts = {name: (text, after(text)) for name, text in texts.items()}
        self.names: dict[str, list[tuple[list[str], str, bool]]] = {}
        for name in statements:
            for form in NAMES[name].split("|"):
                keys = form.lstrip("?").split()
                self.names.setdefault(keys[0], []).append((keys, name, form[0] == "?"))
        # Runs of words that occur once in a text, with their place in it.
        self.runs: dict[tuple[str, ...], list[tuple[str, int]]] = {}
        self.size: dict[str, int] = {}
        for name, text in texts.items():
            words = _words(text)
            runs = list(zip(*(words[i:] for i in range(RUN))))
            count = Counter(runs)
            self.size[name] = sum(n == 1 for n in count.values())
            for i, run in enumerate(runs):
                if count[run] == 1:
                    self.runs.setdefault(run, []).append((name, i))
        self.known: dict[str, tuple[str, float, list[str], list[str]] | None] = {}

    def _reduction(self, text: str, after) -> float:
        data = text.encode()
        return 1 - len(after.compress(data)) / len(self.alone.compress(data))

    def notice(self, text: str) -> tuple[str, float, list[str], list[str]] | None:
        """(license, reduction, missing, added) of a notice, or None if it has no license's wording.

        The text is compressed after the wordings of every license.  Of those
        that differ from it in customary words only, the best ranked is stated.
        """
        if text not in self.known:
            if len(self.known) >= 1_000:
                self.known.clear()
            self.known[text] = None
            have = _words(text)
            saved = {name: self._reduction(text, after) for name, after in self.notices.items()}
            for name in sorted(saved, key=saved.get, reverse=True):
                if any({w for side in _differences(have, want) for w in side} <= CUSTOMARY for want in self.wordings[name]):
                    missing, added = min((differences(text, x) for x in self.statements[name]), key=lambda x: len(x[0]) + len(x[1]))
                    self.known[text] = name, saved[name], missing, added
                    break
        return self.known[text]

    def _full(self, text: str, words: list[str], at: list[re.Match]) -> list[tuple[int, int, Statement]]:
        """(first word, word after the last, statement) of each full license text."""
        chains: dict[str, list[list[int]]] = {}
        for i, run in enumerate(zip(*(words[k:] for k in range(RUN)))):
            for name, place in self.runs.get(run, ()):
                found = chains.setdefault(name, [])
                # Go on with a chain that was at about this place of the text, past stray runs in between.
                for chain in found[:-4:-1]:
                    if place > chain[2] and abs((i - chain[1]) - (place - chain[2])) <= DRIFT:
                        break
                else:
                    found.append(chain := [i, i, place, 0])
                chain[1:] = [i, place, chain[3] + 1]
        spans = sorted((first, last + RUN, name) for name, found in chains.items()
                       for first, last, _, n in found if n >= COVERED * self.size[name])
        out = []
        while spans:
            # Texts of which one holds most of the other compete for one place.
            first, end, _ = spans[0]
            rivals = [x for x in spans if 2 * (min(x[1], end) - max(x[0], first)) > min(x[1] - x[0], end - first)]
            first, end = min(x[0] for x in rivals), max(x[1] for x in rivals)
            whole = text[at[first].start():at[end - 1].end()]
            saved = {name: self._reduction(whole, self.texts[name][1]) for _, _, name in rivals}
            fit = []
            for a, b, name in rivals:
                if saved[name] >= max(saved.values()) - TIE:
                    start, stop = at[a].start(), at[b - 1].end()
                    template, after = self.texts[name]
                    reduction = self._reduction(text[start:stop], after)
                    missing, added = differences(text[start:stop], template)
                    changed = len(missing) + len(added) + (end - first) - (b - a)
                    if (changed <= CHANGED * len(_words(template)) and not TELLING & {*missing, *added}
                            and not _other_clauses(text[start:stop], template)):
                        fit.append((changed, a, b, Statement(start, stop, name, reduction, missing, added)))
            if fit:
                out.append(min(fit)[1:])
            spans = [x for x in spans if x not in rivals]
        return out

    def _named(self, words: list[str], i: int, ends: Callable[[int], bool]) -> tuple[int, str, bool] | None:
        """(word after the name, license, whether it needs a word on licensing) of the longest name at word i."""
        best = None
        for keys, name, bare in self.names.get(words[i], ()):
            j = i + 1
            for key in keys[1:]:
                while j < len(words) and words[j] != key and words[j] in BETWEEN:
                    j += 1
                if j == len(words) or words[j] != key or any(ends(k) and words[k - 1] != "v" for k in range(i + 1, j + 1)):
                    break
                j += 1
            else:
                if best is None or len(keys) > best[0]:
                    best = len(keys), j, name, bare
        return best and best[1:]

    def scan(self, text: str) -> list[Statement]:
        at = list(_WORD.finditer(text))
        words = [_normal(m.group()) for m in at]
        full = self._full(text, words, at)
        covered = {i for a, b, _ in full for i in range(a, b)}

        def gap(i: int) -> str:
            return text[at[i - 1].end():at[i].start()]

        def ends(i: int) -> bool:
            """Whether a sentence ends before word i."""
            return re.search(r"[.;!?]\W*\s", gap(i)) is not None

        found, i, free = [], 0, 0
        while i < len(words):
            hit = None if i in covered else self._named(words, i, ends)
            if not hit or hit[0] - 1 in covered:
                i += 1
                continue
            end, name, bare = hit
            first, last = i, end
            while first > free and first - 1 not in covered and words[first - 1] in FILLER and not ends(first) and (
                    not _BREAK.search(gap(first)) or bare and not LICENSING & set(words[first:i])):
                first -= 1
            while last < len(words) and words[last] in AFTER and not ends(last) and not _BREAK.search(gap(last)):
                last += 1
            stated = text[at[i].start():at[end - 1].end()]
            sure = not bare or bool(LICENSING & {*words[first:end]}) or end > i + 1 and stated == name or (
                stated[0].isupper() and bool(LICENSING & {*words[end:last]}))
            if found and found[-1][3] == first and found[-1][4] == name and not ends(first):
                # An abbreviation after the name, as in "MIT License (MIT)".
                first, i, _, _, _, before = found.pop()
                sure |= before
            found.append((first, i, end, last, name, sure))
            i = free = last
        # Names joined by "or", "and" or a slash are licenses if one of them is.
        for order in (range(1, len(found)), range(len(found) - 2, -1, -1)):
            for k in order:
                a, b = (k - 1, k) if order.step > 0 else (k, k + 1)
                joint = words[found[a][3]:found[b][1]]
                near = set(joint) <= {"or", "and", "the"} and not any(map(ends, range(found[a][3], found[b][1] + 1)))
                if near and found[a + b - k][5]:
                    found[k] = (*found[k][:5], True)
        out = [s for _, _, s in full]
        told: dict[str, int] = {}
        for first, i, end, last, name, sure in found:
            # The address of a license after its name belongs to the same notice, and a title to the text below it.
            if not sure or ".org" in words[i] and i - told.get(name, -100) < 50 or any(
                    s.license == name and 0 <= a - end < 50 for a, _, s in full):
                continue
            start = at[first].start()
            stop = re.compile(r"[^\w\s]*").match(text, at[last - 1].end()).end()
            stated = None if first and not ends(first) and _DENIED.search(text, at[max(first - 2, 0)].start(), start) else (
                self.notice(text[start:stop]))
            if stated:
                told[name] = end
                out.append(Statement(start, stop, *stated))
        return sorted(out)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per license statement: id, line_no, license, reduction, missing, added, line.

    line is the statement itself, which may run over several lines, and
    line_no the line in which it starts.  reduction is the share of its
    compressed size that knowing the template saves; missing and added list
    the differences in wording.  Null and empty texts give no rows; repeated documents give theirs each time.
    """
    shared = docs.sparkSession.sparkContext.broadcast((TEMPLATES, full_texts()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(*shared.value)
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1).to_pylist()):
                line, seen = 0, 0
                for s in scanner.scan(text):
                    line += len(_BREAK.findall(text, seen, s.start))
                    seen = s.start
                    rows.append((i, line, *s[2:], text[s.start:s.end]))
            columns = [list(c) for c in zip(*rows)] or [[] for _ in range(7)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int32()),
                 pa.array(columns[2], pa.string()), pa.array(columns[3], pa.float64()),
                 pa.array(columns[4], pa.list_(pa.string())), pa.array(columns[5], pa.list_(pa.string())),
                 pa.array(columns[6], pa.string())],
                ["id", "line_no", "license", "reduction", "missing", "added", "line"])

    texts = docs.where(F.col(text_col).rlike(STEMS)).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {id_type}, line_no int, license string, reduction double, missing array<string>, "
                                 "added array<string>, line string").withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The license statements in all documents."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))
