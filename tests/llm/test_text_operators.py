"""The text operators against brute force on small rows, odd ones included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from judicata.llm import jaccard, language, licenses, mixing, packing, passages, quality, word_pieces
from judicata.llm import words as W

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, n int, passages string, positions int"
WORDS = [f"w{i}" for i in range(400)] + ["é", "Über", "x y", "中文", "a|b", "Ω."]


def text(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", "\n", "  ", "\t"]) for _ in range(n))


def sample_texts() -> list[str | None]:
    """Random texts with copies, edited copies, shared passages, and null, empty and blank ones."""
    rng = random.Random(5)
    texts: list[str | None] = [text(rng, rng.choice([1, 3, 5, 6, 9, 14, 40, 150, 700])) for _ in range(60)]
    for base in [*range(0, 40), *[7] * 30]:
        words = texts[base].split(" ")
        for _ in range(rng.randint(0, 3)):
            edited = list(words)
            for _ in range(max(1, len(words) // rng.choice([15, 40, 80]))):
                edited[rng.randrange(len(edited))] = rng.choice(WORDS)
            texts.append(" ".join(edited))
    shared = text(rng, 30)
    texts += [text(rng, 20) + shared + text(rng, 20) for _ in range(25)]
    texts += [texts[3], texts[3], texts[8].upper(), None, "", " \n ", "one", "ONE", None, "a b c d", "a b c d e", "é" * 3000]
    return texts


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return sample_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    sources = ["a", "B", None, "é", "a", "a"]
    rows = [(i * 7 % 1009, t, None, sources[i % 6], 0, "x", 1, "y", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id")


@pytest.fixture(scope="module")
def by_id(docs) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}


def split(t: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", t or "")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab \n\té　中", max_size=30)), max_size=8))
def test_words_are_split_and_hashed_alike(texts):
    hashes: dict[str, int] = {}
    for s in W.slices(pa.array(texts, pa.string()), 16):
        spans = W.words(s)
        raw = s.data.tobytes()
        for i in range(len(s.off) - 1):
            at = range(spans.edge[i], spans.edge[i + 1])
            found = [raw[spans.start[k]:spans.end[k]].decode() for k in at]
            assert found == split(texts[s.first + i])
            for w, h in zip(found, W.hashes(s.data, spans)[spans.edge[i]:spans.edge[i + 1]].tolist()):
                assert hashes.setdefault(w, h) == h
    assert len(set(hashes.values())) == len(hashes)


@pytest.mark.parametrize("few, block_rows", [(jaccard.FEW, jaccard.BLOCK_ROWS), (1, 8)])
def test_similar_groups(docs, by_id, few, block_rows, monkeypatch):
    monkeypatch.setattr(jaccard, "FEW", few)
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", block_rows)
    sets = {}
    for i, t in by_id.items():
        w = split(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 10  # the texts do hold near copies


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 120), st.integers(0, 20), st.integers(0, 20), st.integers(0, 2**32 - 1))
def test_similar_sets_share_an_offered_signature(common, left, right, seed):
    rng = np.random.default_rng(seed)
    x = np.unique(rng.integers(1, 2**63, common + left + right).astype(np.uint64))
    a, b = np.sort(x[:common + left]), np.sort(np.concatenate([x[:common], x[common + left:]]))
    if 100 * common < 75 * len(x):
        return
    bands = jaccard.Bands(75)
    every = [set(np.concatenate([k for k, *_ in bands.groups(v)]).tolist()) for v in (a, b)]

    def offers(v):  # signatures of one set alone come first and are not offered, unless the filter lets them pass
        out = {}
        for found, needed, base in bands.groups(v):
            passes = [k for k in sorted(found.tolist()) if k in every[0] & every[1] or k % 3 == 0]
            out |= dict.fromkeys(passes[:max(0, needed - len(found) + len(passes))], base)
        return out

    a_offers, b_offers = offers(a), offers(b)
    shared = Counter(min(a_offers[k], b_offers[k]) for k in a_offers.keys() & b_offers.keys())
    differ = 25 * (len(a) + len(b)) // 175
    assert any(count >= base - differ for base, count in shared.items())


def test_repeated_passages(docs, by_id):
    first: dict[tuple, int] = {}
    for i in sorted(by_id):
        w = split(by_id[i])
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    found = passages.remove_repeated_passages(docs, into="cut").select("doc_id", "cut.*").collect()
    assert len(found) == len(by_id)
    for r in found:
        w = split(by_id[r.doc_id])
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < r.doc_id for j in range(k, k + 13)}
        assert (r.text, r.n_words, r.n_removed) == (" ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone))


def test_white_space_outside_repeated_passages_stays(spark):
    import corpus_pipeline

    shared = "\n".join(f"s{i}" for i in range(13))
    texts = [f"  one\n\n\ttwo  {shared}\n", f"a\n  b\t{shared}\n\nc  d\n", f"{shared} e\n\nf", " x\n| y  | z |\n", f"\n{shared} "]
    df = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long").coalesce(1)
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_passages(spark, df, "").collect()}
    left = {0: texts[0], 1: "a\n  b\t\n\nc  d\n", 2: " e\n\nf", 3: texts[3]}
    assert found == {i: (t, len(t)) for i, t in left.items()}


def test_packing_follows_the_stored_order(spark, tmp_path):
    import corpus_pipeline

    # Later files are larger, and Spark reads large files first.
    df = spark.range(600).selectExpr("id as doc_id", "repeat(concat('w', id, ' '), cast(id as int) + 1) as text")
    df.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id").write.option("parquet.block.size", 4096).parquet(f"{tmp_path}/docs")
    small = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (small, "20000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            pieces = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", small)
        order = [p.doc_id for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)) if p.start == 0]
        assert order == list(range(600))


def test_packing_is_an_exact_round_trip(docs, by_id):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    pieces = packing.pack(docs, packing.read_tokenizer(), length=64).collect()
    ids: dict[int, list[int]] = {}
    fill: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill.get(p.sequence_id, 0) and p.offset + p.length <= 64
        fill[p.sequence_id] = p.offset + p.length
        assert p.start == len(ids.setdefault(p.doc_id, []))
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in by_id.items()}
    assert sorted(fill) == list(range(len(fill))) and all(fill[k] == 64 for k in range(len(fill) - 1))


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=" \n\t.a's  　\x1c\x85é中!1<|endoftext>", max_size=40))
def test_piece_ids_equal_the_tokenizers(t):
    from tokenizers import Tokenizer

    if not hasattr(test_piece_ids_equal_the_tokenizers, "both"):
        raw = packing.read_tokenizer()
        test_piece_ids_equal_the_tokenizers.both = packing.PieceIds(raw), Tokenizer.from_str(raw)
    mine, theirs = test_piece_ids_equal_the_tokenizers.both
    t += "<|endoftext|> x" * (len(t) % 3 == 0)
    found = [mine(s)[0].tolist() for s in W.slices(pa.array([t]))]
    assert found == [theirs.encode(t, add_special_tokens=False).ids]


def test_token_counts(docs, by_id):
    pieces = word_pieces.read_pieces()
    known, longest = {*pieces, "▁"}, max(map(len, pieces))

    def greedy(word: str) -> int:
        word, n = "▁" + word, 0
        while word:
            size = next((k for k in range(min(longest, len(word)), 0, -1) if word[:k] in known), 0)
            n += 1 if size else len(word[0].encode())
            word = word[size or 1:]
        return n

    found = {r.doc_id: (r.n_words, r.n_tokens) for r in word_pieces.count_tokens(docs, pieces).collect()}
    assert found == {i: (len(split(t)), sum(map(greedy, split(t)))) for i, t in by_id.items()}


def test_word_scores_sum_over_all_segmentations():
    rng = np.random.default_rng(1)
    pieces = language.vocabulary(["▁a", "ab", "b", "a", "▁ab", "ba", "bab"])
    prob = rng.random((len(pieces), 2))
    at = {p: i for i, p in enumerate(pieces)}

    def total(word: bytes, k: int) -> float:
        return 1.0 if not word else sum(prob[at[word[:n]], k] * total(word[n:], k)
                                        for n in range(1, len(word) + 1) if word[:n] in at)

    lattice = language._Lattice(pieces)
    words = [b"ab", b"babab", b"a", b"bbaab"]
    lattice.read(words)
    ends = lattice.first + np.arange(len(words)) + lattice.size
    got = lattice.forward(language._padded(prob))[ends] / language.SCALE ** lattice.size[:, None]
    assert np.allclose(got, [[total(b" " + w, k) for k in (0, 1)] for w in words])


def test_languages_of_held_out_texts(spark, sf001):
    found = language.document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = [r for r in found.collect() if r.held_out and r.lang]
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_without_blanks_are_learned(spark):
    # Made-up texts of one long run each, from two sets of characters that share their first byte.
    rng = random.Random(2)
    rows = [(i, "".join(chr(0x4E00 + 300 * (i % 2) + rng.randrange(300)) for _ in range(80)), "ab"[i % 2]) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(df.where("doc_id < 150"), word_pieces.read_pieces())
    found = language.identify(df.where("doc_id >= 150"), model).select("lang", "language.lang_pred").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95


def test_languages_of_odd_texts(spark, docs, by_id):
    model = language.fit(docs, word_pieces.read_pieces())  # no row has a language
    assert {r[0] for r in language.identify(docs, model).select("language.lang_pred").collect()} == {"und"}
    labelled = spark.createDataFrame([(1, "das ist ein Haus", "de"), (2, "this is a house", "en"), (3, None, "fr")],
                                     "doc_id long, text string, lang string")
    model = language.fit(labelled, word_pieces.read_pieces())
    assert model.languages == ["de", "en"]
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, model).select("doc_id", "language.*").collect()}
    assert all((found[i] == "und") == (not re.search(r"[^\W\d_]", t or "")) for i, t in by_id.items())


def test_source_mix(docs, by_id):
    found = mixing.mix(docs).collect()
    assert found == mixing.mix(docs.repartition(3)).collect() and len(found) == len(by_id)
    sizes, taken, target = {}, {}, {}
    for r in found:
        assert r.size == len(split(by_id[r.doc_id])) and 0 <= r.taken <= 3 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    weight = dict(zip(["B", "a", "é", None], [5, 2, 1, 5]))
    want, free = {}, set(weight)
    while True:  # share by weight, and fix sources above their limit, until none is
        left = sum(sizes.values()) - sum(want.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            break
        want |= {s: 3 * sizes[s] for s in over}
        free -= over
    want |= share
    for s in weight:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 1
    first = [r.positions[0] for r in found if r.positions]
    assert first == sorted(first) and 0 <= first[0] and max(p for r in found for p in r.positions) <= 1


def test_license_statements(spark):
    lines = {1: "text\nReleased under the MIT License.\nmore", 2: "This work is licensed under the GNU General Public License, version 2.",
             3: "Licensed under CC BY-NC 4.0.", 4: "The page is licensed under CC BY-SA 4.0", 5: "He released the licensed driver.",
             6: None, 7: "", 8: "Licensed under the Apache License, Version 1.1."}
    df = spark.createDataFrame(list(lines.items()), "doc_id long, text string")
    found = {r.doc_id: (r.license, r.line_no) for r in licenses.scan_licenses(df.unionByName(df)).collect()}
    assert found == {1: ("MIT", 1), 2: ("GPL-2.0", 0), 3: ("CC-BY-NC-4.0", 0), 4: ("CC-BY-SA-4.0", 0)}


GNU = """This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""


def found_licenses(texts: list[str]) -> list[list[str]]:
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.full_texts())
    return [[s.license for s in scanner.scan(t)] for t in texts]


def test_customary_notices_and_short_forms():
    texts = {GNU: "GPL-3.0", GNU.replace("\n#", ""): "GPL-3.0", "Mozilla Public License 2.0": "MPL-2.0", "CC BY-SA 4.0": "CC-BY-SA-4.0",
             "License: MIT": "MIT", "SPDX-License-Identifier: ISC": "ISC", "under version 2 of the GNU General Public License": "GPL-2.0",
             "licensed\nunder the MIT License": "MIT"}
    assert found_licenses(list(texts)) == [[x] for x in texts.values()]
    assert not any(found_licenses(["He studied at MIT. License fees rose.", "Apache/2.0 (Unix)", "the GNU General Public License. 3 people"]))


def tried_with_every_template(sentence: str) -> str | None:
    """The license with a template whose words are all in the sentence, nothing between them; the best compressed one wins."""
    def size(template: str) -> int:
        packer = zlib.compressobj(9, wbits=-15, zdict=template.encode())
        return len(packer.compress(sentence.encode()) + packer.flush())

    templates = [(name, x) for name, text in licenses.TEMPLATES.items()
                 for x in (text, text.split(" the ", 1)[-1], f"License: {name}", *licenses.HEADERS.get(name, ()))]
    fit = [(size(x), name) for name, x in templates if licenses.differences(sentence, x) == ([], [])]
    return min(fit)[1] if fit else None


def test_notices_agree_with_every_template_on_every_sentence():
    stated = [x for name, text in licenses.TEMPLATES.items() for x in (text, f"License: {name}.", *licenses.HEADERS.get(name, ()))]
    sentences = [s for x in stated for s in (x, f"As a rule: {x}", x.upper(), "The museum opens at nine.", "They passed the license exam.")]
    expected = [name for s in sentences if (name := tried_with_every_template(s))]
    assert len(expected) == 3 * len(stated)
    assert found_licenses(["\n".join(sentences)]) == [expected]


def test_a_notice_saves_bytes_and_a_denied_one_is_none():
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.full_texts())
    assert [s.license for s in scanner.scan("Licensed under the MIT license.") if s.reduction > 0.2] == ["MIT"]
    assert found_licenses(["Not licensed under the MIT License.", "This isn't released under the MIT License.",
                           "It is not. Released under the MIT License."]) == [[], [], ["MIT"]]


def test_full_license_texts():
    texts = licenses.full_texts()
    assert found_licenses(list(texts.values())) == [[name] for name in texts]
    wrapped = ["\n * ".join(re.findall(r"(?s).{1,60}(?:\s|$)", t)) for t in texts.values()]
    assert found_licenses(wrapped) == [[name] for name in texts]
    # Without its condition, the text is another license.
    other = re.sub(r"(?s), provided that.*?all copies", "", texts["ISC"].split("\n", 1)[1])
    assert found_licenses([other]) == [[]]


def test_every_license_of_a_line():
    texts = licenses.full_texts()
    assert found_licenses([
        "Licensed under the Apache License, Version 2.0 or the MIT license, at your option.", "Apache-2.0 OR MIT", "MIT/Apache-2.0",
        "Released under the MIT License. " * 3 + "Licensed under CC BY 4.0.", " ".join((texts["MIT"] + texts["BSD-3-Clause"]).split())]) == [
        ["Apache-2.0", "MIT"], ["Apache-2.0", "MIT"], ["MIT", "Apache-2.0"], ["MIT"] * 3 + ["CC-BY-4.0"], ["MIT", "BSD-3-Clause"]]


def test_grades_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        words = [rng.choice(WORDS) for _ in range(rng.randint(20, 60))]
        words[5:5] = {0: ["awful" + rng.choice(["", "ly"])] * 2, 1: ["plain"], 2: []}[i % 3]
        rows.append((i, " ".join(words), i % 3))
    df = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.fit(df.where("doc_id < 600"))
    found = quality.grade(df.where("doc_id >= 600"), model).join(df.select("doc_id", "grade"), "doc_id").collect()
    assert np.mean([r.kept == (r.grade > 0) for r in found]) > 0.95
    assert np.mean([round(r.expected_grade) == r.grade for r in found]) > 0.85


def test_odd_texts_are_graded(docs, by_id):
    model = quality.fit(docs.selectExpr("doc_id", "text", "cast(null as int) as grade"))
    found = quality.grade(docs, model).collect()
    assert {r.doc_id: r.kept for r in found} == {i: bool(t) for i, t in by_id.items()}


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert jaccard.similar_groups(none).count() == 0
    assert passages.remove_repeated_passages(none).count() == 0
    assert packing.pack(none, packing.read_tokenizer()).count() == 0
    assert mixing.mix(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    assert word_pieces.count_tokens(none, ["a"]).count() == 0
    assert language.identify(none, language.fit(none, ["a"])).count() == 0


def test_documents_without_language_labels_stay(spark):
    import corpus_pipeline

    df = spark.createDataFrame([(1, "some text", None), (2, None, None), (3, "12 !", None), (4, "中文", None)],
                               "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_languages(spark, df, "").orderBy("doc_id").collect()] == [1, 4]


def test_repeated_and_missing_ids(spark):
    import corpus_pipeline

    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    df = spark.createDataFrame([(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (None, three)],
                               "doc_id long, text string")
    found = corpus_pipeline.keep_first_of_near_copies(spark, df, "").collect()
    assert sorted(r.text for r in found) == [one, two, three] and len({r.doc_id for r in found} - {None}) == 3
    assert [r.doc_id for r in found if r.text == one] == [1]


def test_pipeline_stages(spark, docs, sf0001, tmp_path):
    import corpus_pipeline

    labelled = docs.withColumn("lang", docs["source"])
    for name, table in (("odd", labelled), ("none", docs.where("doc_id < 0"))):
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            before = table
            stage(spark, table, sf0001).write.parquet(f"{tmp_path}/{name}{number}")
            table = spark.read.parquet(f"{tmp_path}/{name}{number}")
            if number < len(corpus_pipeline.STAGES) - 1:
                assert table.dtypes == before.dtypes
                assert (table.count() > 0) == (name == "odd")


def test_similar_groups_of_rows_without_or_with_one_id(spark):
    copy, other = " ".join(f"a{i}" for i in range(40)), " ".join(f"b{i}" for i in range(40))
    rows = [(None, copy), (7, copy), (9, copy + " end"), (5, other), (5, "c d e f g h"), (8, other), (None, "x y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in jaccard.similar_groups(docs).collect())
    assert found == sorted([(0, 36, 7), (7, 36, 7), (9, 37, 7), (5, 36, 5), (5, 2, 5), (8, 36, 5), (0, 1, 0)])


def test_passages_of_rows_with_one_id(spark):
    """A long and a short text share an id: each loses its own passages, and no other document changes."""
    from judicata.llm.passages import remove_repeated_passages

    shared = " ".join(f"s{i}" for i in range(20))
    own = [" ".join(f"{c}{i}" for i in range(30)) for c in "abcd"]
    rows = [(1, shared), (2, f"{own[0]} {shared}"), (2, "short text"), (2, f"{shared} {own[1]}"), (3, own[2]), (None, f"{shared} x"),
            (4, own[3])]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = sorted((r.text, r.passages.text) for r in remove_repeated_passages(df).collect())
    left = {rows[1][1]: own[0], rows[3][1]: own[1]}
    assert found == sorted((t, left.get(t, t)) for _, t in rows)


def test_a_stage_alone_hands_texts_over_in_small_batches(spark):
    import corpus_pipeline

    before = {key: spark.conf.get(key) for key in corpus_pipeline.BATCHES}
    df = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    with corpus_pipeline.settings_kept(spark):
        for key in before:
            spark.conf.unset(key)
        assert corpus_pipeline.keep_languages(spark, df, "").count() == 1
        assert {key: spark.conf.get(key) for key in before} == corpus_pipeline.BATCHES
    assert {key: spark.conf.get(key) for key in before} == before
