"""Aligned tokens against the tokenizers' own output, whole text by whole text.  All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from judicata.llm import alignment, packing
from judicata.session import stored

TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", "Ein schöner Tag, 12345 mal!  Zwei  Leerzeichen ", None, "", " ", "\n", "  x",
         "<s> and <|endoftext|> are plain text</s>", "a ▁ b", "中文没有空格 但是 有一个。", "tab\tand\r\nline ends\n\n  indented", "nul \x00 byte",
         "---------------------- 😀😀 é́", "word" * 3000, "　wide   blank  end"]


def expected(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = packing._byte_letters()
    groups = []
    for text in texts:
        x, y = a.encode(" " + text, add_special_tokens=False) if text else None, b.encode(text) if text else []
        raw_x = [bytes(letters[c] for c in t) for t in x.tokens] if x else []
        raw_y = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                 for i in y for p in [b.id_to_piece(i)]]
        whole = (" " + text).encode() if text else b""
        out = []
        if text and b"".join(raw_x) == whole == b"".join(raw_y):
            left, right, p, q = [], [], 0, 0
            j = 0
            for i, part in enumerate(raw_x):
                left.append(x.ids[i])
                p += len(part)
                while q < p:
                    right.append(y[j])
                    q += len(raw_y[j])
                    j += 1
                if p == q:
                    out.append((left, right))
                    left, right = [], []
        groups.append(out)
    return groups


@pytest.mark.parametrize("frequent", [1 << 20, 3, 0])
def test_token_groups_and_counts(spark, frequent):
    rng = random.Random(3)
    words = " ".join(t for t in TEXTS[:3] if t).split() + ["naïve", "\n", "", "42", "don't"]
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    schema = "doc_id long, text string, row string, pairs int, n_a string, groups long"
    docs = spark.createDataFrame([(i, t, "x", 1, "y", 2) for i, t in enumerate(texts)], schema).repartition(3)
    groups = stored(alignment.token_groups(docs, packing.read_tokenizer(), alignment.read_model()), "token_groups")
    counts = {r.row: r for r in alignment.link_counts(groups, 32000, frequent).collect()}
    found = {r.doc_id: (r, counts[r.row]) for r in groups.collect()}
    want = expected(texts)
    held = Counter(pair for g in want for pair in {(x, y) for left, right in g for x in left for y in right})
    top = defaultdict(int)
    for (x, _), n in held.items():
        top[x] = max(top[x], n)
    assert len(found) == len(texts) and sum(map(bool, want)) > 45
    for i, g in enumerate(want):
        row, count = found[i]
        links = [(x, y) for left, right in g for x in left for y in right]
        assert row.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (
            sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(links))
        assert (count.n_best, count.count_sum) == (sum(held[p] == top[p[0]] for p in links), sum(held[p] for p in links))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    groups = stored(alignment.token_groups(docs, packing.read_tokenizer(), alignment.read_model()), "token_groups")
    assert alignment.link_counts(groups, 32000).count() == 0
