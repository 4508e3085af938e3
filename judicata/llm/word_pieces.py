"""Token counts of texts under greedy longest-match word pieces, without building the pieces.

The vocabulary is a trie with failure links.  A state stands for text read but
not yet cut into tokens.  Where no longer token can follow, the failure link
leads to what is left after the tokens that greedy matching must take, and
their number is stored with the link.  Each character is read once, so the
time is linear in the text's length whatever the vocabulary.
"""

from __future__ import annotations

import os
import uuid
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from judicata.llm import words as W
from judicata.llm.worker import held
from judicata.sources.tables import read_table

WORD_START = "▁"
VOCABULARY = "piece_bpe_32k.model"


class Counter:
    """Counts the longest-match tokens of words over a fixed set of pieces.

    A word is read with a leading word-start mark.  A character that is no
    piece by itself takes one token per UTF-8 byte.
    """

    def __init__(self, pieces: list[str]):
        self.single = {p for p in pieces if len(p) == 1} | {WORD_START}
        self.next: list[dict[str, int]] = [{}]
        token = [False]
        for piece in [*pieces, *self.single]:
            if not set(piece) <= self.single:
                continue  # it holds a character that is read as bytes
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    token.append(False)
                node = self.next[node][c]
            token[node] = True
        self.fail, self.popped = [0] * len(token), [0] * len(token)
        queue = deque((0, c, v) for c, v in self.next[0].items())
        while queue:
            u, c, v = queue.popleft()
            if token[v]:
                self.popped[v] = 1  # the whole path is one token and nothing is left
            else:
                self.fail[v], more = self._step(self.fail[u], c)
                self.popped[v] = self.popped[u] + more
            queue.extend((v, c2, w) for c2, w in self.next[v].items())

    def _step(self, node: int, c: str) -> tuple[int, int]:
        """The state after reading c, and the tokens completed on the way."""
        done = 0
        while c not in self.next[node]:
            done += self.popped[node]
            node = self.fail[node]
        return self.next[node][c], done

    def count(self, word: str) -> int:
        node = done = 0
        follow, fail, popped = self.next, self.fail, self.popped
        for c in WORD_START + word:
            while (to := follow[node].get(c)) is None:
                if node == 0:  # no piece holds this character
                    done += len(c.encode())
                    break
                done += popped[node]
                node = fail[node]
            else:
                node = to
        while node:
            done += popped[node]
            node = fail[node]
        return done


def _counts(pieces: list[str]) -> W.WordTable:
    """A table of words whose row number is their token count."""
    counter = Counter(pieces)
    return W.WordTable(lambda new: np.fromiter((counter.count(w.decode()) for w in new), np.int64, len(new)),
                       lambda: None)


def count_tokens(docs: DataFrame, pieces: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_tokens) per document.

    Words are runs of characters other than ASCII white space.  Null and
    empty texts have no words and no tokens; repeated rows are counted each;
    columns other than the two named are ignored.
    """
    vocabulary, key = docs.sparkSession.sparkContext.broadcast(pieces), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = held(key, lambda: _counts(vocabulary.value))
        for batch in batches:
            for s in W.slices(batch.column(1)):
                spans = W.words(s)
                n = len(s.off) - 1
                tokens = W.sums(table.look_up(s.data, spans), spans.edge)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(s.first, n), pa.array(np.diff(spans.edge)),
                                                  pa.array(tokens)], ["id", "n_words", "n_tokens"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, n_words long, n_tokens long").withColumnRenamed("id", id_col)


def read_pieces(folder: str | None = None, name: str = VOCABULARY) -> list[str]:
    """The text pieces of a SentencePiece model; the folder defaults to TOKENIZER_DIR."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of words and longest-match tokens of every document."""
    return count_tokens(read_table(spark, sf_dir, "documents"), read_pieces())
