"""Token counts under a unigram vocabulary, without tokenizing any text twice.

The distinct words of the corpus are walked in sorted order, as the paths of
a trie: the best scores of all prefixes that a word shares with the one
before it are kept, and only the new characters are worked out.  The end of
each word stores how many pieces its best division has; a document's count is
the sum over its words.

The chances of the pieces come from the corpus too: its words are divided,
the pieces used are counted, and the counts are the chances of the next round.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import LINE_FEED_TO_SPACE, chunks, filled_text, saved, split_words, translated
from riskframe.llm.word_table import BLOCK_BYTES, per_distinct_word
from riskframe.sources.tables import read_table

WORD_START = "▁"  # marks the first piece of a word
PIECES_FILE = "piece_bpe_32k.model"
SHORT = (2, 1)  # sizes of pieces that are looked up whatever they end with
ROUNDS = 3  # of dividing all words and counting the pieces


def vocabulary(folder: str | None = None, name: str = PIECES_FILE) -> list[str]:
    """The pieces that a text can be divided into."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return [model.id_to_piece(i) for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class SharedPrefixes:
    """Pieces in the best division of words that come in sorted order."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        # Sizes of the pieces that can end with three given characters, longest first.
        sizes: dict[str, set[int]] = {}
        for piece in scores:
            if len(piece) > 2:
                sizes.setdefault(piece[-3:], set(SHORT)).add(len(piece))
        self.sizes = {tail: sorted(x, reverse=True) for tail, x in sizes.items()}
        self.unknown = min(scores.values(), default=0.0) - 10  # for each byte of a character that no piece covers
        self.word, self.best, self.count, self.start = "", [0.0], [0], [0]

    def __call__(self, word: str) -> int:
        shared = len(os.path.commonprefix([word, self.word]))
        scores, sizes, best, count, begin = self.scores, self.sizes, self.best, self.count, self.start
        del best[shared + 1 :], count[shared + 1 :], begin[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            if word[end - 1] in scores:  # always better than its bytes
                top, pieces, first = -math.inf, 0, 0
            else:
                size = len(word[end - 1].encode("utf-8", "surrogatepass"))
                top, pieces, first = best[end - 1] + size * self.unknown, count[end - 1] + size, end - 1
            for length in sizes.get(word[end - 3 : end], SHORT) if end > 2 else SHORT:
                if length <= end and (piece := word[end - length : end]) in scores:
                    score = best[end - length] + scores[piece]
                    if score > top:
                        top, pieces, first = score, count[end - length] + 1, end - length
            best.append(top)
            count.append(pieces)
            begin.append(first)
        self.word = word
        return count[len(word)]

    def pieces(self, word: str) -> Iterator[str]:
        """The best division from its end; characters that no piece covers
        stand alone."""
        self(word)
        end = len(word)
        while end:
            yield word[self.start[end] : end]
            end = self.start[end]


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each word occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text, BLOCK_BYTES):
                _, codes, words = split_words(translated(filled_text(part.column(text)), LINE_FEED_TO_SPACE))
                n = np.bincount(codes, minlength=len(words))
                yield pa.RecordBatch.from_arrays([words.filter(pa.array(n > 0)), pa.array(n[n > 0])], ["word", "n"])

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_pieces(words: DataFrame, scores: dict[str, float]) -> dict[str, int]:
    """How often each piece occurs when every word is divided at its best.
    Each task returns one number per piece it used."""
    shared = words.sparkSession.sparkContext.broadcast(scores)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        divide, used = SharedPrefixes(shared.value), dict.fromkeys(shared.value, 0)
        for batch in batches:
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                for piece in divide.pieces(WORD_START + word):
                    if piece in used:
                        used[piece] += n
        found = [(piece, n) for piece, n in used.items() if n]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], t) for i, t in enumerate((pa.string(), pa.int64()))], ["piece", "n"])

    counted = words.select("word", "n").mapInArrow(run, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    total = {r.piece: r.n for r in counted.collect()}  # at most the vocabulary
    shared.destroy()
    return total


def fit_scores(words: DataFrame, pieces: Sequence[str], rounds: int = ROUNDS) -> dict[str, float]:
    """Log chances of ``pieces``, estimated from ``words`` (word, n).

    All pieces start with equal chances, so that the first division has the
    fewest pieces.  Every piece counts once more than it occurs: one that the
    corpus lacks keeps a small chance.  Without words, all stay equal."""
    scores = dict.fromkeys(pieces, -math.log(max(1, len(pieces))))
    for _ in range(rounds):
        used = count_pieces(words, scores)
        total = math.log(sum(used.values()) + len(scores)) if scores else 0.0
        scores = {piece: math.log(used.get(piece, 0) + 1) - total for piece in scores}
    return scores


def count_tokens(docs: DataFrame, scores: dict[str, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens) for every row.

    Words end at spaces and line feeds, which count nothing themselves.  A
    character that no piece covers counts one token per byte.  Of equally good
    divisions, the one whose last piece is longest counts.  Null and empty
    texts have 0 tokens; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def work():
        count = SharedPrefixes(shared.value)
        return lambda words: (np.ones(len(words), np.int64), np.array([count(WORD_START + w) for w in words.to_pylist()], np.uint32))

    def finish(counts: np.ndarray, bounds: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[bounds]))

    return per_distinct_word(docs, work, finish, "long", key, text).withColumnRenamed("value", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, with chances learned from all documents."""
    docs = read_table(spark, data_dir, "documents")
    words = saved(count_words(docs).orderBy("word"), "word-counts")  # neighbours share their prefixes
    return count_tokens(docs, fit_scores(words, vocabulary(tokenizer_dir)))
