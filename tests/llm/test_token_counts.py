import math
from collections import Counter

import pytest

from riskframe.llm.token_counts import (
    WORD_START,
    SharedPrefixes,
    count_tokens,
    count_words,
    document_token_counts,
    fit_scores,
    vocabulary,
)


def brute(word, scores, unknown):
    """The best division of a word, trying every place for its last piece."""
    best = {0: (0.0, 0)}
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        options = [(best[end - 1][0] + size * unknown, best[end - 1][1] + size)]
        options += [(best[s][0] + scores[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in scores]
        best[end] = max(options, key=lambda x: x[0])
    return best[len(word)][1]


def split(text):
    return [w for w in (text or "").replace("\n", " ").split(" ") if w]


def brute_fit(words, pieces, rounds):
    """Chances of the pieces by trying every division of every word."""

    def divisions(word):
        if not word:
            yield []
        for end in range(1, len(word) + 1):
            if word[:end] in scores:
                yield from ([word[:end], *rest] for rest in divisions(word[end:]))

    scores = {p: 1 / len(pieces) for p in pieces}
    for _ in range(rounds):
        used = Counter(pieces)
        for word in words:
            best = max(divisions(WORD_START + word), key=lambda d: (round(sum(math.log(scores[p]) for p in d), 9), [*map(len, d[::-1])]))
            used.update(best)
        scores = {p: n / used.total() for p, n in used.items()}
    return scores


@pytest.mark.parametrize("rounds", [1, 2, 4])
def test_chances_equal_a_direct_computation(spark, rounds):
    pieces = [WORD_START, *"abcd", "ab", "bc", "abc", "cd", WORD_START + "a", WORD_START + "ab", "dd"]
    texts = ["abcd abc bcd", "abcd\nabcd dd  cddd", None, "", "bcbc aabb ab ab ab", "bcbc aabb ab ab ab"]
    words = count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"))
    assert {r.word: r.n for r in words.collect()} == Counter(w for t in texts for w in split(t))
    want = brute_fit([w for t in texts for w in split(t)], pieces, rounds)
    got = fit_scores(words, pieces, rounds)
    assert {p: math.exp(x) for p, x in got.items()} == pytest.approx(want)
    assert fit_scores(words.limit(0), pieces) == pytest.approx(dict.fromkeys(pieces, -math.log(len(pieces))))


def learned(spark, folder):
    return fit_scores(count_words(spark.read.parquet(f"{folder}/documents.parquet")), vocabulary())


def test_counts(spark, odd):
    scores = learned(spark, odd)
    unknown = SharedPrefixes(scores).unknown
    texts = ["interesting interest inter in  international\nunbelievable", None, "", " \n", "🙂 日本", "the the the", "the " * 50_000, "a" * 3000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(2, "the the the", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    want = sorted((i, sum(brute(WORD_START + w, scores, unknown) for w in (t or "").split())) for i, t, _ in rows if i != 6)
    assert sorted(tuple(r) for r in count_tokens(docs.where("doc_id != 6"), scores).collect()) == want
    the = brute(WORD_START + "the", scores, unknown)
    assert count_tokens(docs.where("doc_id = 6"), scores).first().n_tokens == 50_000 * the
    assert count_tokens(docs.limit(0), scores).collect() == []


def test_tables(spark, odd):
    scores = learned(spark, odd)
    unknown = SharedPrefixes(scores).unknown
    got = {r.doc_id: r.n_tokens for r in document_token_counts(spark, odd).collect()}
    rows = spark.read.parquet(f"{odd}/documents.parquet").collect()
    assert len(got) == len(rows)
    for r in rows[:40]:
        assert got[r.doc_id] == sum(brute(WORD_START + w, scores, unknown) for w in split(r.text))
