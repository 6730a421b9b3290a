import random
import re
from collections import Counter

import numpy as np
import pytest

from riskframe.llm.components import connected_components
from riskframe.llm.near_dedup import bag_signatures, near_duplicate_documents, near_duplicates

WORD = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")


def shingles(text):
    words = WORD.findall((text or "").lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else Counter()


def similarity(a, b):
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def brute_classes(texts):
    """Every pair compared; the smallest id that a text is connected with."""
    bags, label = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for i in sorted(bags):
        for j in sorted(bags):
            if i < j and (similarity(bags[i], bags[j]) >= 0.8 or not (bags[i] or bags[j])):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def test_signature_agreement_is_similarity():
    """Shares of equal components match the weighted Jaccard similarity."""
    rng, size = np.random.default_rng(1), 20_000
    for counts_a, counts_b in (([1, 1, 1, 1], [1, 1, 1, 0]), ([5, 1, 9, 0], [3, 4, 9, 2]), ([100, 1, 0, 0], [33, 1, 0, 7])):
        shingle = rng.integers(0, 1 << 44, 4, dtype=np.uint64)
        keys = [(np.uint64(r) << np.uint64(44)) | s for r, c in enumerate((counts_a, counts_b)) for s, n in zip(shingle, c) if n]
        counts = np.array([n for c in (counts_a, counts_b) for n in c if n])
        a, b = bag_signatures(np.array(keys, np.uint64), counts, 2, size)
        want = np.minimum(counts_a, counts_b).sum() / np.maximum(counts_a, counts_b).sum()
        assert (a == b).mean() == pytest.approx(want, abs=0.02)


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    rng.shuffle(links)
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}
    assert got == want


def test_same_classes_as_all_pairs(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "ß9"]
    texts = {}
    for group in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 60, 200]))]
        for copy in range(6):
            changed = list(base)
            for _ in range(copy * len(base) // 100):
                changed[rng.randrange(len(base))] = "zz"
            texts[group * 10 + copy] = " ".join(changed) if copy % 2 else ", ".join(changed).upper().replace("É", "é").replace("SS", "ß")
    texts |= {200: None, 201: "", 202: "...", 203: "one two", 204: "One, two!", 205: "one three", 206: "a b " * 40_000, 207: "a b " * 39_000}
    rows = [(i, t, "x") for i, t in texts.items()] + [(203, "one two", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    got = near_duplicates(docs).collect()
    want = brute_classes(texts)
    assert len(got) == len(rows)
    assert {r.doc_id: r.class_id for r in got} == want
    assert near_duplicates(docs.limit(0)).collect() == []


def test_pairs_in_a_large_family(spark):
    """Texts made up from one template, each just below the limit to all others
    but for a few pairs, which share only what the whole family shares and two
    words more."""
    rng = random.Random(5)
    template = " ".join(f"t{i}" for i in range(100))
    texts, partner = {}, {}
    for i in range(4000):
        own = [f"p{rng.getrandbits(60)}" for _ in range(13)]
        if i % 100 == 1:
            own[:2] = texts[i - 1].split()[100:102]
            partner[i] = i - 1
        texts[i] = f"{template} {' '.join(own)}"
    bags = {i: shingles(texts[i]) for i in (0, 1, 2)}
    assert similarity(bags[0], bags[1]) >= 0.8 > similarity(bags[0], bags[2]) > 0.78
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect() if r.in_class} == partner


def test_tables(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = {r.doc_id: r.class_id for r in near_duplicate_documents(spark, sf001).collect()}
    bags = {i: shingles(t) for i, t in texts.items()}
    owners = {}
    for i, bag in bags.items():
        for s in bag:
            owners.setdefault(s, []).append(i)
    pairs = {(i, j) for ids in owners.values() if len(ids) < 40 for i in ids for j in ids if i < j}
    near = [(i, j) for i, j in pairs if similarity(bags[i], bags[j]) >= 0.8]
    assert len(near) > 20 and all(got[i] == got[j] for i, j in near)
    assert len(set(got.values())) == len(set(brute_from(near, texts).values()))


def brute_from(links, ids):
    label = {i: i for i in ids}
    for i, j in links:
        old, new = max(label[i], label[j]), min(label[i], label[j])
        label = {k: new if v == old else v for k, v in label.items()}
    return label
