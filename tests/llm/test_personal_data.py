import re
from hashlib import sha256

from riskframe.llm.personal_data import documents_personal_data, find_personal_data, reliable_cells

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((m.start(), rank, kind, m.end()))
    return [(s, k, e) for s, _, k, e in sorted(out)]


# Addresses and numbers below are made up for the test.
TEXTS = [
    "mail a.b@c-d.example.com_x@y.zz, a@b, @c.d x@@y.z a@b.c@d.e é🙂 q@r.st.",
    "1.2.3.4.5.6.7.8 256.1.1.1 001.002.0003.255 1.2.3 9.9.9.9é 10.0.0.300.1.1.1",
    "4539 1488 0343 6467 and 4539-1488-0343-6468, 79927398713 4539148803436467 1 2  3",
    "+1 (873) 555-9509 +44 20 7946 0958. +12 +1234567890123456 ++49(0)30-1234567- x",
    "127.0.0.1 0.0.0.0 10.0.0.1 192.168.0.1, 000.0.00.000 1.2.3.0000256 1.2.3.00255",
    "4111 1111 1111 1111\n4111-1111-1111-1111 4111 1111 1111 1111, 1234567890123 12345678901234567890",
    ", ".join(str(7919 * i) for i in range(60_000)),
    "\n".join(f"é{i}@b.com 10.0.{i % 300}.0" for i in range(30_000)),
    None, "", "7" * 40_000 + "a" * 40_000 + "@", "1." * 20_000, ("q@w.ee " * 3000),
]


def test_base_spans(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(1, TEXTS[1], "x")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, base string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert [tuple(x) for x in r.base] == brute(TEXTS[r.doc_id])
        assert set(r.base) <= set(r.spans)


def test_added_spans(spark):
    """Proposed spans of familiar form are added once the labelers agree."""
    texts = [f"phone +1 (873) 555-95{i:02d} ok" for i in range(60)] + [f"call: (873) 555-95{i:02d} ok" for i in range(60)]
    texts += ["x" * i for i in range(9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert all(len(got[i].base) == 1 for i in range(60)) and not any(got[i].base for i in range(60, 129))
    assert [tuple(x) for x in got[70].spans] == [(6, "phone", 20)]
    assert reliable_cells({}) == set() and find_personal_data(docs.limit(0)).collect() == []


def test_tables(spark, odd):
    rows = {r.doc_id: r for r in documents_personal_data(spark, odd).collect()}
    texts = spark.read.parquet(f"{odd}/documents.parquet").collect()
    assert len(rows) == len(texts)
    for t in texts:
        want, got = brute(t.text), rows[t.doc_id]
        assert got.base_sha256 == sha256(",".join(f"{k}:{s}:{e}" for s, k, e in want).encode()).hexdigest()
        assert (got.n_email, got.n_ip, got.n_card, got.n_phone) == tuple(sum(k == x for _, k, _ in want) for x in PLAIN)
