import gzip

import pytest

from riskframe.llm.archives import arc_records, convert_archives, read_warc


# The archives below are made up for the test.
def archive(version, records):
    more = "200 - - 0 a.arc " if version == 2 else ""
    names = "URL IP-address Archive-date Content-type " + ("Result-code Checksum Location Offset Filename " if version == 2 else "") + "Archive-length"
    about = f"{version} 0 me\n{names}\n".encode()
    out = f"filedesc://a.arc 0.0.0.0 19990101000000 text/plain {more}{len(about)}\n".encode() + about
    for url, date, body in records:
        out += f"\n{url} 1.2.3.4 {date} text/html {more}{len(body)}\n".encode() + body
    return out


BIG = b"\r\n\r\nWARC/1.1\r\n\xff\x00" + b"x" * 1500
HTTP = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n"


def test_round_trip(spark, tmp_path):
    one = archive(1, [("http://a/", "20000101000000", HTTP + BIG), ("http://b/", "20000102", HTTP + b"small"), ("dns:a", "20000101000001", b"a. IN A")])
    two = archive(2, [("http://c/", "20000103000000", HTTP + BIG), ("http://d/", "20000104000000", HTTP + b"small"), ("http://e/", "20000101000000", HTTP), ("http://cc/", "20000103000000", HTTP + BIG)])
    files = spark.createDataFrame([("one", bytearray(one), 1), ("two", bytearray(gzip.compress(two)), 2), ("none", None, 3)], "path string, content binary, headers int")
    convert_archives(files, f"{tmp_path}/warc")
    rows = read_warc(spark, f"{tmp_path}/warc").collect()
    by = {r.headers.get("warc-target-uri"): r for r in rows}
    assert len(rows) == 9 and sum(r.headers["warc-type"] == "warcinfo" for r in rows) == 2
    assert bytes(by["http://cc/"].block) == HTTP + BIG and by["http://cc/"].headers["warc-type"] == "response"
    assert by["http://c/"].headers["warc-type"] == "revisit"
    revisit = by["http://a/"].headers
    assert revisit["warc-type"] == "revisit" and bytes(by["http://a/"].block) == HTTP
    assert revisit["warc-refers-to"] == by["http://cc/"].headers["warc-record-id"]
    assert revisit["warc-refers-to-date"] == "2000-01-03T00:00:00Z" and revisit["payload-length"] == str(len(BIG))
    assert bytes(by["http://b/"].block) == bytes(by["http://d/"].block) == HTTP + b"small"
    assert by["dns:a"].headers["warc-type"] == "resource" and bytes(by["dns:a"].block) == b"a. IN A"
    assert len({r.headers["warc-record-id"] for r in rows}) == 9
    convert_archives(files.limit(0), f"{tmp_path}/empty")
    assert read_warc(spark, f"{tmp_path}/empty").collect() == []


def test_damaged_archives():
    good = archive(1, [("http://a/", "20000101000000", b"body")])
    for bad in (good[:-2], good + b"\nno record line\nx", archive(2, []) + b"\nhttp://a/ 1.2.3.4 20000101000000 text/html 0\n"):
        with pytest.raises(ValueError):
            list(arc_records("a", bad))
