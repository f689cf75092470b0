"""WARC archives: an exact round trip, with pages that look like archives."""

from __future__ import annotations

import hashlib

import pytest

from estatelens.llm import warc
from estatelens.llm.common import new_folder

#: Made up for the test: a whole record inside a page, with a length that leads astray.
FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 40\r\n\r\n" + "x" * 40 + "\r\n\r\n"


@pytest.mark.parametrize("range_bytes", [700, 5_000, 10_000_000])
def test_round_trip(spark, range_bytes):
    html = [None, "", "<p>é</p>", FAKE, FAKE * 30, "long " * 900, "long " * 900, "same" * 240, "same" * 240, "WARC/1.1\r\n\r\n" * 200]
    pages = [(i * 3, None if i == 2 else f"http://a b/{i}\r\nX: y", html[i % len(html)]) for i in range(60)]
    path = new_folder(spark, "test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path)
    got = {r.page_id: r for r in warc.read_archives(spark, path, range_bytes).collect()}
    assert got.keys() == {p[0] for p in pages}
    last = {p[2]: p[0] for p in pages}
    for page_id, _, text in pages:
        payload = (text or "").encode()
        refers = last[text] if len(payload) >= 1000 and last[text] != page_id else None
        want = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if refers is not None else "response", refers)
        assert tuple(got[page_id])[3:] == want


def test_no_pages(spark):
    path = new_folder(spark, "test")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0
