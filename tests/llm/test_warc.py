"""Archives round trip, chunk by chunk."""

from __future__ import annotations

import gzip
import hashlib
import os
from collections import defaultdict

from airpair.llm.warc import archived_pages, read_archives, write_archives

BODIES = [None, "", "x", "a\r\nb\r\n", "\r", "\r\n", "\r\r\n\r\n", "WARC/1.1\r\nWARC-Type: response\r\n\r\n", "é漢😀" * 900, "line\r\n" * 500, "ends in\r"]


def test_chunks_come_back_with_running_digests(spark, scratch):
    rows = [(str(i), None, f"http://made.up/{i} a\r\nb" if i else None, b) for i, b in enumerate(BODIES)]
    pages = spark.createDataFrame(rows, "record_id string, refers_to string, url string, payload string").repartition(2)
    write_archives(pages, f"{scratch}/w", chunk_bytes=64)
    found = defaultdict(list)
    for r in read_archives(spark, f"{scratch}/w").collect():
        found[r.record_id].append(r)
    assert len(found) == len(BODIES)
    for i, body in enumerate(BODIES):
        body, chunks = (body or "").encode(), sorted(found[str(i)], key=lambda r: r.chunk)
        assert b"".join(bytes(c.data) for c in chunks) == body
        assert [c.chunk for c in chunks] == list(range(len(chunks))) and [c.last for c in chunks] == [False] * (len(chunks) - 1) + [True]
        done = hashlib.sha1()
        for c in chunks:
            assert len(c.data) <= 64 + 3
            done.update(c.data)
            assert c.digest == done.hexdigest()
    text = b"".join(gzip.open(f"{scratch}/w/{f}").read() for f in os.listdir(f"{scratch}/w") if f.endswith(".gz"))
    assert text.count(b"WARC-Type: continuation") == sum(len(c) - 1 for c in found.values())


def test_largest_copy_answers_for_the_others(spark, scratch):
    long, html = "long " * 300, "<html>" + "é" * 600
    rows = [(1, "u", long), (9, None, long), (4, "u", long), (4, "u", long), (2, "u", "short"), (3, "u", "short"), (5, "u", None), (None, "u", long), (6, "u", html)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = archived_pages(spark, scratch).collect()
    assert len(got) == len(rows)
    of = {r.page_id: r for r in got}
    assert {k: r.refers_to for k, r in of.items()} == {1: 9, 9: None, 4: 9, 2: None, 3: None, 5: None, None: 9, 6: None}
    for i, _, body in rows:
        body = (body or "").encode()
        assert (of[i].payload_bytes, of[i].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert of[i].record_type == ("revisit" if of[i].refers_to else "response")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/none/pages.parquet")
    assert archived_pages(spark, f"{scratch}/none").count() == 0
