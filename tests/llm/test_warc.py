import base64
import glob
import hashlib
import os
import uuid

from hirelake.llm import warc


def test_round_trip(spark, scratch):
    htmls = ["<p>é</p>", "<p>b\r\n\r\n</p>", None, "", "<p>é</p>", "x" * 400_000, "<p>é</p>"]
    rows = [(100 - i, f"http://a/{i}\n", x) for i, x in enumerate(htmls * 5)]
    rows += [(1, None, "twice"), (1, None, "twice"), (1, "http://z", "twice"), (None, "http://n", "twice"), (None, None, "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as digest", "1 as id").repartition(4)
    files = warc.write(pages, f"file://{scratch}/{uuid.uuid4()}", file_bytes=1500)
    assert files.count() > 8 and files.selectExpr("sum(records)").first()[0] == len(rows)
    found = warc.read(files).collect()
    first = {}
    for page, _, html in rows:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    full = lambda page, html: (str(page) if page is not None else None, len((html or "").encode()), base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode())
    assert sorted(((r["id"], r["payload_bytes"], r["payload_digest"]) for r in found), key=str) == sorted((full(p, h) for p, _, h in rows), key=str)
    responses = {r["payload_digest"]: r for r in found if r["record_type"] == "response"}
    assert len(responses) == len({h or "" for _, _, h in rows}) == sum(r["record_type"] == "response" for r in found)
    for html, page in first.items():
        r = responses[full(0, html)[2]]
        assert r["id"] == str(page) and r["payload"].decode() == html
    assert all(r["refers_to"] == responses[r["payload_digest"]]["id"] for r in found if r["record_type"] == "revisit")


def test_two_runs_write_the_same_files(spark, scratch):
    """Ids lie unevenly, and the rows come in another order and partitioning."""
    rows = [(i**3, f"http://a/{i % 50}", f"page {i % 700} " * 20) for i in range(1500)]
    archives = []
    for parts in (3, 7):
        pages = spark.createDataFrame(rows[::1 if parts == 3 else -1], "page_id long, url string, html string").repartition(parts)
        folder = f"{scratch}/{uuid.uuid4()}"
        assert warc.write(pages, f"file:{folder}", file_bytes=5000).count() >= 8
        archives.append({os.path.basename(x): open(x, "rb").read() for x in glob.glob(f"{folder}/*.warc.gz")})
    assert archives[0] == archives[1]


def test_small_payloads_and_empty_table(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    assert {r["record_type"] for r in warc.read(warc.write(pages, f"file://{scratch}/{uuid.uuid4()}", revisit_bytes=3)).collect()} == {"response"}
    assert warc.read(warc.write(pages.limit(0), f"file://{scratch}/{uuid.uuid4()}")).collect() == []
