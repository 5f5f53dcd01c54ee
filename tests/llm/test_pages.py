"""Web archives and URL verdicts on small made-up pages."""

from __future__ import annotations

import base64
import hashlib

from storelens.llm import url_templates, web_archives
from storelens.sources.tables import run_dir


def test_archives_come_back_in_chunks(spark):
    long = "é<p>" * 50_000
    rows = [(1, "http://a/ b\n", long), (2, None, long), (3, "http://a/%20", ""), (4, "x", None), (5, "x", "WARC/1.1\r\n\r\nnot a record"), (None, "y", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    chunks = web_archives.read_chunks(spark, web_archives.write_archives(pages, run_dir(spark, "test-archives")), chunk=1000).collect()
    last = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in chunks if r["last"]}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert last[page_id] == ("revisit" if page_id in (1, 3) else "response", {1: 2, 3: 4}.get(page_id), len(payload), digest)
    own = sorted((r.chunk_no, bytes(r.data)) for r in chunks if r.page_id == 2)
    assert len(own) == 250 and b"".join(d for _, d in own) == long.encode()
    assert web_archives.read_chunks(spark, web_archives.write_archives(pages.limit(0), run_dir(spark, "test-archives"))).count() == 0


def test_rules_decide_before_templates(spark):
    bad = [(i, f"http://spam.org/casino/{i}", True) for i in range(40)]
    good = [(100 + i, f"http://spam.org/news/{i}", False) for i in range(60)]
    rest = [(200, "http://spam.org/casino/x9", None), (201, "HTTP://WWW.Example.com/en/1", None), (202, "https://m.example.com/en/", True), (203, None, None), (204, "no url", None), (205, "http://notexample.com/en/", None)]
    urls = spark.createDataFrame(bad + good + rest, "key long, url string, bad boolean")
    found = {r.key: (r.host, r.path, r.rule, r.verdict) for r in url_templates.judge_urls(urls).collect()}
    assert len(found) == 106 and found[200] == ("spam.org", "/casino/x9", None, "block") and found[100][3] == "allow"
    assert found[201] == ("www.example.com", "/en/1", "www.example.com/en/", "allow") and found[202][2:] == ("example.com/en/", "block")
    assert found[203] == found[204] == ("", "", None, "allow") and found[205][2:] == ("com/", "allow")
    assert url_templates.judge_urls(urls.limit(0)).count() == 0


def test_bad_branches_are_blocked_at_any_depth(spark):
    deep = "/".join(f"part{chr(97 + i)}" for i in range(12))
    urls = []
    for top in ("a/b/c/d", deep):
        urls += [(f"http://x.org/{top}/spam/{i}", True) for i in range(100)] + [(f"http://x.org/{top}/news/{i}", False) for i in range(150)]
    urls += [(f"http://x.org/{deep}/spam/page-{i}x/more", None) for i in range(3)] + [("http://x.org/" + "/" * 3000, None)]
    rows = spark.createDataFrame([(i, *u) for i, u in enumerate(urls)], "key long, url string, bad boolean")
    found = {r.key: r for r in url_templates.judge_urls(rows, rules=()).collect()}
    assert len(found) == len(urls)
    assert all((found[i].verdict == "block") == ("/spam/" in url) for i, (url, _) in enumerate(urls))
    assert found[0].template == "/a/b/c/d/spam/*"


def test_rare_names_under_one_parent_share_a_template(spark):
    name = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    urls = [(i, f"http://x.org/{'user' if i % 2 else 'shop'}/{name(i)}/about", i % 2 == 0) for i in range(200)]
    found = url_templates.judge_urls(spark.createDataFrame(urls, "key long, url string, bad boolean"), rules=()).collect()
    assert {(r.template, r.verdict) for r in found} == {("/user/*/about", "allow"), ("/shop/*/about", "block")}
