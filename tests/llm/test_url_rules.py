"""Url rules give the same verdicts as testing every rule on every url."""

from __future__ import annotations

import random

from churnscope.llm import url_rules

SCHEMA = "host string, path string, verdict string"


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = rest[: min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])]
    path = rest[len(host) :]
    path = path[: min([path.find(c) for c in "?#" if c in path] + [len(path)])]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[2:] if fitting else (None, "allow")))


def test_matches_plain_rules(spark):
    rng = random.Random(2)
    labels, paths = ["com", "a", "b", "ab", "net"], ["", "/", "/a", "/a/", "/a/b/c", "/ab"]
    rules = {(".".join(rng.choices(labels, k=rng.randint(1, 3))), rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(60)}
    rules = [(h, p, v) for (h, p), v in rules.items()]
    urls = [f"http://{'.'.join(rng.choices(labels, k=rng.randint(1, 4)))}{rng.choice(paths)}{rng.choice(['', '?x=/a', '#y', 'b'])}" for _ in range(800)]
    urls += [None, "", "no-scheme.com/a", "x://", "http://COM/A", "http://É.com/", "http://a.com:80/a/", "http://u://v/a"] + urls[:1] * 300
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(None, None, None)], "page_id long, url string, rule string")
    rows = url_rules.filter_pages(pages, spark.createDataFrame(rules, SCHEMA)).collect()
    assert len(rows) == len(urls) + 1
    found = {r.page_id: tuple(r)[1:] for r in rows}
    assert [found[i] for i in range(len(urls))] == [plain_verdict(u, rules) for u in urls]


def test_empty_tables(spark):
    rules, pages = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "page_id long, url string")
    assert url_rules.filter_pages(pages, rules).collect() == []
    rows = url_rules.filter_pages(spark.createDataFrame([(1, "http://a.b/")], "page_id long, url string"), rules).collect()
    assert [tuple(r) for r in rows] == [(1, "a.b", "/", None, "allow")]


def test_hosts_of_many_labels(spark):
    host = "a." * 20_000 + "b.com"
    pages = spark.createDataFrame([(1, f"http://{host}/x")], "page_id long, url string")
    rules = spark.createDataFrame([("com", "/", "allow"), ("b.com", "/x", "block"), ("x.b.com", "/", "allow")], SCHEMA)
    assert [tuple(r) for r in url_rules.filter_pages(pages, rules).collect()] == [(1, host, "/x", "b.com/x", "block")]
