"""URL parts and rules against Python's own string functions; templates on made-up hosts."""

from ladle.llm import url_filter as u


def plain(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.index(c) for c in "/?#" if c in rest] + [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    return host, rest[end:].split("?")[0].split("#")[0]


URLS = [None, "", "x", "http://", "http://A.Example.COM/en/x?y#z", "https://www.example.com/en/1", "http://com",
        "http://com/", "http://É.com/É", "a://b://c/d", "http://x.net?/es/", "http://x.net/es/a#b?c",
        "http://xcom/", "http://x.org/a b/\nc", "http://example.com/EN/", "http://x.net/fr", "http://x.net/fr/"]


def test_parts_and_longest_rule(spark):
    pages = spark.createDataFrame([(i, url, "h") for i, url in enumerate(URLS)], "page_id long, url string, host string")
    found = {r["page_id"]: r for r in u.judge_urls(pages).collect()}
    assert len(found) == len(URLS)
    for i, url in enumerate(URLS):
        host, path = plain(url)
        fits = [(len(h + p), h + p, action) for action, h, p in u.RULES
                if ("." + host).endswith("." + h) and path.startswith(p)]
        rule, action = max(fits)[1:] if fits else (None, "allow")
        assert (found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) == (
            host, path, rule, action)
    assert u.judge_urls(pages.limit(0)).count() == 0


def test_templates_follow_their_labelled_siblings(spark):
    rules = (("block", "bad.org", "/a/"), ("block", "bad.org", "/b/"),
             ("block", "mixed.org", "/a/"), ("allow", "mixed.org", "/b/"))
    urls = [f"http://{host}/{part}/{i}" for host in ("bad.org", "mixed.org", "new.org")
            for part in "abc" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {urls[r["page_id"]]: r["verdict"] for r in u.judge_urls(pages, rules).collect()}
    assert {v for url, v in verdicts.items() if "bad.org" in url} == {"block"}
    assert {v for url, v in verdicts.items() if "mixed.org/c" in url or "new.org" in url} == {"allow"}


def test_branches_without_labels_need_evidence_of_their_own(spark):
    rules = (("block", "net", "/es/"), ("block", "net", "/fr/"))
    urls = [f"http://x.net/{part}/{i}" for k, part in enumerate(("es", "fr", "en", "de"))
            for i in range(100 * k, 100 * k + 40)] + ["http://other.org/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {urls[r["page_id"]]: r["verdict"] for r in u.judge_urls(pages, rules).collect()}
    assert {url for url, v in verdicts.items() if v == "block"} == set(urls[:80])


def templates(spark, paths, **options):
    rows = spark.createDataFrame([("h", path, 1) for path in paths], "host string, path string, n long")
    return {r["path"]: r["template"] for r in u.path_templates(rows, **options).collect()}


def test_many_children_and_numbers_become_wildcards(spark):
    names = [chr(97 + i % 26) + chr(97 + i // 26) for i in range(60)]
    found = templates(spark, [f"/shop/item{i}/view" for i in range(60)] + [f"/user/{n}/posts/{n}x" for n in names]
                      + ["", "/", "/shop/"])
    assert set(found.values()) == {"", "/", "/shop/", "/shop/*/view", "/user/*/posts/*"}


def test_each_branch_decides_whether_its_children_vary(spark):
    slugs = [f"{a}-{b}" for a in ("red", "old", "big", "sad") for b in ("cat", "dog", "fox", "owl", "new")]
    found = templates(spark, [f"/posts/{s}" for s in [*slugs, "new"]] + ["/shop/new", "/shop/old"])
    assert {found[f"/posts/{s}"] for s in [*slugs, "new"]} == {"/posts/*"}
    assert found["/shop/new"] == "/shop/new" and found["/shop/old"] == "/shop/old"


def test_prominent_children_of_a_varying_branch_stay(spark):
    names = [chr(97 + i) * 3 for i in range(20)]
    found = templates(spark, [f"/{n}" for n in names] + [f"/wiki/{n}" for n in names])
    assert {found[f"/{n}"] for n in names} == {"/*"} and {found[f"/wiki/{n}"] for n in names} == {"/wiki/*"}


def test_segments_below_the_last_level_are_wildcards(spark):
    assert templates(spark, ["/a/b/c/d", "/a/b", "/a", "/a/b/"], levels=2) == {
        "/a/b/c/d": "/a/b/*/*", "/a/b": "/a/b", "/a": "/a", "/a/b/": "/a/b/*"}
    assert templates(spark, ["/a" * 400]) == {"/a" * 400: "/a" * 8 + "/*" * 392}


def test_a_small_host_rejects_a_url_that_no_rule_covers(spark):
    slugs = [f"{a}-{b}" for a in ("win", "big", "hot") for b in ("slots", "dice", "cards", "bets")]
    rules = tuple(("block", "casino.org", f"/play/{s}") for s in slugs[:-1])
    urls = [f"http://casino.org/play/{s}" for s in slugs] + ["http://casino.org/help"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {urls[r["page_id"]]: (r["rule"], r["verdict"]) for r in u.judge_urls(pages, rules).collect()}
    assert found[f"http://casino.org/play/{slugs[-1]}"] == (None, "block")
    assert found["http://casino.org/help"] == (None, "allow")
