"""URL parts, rules and the classifier behind them."""

from __future__ import annotations

from tarmac.llm.urls import filtered_urls, labelled_urls

RULES = (("block", "net/"), ("allow", "site.net/en/"), ("block", "shop.org/"))


def test_parts_rules_and_odd_rows(spark):
    urls = {
        1: ("HTTP://A.Site.NET:80/En/x?q=http://b", "a.site.net:80", "/En/x", None),
        2: ("http://a.site.net/en/x#top", "a.site.net", "/en/x", "site.net/en/"),
        3: ("http://a.site.net/EN/x", "a.site.net", "/EN/x", "net/"),
        4: ("http://planet?a=/b", "planet", "", None),
        5: ("http://net", "net", "", None),
        6: ("no scheme net/", "", "", None),
        7: (None, "", "", None),
        8: ("", "", "", None),
        9: ("x://ÄB.shop.org/\n/y", "Äb.shop.org", "/\n/y", "shop.org/"),
        10: ("http://myshop.org/" + "a" * 50_000, "myshop.org", "/" + "a" * 50_000, None),
    }
    pages = spark.createDataFrame([(i, u[0], "clash") for i, u in urls.items()] * 2, "page_id bigint, url string, host string")
    got = filtered_urls(pages, labelled_urls(spark), RULES).collect()
    assert len(got) == 2 * len(urls)
    assert {r.page_id: (r.host, r.path, r.rule) for r in got} == {i: u[1:] for i, u in urls.items()}
    verdicts = dict(RULES[i][::-1] for i in range(3))
    assert all(r.verdict == (verdicts[r.rule] if r.rule else "block" if r.score >= 0.5 else "allow") for r in got)
    assert all(r.verdict == "allow" for r in got if not r.host)
    assert filtered_urls(pages.limit(0), labelled_urls(spark), RULES).collect() == []


def test_sites_that_were_not_learned(spark):
    """Sites are held out whole, so that no address of a judged one was seen."""
    known = labelled_urls(spark)
    site = "regexp_extract(url, '(?:www|m|blog)?[.]?([a-z-]+)[.](com|org|net|info)', 1)"
    fold = f"pmod(crc32({site}), 5)"
    judged = known.where(f"{fold} = 0").selectExpr("label", "url", "row_number() over (order by url) page_id")
    scores = filtered_urls(judged, known.where(f"{fold} <> 0")).join(judged, "page_id").select("label", "verdict").collect()
    right = sum((r.verdict == "block") == bool(r.label) for r in scores)
    assert right >= 0.75 * len(scores) > 50
