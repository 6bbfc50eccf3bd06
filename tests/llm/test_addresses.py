"""Address rules on made-up addresses, and the model on ones that it was not trained on."""

from __future__ import annotations

import pytest

from airpair.llm import addresses


@pytest.fixture(scope="module")
def model(spark):
    return addresses.fit_addresses(addresses.labelled_addresses(spark))


def test_parts_and_rules(spark, model):
    cases = {
        "http://WWW.Example.COM/en/1?x=/es/#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://example.com/en/2": ("example.com", "/en/2", "example.com/en/", "block"),
        "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "ftp://a.net/es/x://b.com/": ("a.net", "/es/x://b.com/", "net/es/", "block"),
        "x://com#/": ("com", "", None, None), "://a.NET/fr/?": ("a.net", "/fr/", "net/fr/", "block"),
        "\n://\u00c9.net/\nq": ("\u00c9.net", "/\nq", None, None), "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://" + "a" * 300_000 + ".com/" + "b" * 300_000: ("a" * 300_000 + ".com", "/" + "b" * 300_000, "com/", "allow"),
    }
    rows = spark.createDataFrame([(u, "kept", "old") for u in cases], "url string, found string, host string")
    got = addresses.judge(rows, model).collect()
    assert len(got) == len(cases) and {r.found for r in got} == {"kept"}
    for r in got:
        host, path, rule, verdict = cases[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and verdict in (None, r.verdict)
    assert addresses.judge(rows.limit(0), model).count() == 0


def test_model_judges_addresses_it_has_not_seen(spark, model):
    blocked = ["http://m.casino-jackpot.test/en/4033.html", "https://bet-free.test/en/5462#top", "https://www.pills-cheap.test/de/6652.html",
               "http://bonus-casino.test/fr/1", "http://sports-bets-live.test/en/9", "https://loans-payday.test/en/3"]
    wanted = ["http://morning-paper.test/en/7817?utm_source=feed", "https://thewhere.test/en/8423", "http://blog.onshoreand.test/fr/7424.html",
              "https://choir.test/de/12", "https://www.observatory.test/en/stars", "http://bakery.test/es/4163"]
    got = {r.url: r.verdict for r in addresses.judge(spark.createDataFrame([(u,) for u in blocked + wanted], "url string"), model).collect()}
    right = sum(got[u] == "block" for u in blocked) + sum(got[u] == "allow" for u in wanted)
    assert right >= 11, got
