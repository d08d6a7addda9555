"""Web captures judged by dated list entries, compared with a plain loop over all entries."""

import random
from datetime import datetime, timedelta

from hinterland.llm.url_filter import filter_captures

START = datetime(2024, 1, 1)


def parts_of(url):
    """Host and path of the addresses in this file; none has a user or a port."""
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    return host.lower(), slash + path


def verdict(url, at, entries):
    host, path = parts_of(url)
    history = {}
    for rule, blocked, since in entries:
        if since <= at:
            latest = history.get(rule)
            if latest is None or since > latest[0]:
                history[rule] = (since, blocked)
            elif since == latest[0]:
                history[rule] = (since, latest[1] or blocked)
    held = [
        (-len(rule), rule, blocked)
        for rule, (_, blocked) in history.items()
        if host == rule or host.endswith("." + rule) or "/" in rule and f"{host}{path}/".startswith(rule + "/")
    ]
    return (min(held)[2], min(held)[1]) if held else (False, None)


def test_addresses_with_unusual_characters_are_blocked(spark):
    entries = spark.createDataFrame([("bad.example", True, START)], "rule string, blocked boolean, since timestamp")
    bad = [
        "http://bad.example/a|b", "http://bad.example/a b", "http://bad.example/?q={x}", "http://bad.example/100%",
        "http://my_shop.bad.example", "https://me:pass@word@BAD.example:8080/x", "//bad.example/x", "http://bad.example./",
    ]
    good = ["http://good.example/?to=http://bad.example/", "http://notbad.example/", "bad.example", "http://", "", None]
    rows = spark.createDataFrame([(u, START) for u in bad + good], "url string, fetched_at timestamp")
    assert {r["url"]: r["blocked"] for r in filter_captures(rows, entries).collect()} == {u: u in bad for u in bad + good}


def test_same_verdicts_as_a_loop_over_all_entries(spark):
    draw = random.Random(8)
    hosts = ["a.example", "b.a.example", "c_d.example", "example"]
    paths = ["", "/x", "/x/y z", "/x/y z/{1}", "/x|", "/x/y"]
    day = lambda: START + timedelta(days=draw.randrange(30))
    entries = [(draw.choice(hosts) + draw.choice(paths), draw.random() < 0.6, day()) for _ in range(60)]
    visits = [(f"http://{draw.choice(hosts)}{draw.choice(paths)}", day()) for _ in range(300)]
    judged = filter_captures(
        spark.createDataFrame(visits, "url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "rule string, blocked boolean, since timestamp"),
    ).collect()
    assert len(judged) == len(visits)
    assert all((r["blocked"], r["rule"]) == verdict(r["url"], r["fetched_at"], entries) for r in judged)
