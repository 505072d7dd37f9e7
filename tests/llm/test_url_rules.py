"""URL rules against a plain matcher, and the automaton against fnmatch."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from statlake.llm.url_rules import Globs, Rule, judge_urls
from statlake.llm.words import text_bytes

RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest, re.S).groups()
    host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fit = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fit, key=lambda r: len(str(r)), default=None)
    return host, path, best and str(best), best.verdict if best else "allow"


def test_urls_get_the_longest_rule(spark):
    rng = random.Random(1)
    hosts = ["example.net", "a.Example.NET", "badexample.net", "net", "org", "x.org", "example.com", "example.com.uk", ""]
    tails = ["", "/", "/en/", "/en", "/de/1?x=/fr/", "/fr/#a", "?/en/", "#", "/fr/" + "x" * 3000, "/é\n/fr/"]
    urls = [rng.choice(["http", "https", "", "a://b"]) + "://" + rng.choice(hosts) + rng.choice(tails) for _ in range(500)]
    urls += [None, "", "example.net/en/", "://"]
    rows = [(i, u, "p") for i, u in enumerate(urls)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, path string"), RULES).collect()
    assert {r.page_id: tuple(r)[1:] for r in got} == {i: plain(u) for i, u, _ in rows}


def test_globs_over_several_words():
    rng = random.Random(2)
    patterns = ["".join(rng.choices("ab/*", k=rng.randint(1, 9))) for _ in range(60)]
    texts = ["".join(rng.choices("ab/", k=rng.randint(0, 12))) for _ in range(400)]
    plain = [re.compile(re.sub(r"\*+", lambda m: ".*" if len(m.group()) > 1 else "[^/]*", p)) for p in patterns]
    got = Globs(patterns).match(*text_bytes(pa.array(texts)))
    assert (got == np.array([[bool(p.fullmatch(t)) for p in plain] for t in texts])).all()


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
