"""URL rules, shared lines and pseudonyms against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from gridcast.llm.boilerplate import without_boilerplate
from gridcast.llm.pseudonyms import pseudonym_key, pseudonymized
from gridcast.llm.url_rules import CRAWL_RULES, UrlRules, judge_urls


def plain_verdict(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    address = re.split("[?#]", rest, maxsplit=1)[0]
    host, slash, path = address.partition("/")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    path = slash + path
    fits = [(len(r), len(r.split("/")[0]), v == "block", r, v) for v, r in rules
            if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_urls_match_a_scan_of_all_rules(spark):
    rng = random.Random(4)
    rules = [*CRAWL_RULES, ("block", "a.b/x"), ("allow", "a.b/xy/"), ("allow", "b/"), ("block", "b/"), ("block", "b/x//z")]
    hosts = ["example.com", "www.example.com", "WWW.Example.com", "xexample.com", "a.b", "b", "c.a.b", "example.net", "", "com:80",
             "É.com", "com"]
    paths = ["", "/", "/en", "/en/", "/en/1?q=/es/", "/es/2#x", "/fr/", "/x", "/xy/z", "/x//z", "?a://b/", "#", "/en//"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "example.com/en/", "://", "x:// /", "a://b/x\n/y"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).count() == 0
    with pytest.raises(ValueError, match="not a rule"):
        UrlRules([("allow", "no-slash")])


def plain_removal(docs, min_sites=10, min_words=5):
    """``text, removed lines`` of each document by the rule for shared lines, worked out text by text."""
    def usable(text):
        lines = [line.strip(" ") for line in (text or "").split("\n")]
        return [bool(x) and (len(x.split(" ")) >= min_words or i in (0, len(lines) - 1)) for i, x in enumerate(lines)], lines

    sites, used, total = defaultdict(set), Counter(), Counter()
    for _, text, site in docs:
        for good, line in zip(*usable(text), strict=True):
            total[line] += 1
            if good:
                used[line] += 1
                sites[line].add(site or "")
    spread = {x for x in sites if len(sites[x]) >= min_sites and 2 * used[x] > total[x]}
    pages = {}
    for _, text, site in docs:
        good, lines = usable(text)
        held = frozenset(x for ok, x in zip(good, lines, strict=True) if ok and x in spread)
        if held:
            before = pages.get(text, (site or "",))[0]
            pages[text] = min(before, site or ""), held, sum(map(len, set(lines))) - sum(map(len, held))
    found = defaultdict(set)
    for line in spread:
        around = [p for p in pages.values() if line in p[1] and p[2] > 0]
        usual = Counter(held for _, held, _ in around)
        for site, held, own in around:
            if own >= sum(map(len, held)) - len(line) or 3 * usual[held] > 2 * len(around):
                found[line].add(site)
    gone = {line for line, on in found.items() if len(on) >= min_sites}
    result = {}
    for number, text, _ in docs:
        good, lines = usable(text)
        own = [raw for raw, ok, x in zip((text or "").split("\n"), good, lines, strict=True) if not (ok and x in gone)]
        result[number] = ("\n".join(own), len(lines) - len(own)) if len(own) < len(lines) else (text, 0)
    return result


def test_lines_on_many_sites_go(spark):
    """Made-up pages around shared lines, templates, copied texts, and lines just below and at the threshold."""
    rng = random.Random(6)
    sites = [f"s{i}" for i in range(40)] + [None]
    template = [f"entry {k} of a menu that every page of these sites shows" for k in range(6)]
    docs = []
    for number in range(600):
        own = [" ".join(f"u{rng.randint(0, 10**9)}" for _ in range(12)) for _ in range(3)]
        site = rng.choice(sites)
        if number % 2:
            own.insert(rng.randint(0, 3), "all rights reserved by the grid")
        if site in sites[:9]:
            own.append("nine sites hold this one line")
        if site in sites[9:19]:
            own.append(" ten sites hold this one line ")
        if number % 3 == 0:
            own.append("All rights reserved.")
        if number % 5 == 0:
            own.insert(rng.randint(1, 2), "by chance")
        docs.append((number, "\n".join([*own, ""] if number % 7 == 0 else own), site))
    copied = [f"line {k} of a text that was copied everywhere" for k in range(5)]
    for i, site in enumerate(sites):
        docs += [(1000 + i, "\n".join(copied), site), (1100 + i, "\n".join([*template[:3], f"own text of page {i}", *template[3:]]), site)]
        docs.append((1200 + i, "\n".join([*copied[:i % 5], f"changed here {i} and there", *copied[i % 5 + 1:]]), site))
    docs += [(2001, "", "s1"), (2000, None, "s1"), (2002, "\n\n", None)]
    want = plain_removal(docs)
    assert want[1101] == ("own text of page 1", 6) and want[1001][1] == want[1201][1] == 0
    assert any(removed and "All rights reserved." in docs[n][1] and "All rights reserved." not in text
               for n, (text, removed) in want.items() if n < 600)
    assert not any("by chance" in docs[n][1] and "by chance" not in want[n][0] for n in range(600))
    table = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, source string, line int")
    found = without_boilerplate(table)
    assert found.columns == [*table.columns, "removed_lines"]
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in found.collect()} == want
    assert without_boilerplate(table.limit(0)).count() == 0


def test_removed_lines_of_a_table_match_the_plain_rule(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "source")
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in without_boilerplate(docs, min_sites=8).collect()}
    assert found == plain_removal([tuple(r) for r in docs.collect()], min_sites=8)


def test_shared_lines_go_from_short_pages_but_copied_texts_stay(spark):
    """Made-up pages that consist mostly of a shared passage, and a text copied with a changed line on each site."""
    rng = random.Random(9)
    passage = " ".join(f"p{k}" for k in range(60))
    body = [f"part {k} of a text that many sites have copied" for k in range(5)]
    docs, want = [], {}
    for number in range(30):
        own = " ".join(f"u{rng.randint(0, 10**9)}" for _ in range(6))
        docs.append((number, f"{own}\n{passage}", f"s{number}"))
        want[number] = (own, 1)
        copy = "\n".join([*body[:number % 5], own + " changed", *body[number % 5 + 1:]])
        docs += [(100 + number, copy, f"s{number}"), (200 + number, "\n".join(body), f"s{number}")]
        want |= {100 + number: (copy, 0), 200 + number: ("\n".join(body), 0)}
    found = without_boilerplate(spark.createDataFrame(docs, "doc_id long, text string, source string"))
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in found.collect()} == want


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])


def test_pseudonyms_keep_format_and_links(spark):
    """All values are made up; the card numbers are public test numbers."""
    values = {
        "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}", "4111111111111111": r"\d{16}", "378282246310005": r"\d{15}",
        "+1 (988) 555-2485": r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}", "988-555-2485": r"[2-9]\d\d-[2-9]\d\d-\d{4}",
        "1985-02-28": r"\d{4}-\d\d-\d\d", "03/04/1999": r"\d\d/\d\d/\d{4}", "123-45-6789": r"\d{3}-\d\d-\d{4}",
        "42.144.35.254": r"\d+\.\d+\.\d+\.\d+", "jo.doe7@mail.example.com": r"[a-z]{2}\.[a-z]{3}\d@mail\.example\.com",
    }
    kept = ["4111111111111112", "1985-02-30", "999.1.1.1", "000-12-1234", "v1.2.3.4.5", "12345", "no data", "", None]
    rows = [(i, v if v is None else f"{v}") for i, v in enumerate([*values, *kept])]
    rows.append((99, "first " + ", ".join(values) + ". last"))
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, replaced string")
    found = {r["doc_id"]: (r["text"], r["replaced"]) for r in pseudonymized(table, "a key").collect()}
    new = [found[i][0] for i in range(len(values))]
    for before, after, shape in zip(values, new, values.values(), strict=True):
        assert re.fullmatch(shape, after) and after != before
    assert [found[len(values) + i] for i in range(len(kept))] == [(v, 0) for v in kept]
    assert found[99] == ("first " + ", ".join(new) + ". last", len(values))
    assert re.sub(" ", "", new[0]) == new[1] and re.sub(r"\D", "", new[3])[1:] == re.sub(r"\D", "", new[4])
    assert luhn(new[1]) % 10 == 0 and luhn(new[2]) % 10 == 0
    date.fromisoformat(new[5])
    other = {r["doc_id"]: r["text"] for r in pseudonymized(table, "another key").collect()}
    assert sum(other[i] == found[i][0] for i in range(len(values))) == 0


def test_no_two_values_share_a_pseudonym(spark):
    dates = spark.sql("select id as doc_id, cast(date_add(date'1900-01-01', cast(id as int)) as string) as text from range(73049)")
    found = pseudonymized(dates, "k")
    assert found.select("text").distinct().count() == 73049
    octets = spark.sql("select id as doc_id, concat('10.0.', id div 256, '.', id % 256) as text from range(20000)")
    assert pseudonymized(octets, "k").select("text").distinct().count() == 20000


@pytest.mark.parametrize("first,second", [("MM", "dd"), ("M", "d")])
def test_slashed_dates_map_one_to_one(spark, first, second):
    """Every day of two centuries, month first, and once more day first where only that reading is possible."""
    days = spark.sql("select date_add(date'1900-01-01', cast(id as int)) as day from range(73049)")
    texts = (days.selectExpr(f"date_format(day, '{first}/{second}/yyyy') as text")
             .unionByName(days.where("day(day) > 12").selectExpr(f"date_format(day, '{second}/{first}/yyyy') as text")))
    found = pseudonymized(texts, "k").selectExpr("text", "cast(split(text, '/')[0] as int) as a", "cast(split(text, '/')[1] as int) as b")
    assert texts.count() == 73049 + 44249 == found.select("text").distinct().count()
    assert found.where("a > 12").count() == 44249 and found.where("greatest(a, b) > 31 or least(a, b) > 12").count() == 0


def test_pseudonyms_need_a_key(spark, monkeypatch):
    monkeypatch.delenv("GRIDCAST_PSEUDONYM_KEY", raising=False)
    with pytest.raises(RuntimeError, match="secret"):
        pseudonym_key(spark)
    monkeypatch.setenv("GRIDCAST_PSEUDONYM_KEY", "made up for this test")
    assert pseudonym_key(spark) == "made up for this test"
