"""Surrogates for personal data, and the URL filter."""

from __future__ import annotations

import re

from tarifflow.llm import pseudonyms, url_filter

# Made-up personal data and secrets.
TEXT = ('Write to jo.81@mail7.example.com or call +1 (017) 555-7713 from 152.143.123.131. '
        'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" card 4785380592391139, Mr. Weber and Mrs. Petrova')


def replaced(spark, texts, key="key"):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in pseudonyms.pseudonymise(frame, key).collect()}


def test_surrogates_keep_the_format_and_the_rest(spark):
    found = replaced(spark, [TEXT, TEXT.upper()[:30], None, "", "nothing 1.2 here", "again jo.81@mail7.example.com"])
    shape = (r'Write to [a-z]{2}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com or call \+1 \(\d{3}\) \d{3}-\d{4} from (\d{1,3}\.){3}\d{1,3}\. '
             r'token = "[0-9a-f]{40}" card \d{16}, Mr\. [A-Z][a-z]{4} and Mrs\. [A-Z][a-z]{5}a')
    assert re.fullmatch(shape, found[0].text) and found[0].replaced == 7
    for value in ("jo.81", "7713", "152.143", "24be64", "4785", "Weber", "Petrova"):
        assert value not in found[0].text
    assert (found[2].text, found[3].text, found[4].text) == (None, "", "nothing 1.2 here")
    assert found[5].text.split()[1] in found[0].text
    assert replaced(spark, [TEXT], "other key")[0].text != found[0].text


def test_short_names_stay_distinct(spark):
    names = [f"{a}{b}" for a in "ABCDEFGHIJKLMN" for b in "aeiou"]
    found = replaced(spark, [f"Mr. {n}" for n in names])
    surrogates = {r.text for r in found.values()}
    assert len(surrogates) == len(names) and not surrogates & {f"Mr. {n}" for n in names}


def test_only_texts_with_something_to_replace_meet_other_rows(spark):
    frame = spark.createDataFrame([(1, "Mr. Bo"), (2, "nothing"), (3, None)], "doc_id long, text string")
    branches = pseudonyms.pseudonymise(frame, "key")._jdf.queryExecution().optimizedPlan().children()
    joins = ["Join" in branches.apply(k).toString() for k in range(branches.size())]
    assert joins == [False, True]


def test_repeated_and_missing_ids_keep_their_rows(spark):
    names = [f"{a}{b}" for a in "ABCDEFGHIJKLMN" for b in "aeiou"]
    rows = [(k // 2, f"Mr. {n}", n, 7) for k, n in enumerate(names)] * 2 + [(None, "Mr. Weber", "w", 7), (None, None, "x", 7), (None, "plain", "y", 7), (0, "", "z", 7)]
    found = pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string, found string, replaced int"), "key")
    assert found.columns == ["doc_id", "text", "found", "replaced"]
    got = found.collect()
    assert sorted((r.found, r.doc_id is None, r.replaced) for r in got) == sorted((n, i is None, int("Mr." in (t or ""))) for i, t, n, _ in rows)
    by_name = {n: {r.text for r in got if r.found == n} for n in names}
    assert all(len(t) == 1 for t in by_name.values()) and len(set().union(*by_name.values())) == len(names)
    assert {r.found: r.text for r in got if r.found in "xyz"} == {"x": None, "y": "plain", "z": ""}


def test_rules_and_learned_verdicts(spark):
    urls = {1: "http://A.Example.ORG/es/1", 2: "https://x.org/en/12", 3: "http://example.org/en/12?x", 4: "http://b.com/de/", 5: None, 6: "no scheme",
            7: "http://org.net/de/3", 8: "http://notexample.org/es/1", 9: "http://org", 10: "http://b.com/fr/#a"}
    frame = spark.createDataFrame([(k, u, "clash") for k, u in urls.items()], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(frame).collect()}
    assert found[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[2] == ("x.org", "/en/12", "org/", "allow") and found[3] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert found[4][2:] == ("com/de/", "block") and found[10] == ("b.com", "/fr/", "com/fr/", "allow") and found[8][2:] == ("org/", "allow")
    assert found[5][:3] == ("", "", None) and found[6][:3] == ("", "", None) and found[9] [:3] == ("org", "", None)
    assert {v for *_, v in found.values()} == {"allow", "block"}


def test_trees_learn_what_blocked_urls_look_like(spark):
    rules = (url_filter.Rule("block", "bad.net", "/"), url_filter.Rule("allow", "good.net", "/"))
    looks = lambda k: "/a-b-c/9" + "7" * 12 + "?q=1&r=2" if k % 2 else "/page"
    urls = [(k, f"http://s{k}.{'bad' if k % 2 else 'good'}.net{looks(k)}") for k in range(200)] + [(k, f"http://other{k}.net{looks(k)}") for k in range(200, 240)]
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).collect()}
    assert all(found[k] == ("block" if k % 2 else "allow") for k in range(240))


def test_one_kind_of_label_decides_all(spark):
    frame = spark.createDataFrame([(1, "http://x.org/"), (2, "http://y.net/")], "page_id long, url string")
    assert {r.verdict for r in url_filter.judge_urls(frame, (url_filter.Rule("block", "org", "/"),)).collect()} == {"block"}
    assert url_filter.judge_urls(frame.limit(0)).count() == 0


def test_an_address_with_very_many_parts(spark):
    address = "someone@" + "part." * 20000 + "example"  # made up for this test
    rows = [(1, f"write to {address} today"), (2, "write to someone@example.org.")]
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert address not in found[1] and found[1].endswith(" today") and len(found[1]) == len(rows[0][1])
    assert found[2].startswith("write to ") and found[2].endswith(".org.") and "someone" not in found[2]
