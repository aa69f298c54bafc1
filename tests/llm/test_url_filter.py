"""Test URL rule mining and classification. All URLs and verdicts are synthetic."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, to_sorted_tuples
from tickerstar.llm.plans import URL_RULES
from tickerstar.llm.url_filter import classify_urls, create_listed_rules, mine_rules

LABELLED = "url string, verdict string"
PAGES = "page_id bigint, url string"
SITES = list(product(["free", "news", "casino"], ["pills", "maps", "jobs"], range(10)))


def get_expected_verdict(site, topic):
    return (
        "block" if site == "casino" or (site, topic) == ("free", "pills") else "allow"
    )


@pytest.fixture(scope="module")
def mined(spark):
    rows = [
        (f"http://{s}.test/{t}/{s}{t}{n}", get_expected_verdict(s, t))
        for s, t, n in SITES
    ]
    rows_with_nulls = [(None, "block"), ("http://news.test/", None)]
    return mine_rules(make_df(spark, LABELLED, rows + rows_with_nulls + rows[:1] * 50))


def test_mined_rules_match_brute_force(mined):
    itemset_counts, rule_counts = Counter(), Counter()
    for site, topic, _ in SITES:
        tokens = sorted([f"host:{site}", "host:test", f"path:{topic}"])
        for size in (1, 2, 3):
            itemset_counts.update(combinations(tokens, size))
            rule_counts.update(
                (itemset, get_expected_verdict(site, topic))
                for itemset in combinations(tokens, size)
            )
    confidences = Counter(
        {rule: n / itemset_counts[rule[0]] for rule, n in rule_counts.items()}
    )
    expected = [
        (list(tokens), verdict, confidence, rule_counts[tokens, verdict])
        for (tokens, verdict), confidence in confidences.items()
        if confidence >= 0.9
        and all(
            confidences[subset, verdict] < confidence
            for subset in combinations(tokens, len(tokens) - 1)
        )
    ]
    assert (["host:free", "path:pills"], "block", 1.0, 10) in expected
    assert_same_rows(mined.drop("rarest"), expected)


def test_prioritizes_listed_rules_and_handles_edge_case_rows(spark, mined):
    long_host = "a." * 50_000 + "net"
    long_path = "/" + "word/" * 50_000 + "pills"
    cases = [
        (
            "http://A.Example.NET/en/x?q=/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        (
            "http://casino.example.net/en/",
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        (
            "x://example.com/de/?u=x://org/fr/",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("http://a.net?x=/", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://Éternet/\nx", "Éternet", "/\nx", None, "allow"),
        (f"http://{long_host}/", long_host, "/", "net/", "block"),
        ("http://my-casino.org/", "my-casino.org", "/", None, "block"),
        (f"http://free.org{long_path}", "free.org", long_path, None, "block"),
        ("http://pills.org/free", "pills.org", "/free", None, "allow"),
        ("http://news.casino.org/", "news.casino.org", "/", None, "block"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "casino.net/")],
    ]
    rows = [(i % 5 or None, *case) for i, case in enumerate(cases)]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES, [row[:2] for row in rows])
    )
    edge_case_rules = [URL_RULES[0], (None, "/", "block"), ("org", "/", None)]
    rules_df = create_listed_rules(spark, [*URL_RULES, *edge_case_rules])
    result_df = classify_urls(pages_df, rules_df, mined).drop("mined_rule")
    assert_same_rows(result_df, [(row[0], *row[2:]) for row in rows])


def test_many_shared_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"t{n}" for n in range(200))
    rows = [(f"http://h{n}/{path}", "block") for n in range(10)]
    expected = [([f"path:t{n}"], "block", 1.0, 10, f"path:t{n}") for n in range(200)]
    assert_same_rows(
        mine_rules(make_df(spark, LABELLED, rows), basket_tokens=6), expected
    )


def test_rule_confidence_uses_all_url_tokens(spark):
    # The allowed URLs also contain `shop`, alongside two tokens that are more predictive.
    rows = [(f"http://b{n}/shop/pills", "block") for n in range(10)]
    rows += [(f"http://a{n}/shop/books/maps", "allow") for n in range(10)]
    rules_df = mine_rules(make_df(spark, LABELLED, rows), basket_tokens=2)
    verdicts = {"path:pills": "block", "path:books": "allow", "path:maps": "allow"}
    expected = [
        ([token], verdict, 1.0, 10, token) for token, verdict in verdicts.items()
    ]
    assert_same_rows(rules_df, expected)


def test_finds_jointly_predictive_tokens_in_long_urls(spark):
    # Each template token correlates with `allow`, while `free` and `pills` alone are neutral.
    template = "/".join(f"t{n}" for n in range(12))
    paths = {f"{template}/{pair}": "block" for pair in ("free/pills", "paid/maps")}
    paths |= {f"{template}/{pair}": "allow" for pair in ("free/maps", "paid/pills")}
    paths |= {template: "allow", "other": "block"}
    rows = [
        (f"http://a/{path}#{n}", verdict)
        for path, verdict in paths.items()
        for n in range(10)
    ]
    rules_df = mine_rules(make_df(spark, LABELLED, rows))
    pages_df = make_df(spark, PAGES, [(1, f"http://b/{template}/free/pills")])
    result_df = classify_urls(
        pages_df, create_listed_rules(spark, []), rules_df
    ).select("verdict", "mined_rule")
    assert to_sorted_tuples(result_df) == [("block", "path:free path:pills")]


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_mined_rules_for_long_urls_match_brute_force(request, session):
    rng = random.Random(1)
    rows = []
    itemset_counts = Counter()
    rule_counts = Counter()
    for n in range(90):
        words = {f"w{i}" for i in rng.sample(range(13), rng.choice([3, 6, 6, 11]))}
        words |= {f"{word}twin" for word in words & {"w0", "w1"}}
        is_blocked = ("w0" in words) == ("w1" in words) or rng.random() < 0.1
        verdict = "block" if is_blocked else "allow"
        rows.append((f"http://h{n}/{'/'.join(sorted(words))}", verdict))
        tokens = sorted(f"path:{word}" for word in words)
        itemsets = [
            itemset
            for size in range(len(tokens))
            for itemset in combinations(tokens, size + 1)
        ]
        itemset_counts.update(itemsets)
        rule_counts.update((itemset, verdict) for itemset in itemsets)
    confidences = Counter(
        {rule: n / itemset_counts[rule[0]] for rule, n in rule_counts.items() if n >= 8}
    )
    expected = [
        (list(tokens), verdict, confidence, rule_counts[tokens, verdict])
        for (tokens, verdict), confidence in confidences.items()
        if confidence >= 0.9
        and all(
            confidences[subset, verdict] < confidence
            for subset in combinations(tokens, len(tokens) - 1)
        )
    ]
    assert max(len(tokens) for tokens, *_ in expected) >= 4
    rules_df = mine_rules(make_df(request.getfixturevalue(session), LABELLED, rows))
    assert_same_rows(rules_df.drop("rarest"), expected)


def test_empty_inputs(spark, mined):
    assert classify_urls(
        make_df(spark, PAGES, []), create_listed_rules(spark, URL_RULES), mined
    ).isEmpty()
    pages_df = make_df(spark, PAGES, [(1, "a://b/c")])
    empty_rules_df = mine_rules(make_df(spark, LABELLED, []))
    result_df = classify_urls(
        pages_df, create_listed_rules(spark, []), empty_rules_df, default="block"
    )
    assert to_sorted_tuples(result_df) == [(1, "b", "/c", None, "block", None)]
