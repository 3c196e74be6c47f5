"""Tests for URL filtering and rule mining. All hosts are synthetic."""

import random
import re
from itertools import combinations, product

from barcast.llm.jobs import CRAWL_RULES, url_verdicts
from barcast.llm.url_filter import MiningSettings, classify_urls, mine_rules
from tests.llm.support import VOCABULARY, get_physical_plan, add_conflicting_columns


def create_pages_df(spark, rows):
    return spark.createDataFrame(list(rows), "page_id long, url string")


def generate_labelled_urls(sites):
    """Yield (url, verdict) pairs, blocking only URLs with "pills" or both "free" and "bets"."""
    for site, prefix, path in product(
        sites, ("free", "open", "best"), ("bets", "books", "pills")
    ):
        is_blocked = (prefix, path) == ("free", "bets") or path == "pills"
        yield f"https://{prefix}-{site}.test/{path}/17", (
            "block" if is_blocked else "allow"
        )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "HTTP://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/#top", "badexample.net", "/en/", "net/", "block"),
        (
            "http://example.com/de/\nx",
            "example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        ("x://org/fr/a://b", "org", "/fr/a://b", "org/fr/", "allow"),
        ("http://example.net?/", "example.net", "", None, "allow"),
        ("http://É.planet/", "É.planet", "/", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://net/" + "a/" * 100_000, "net", "/" + "a/" * 100_000, "net/", "block"),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = add_conflicting_columns(
        create_pages_df(spark, [(page_id, case[0]) for page_id, case in rows])
    )
    results = sorted(
        (row[:5] for row in classify_urls(pages_df, CRAWL_RULES).collect()), key=str
    )
    assert results == sorted(((page_id, *case[1:]) for page_id, case in rows), key=str)


def test_mined_rules_match_brute_force(spark):
    examples = list(generate_labelled_urls(VOCABULARY[:30]))
    verdicts = {}
    for url, verdict in examples:
        *host_words, path = re.findall("[a-z]+", url.removeprefix("https"))
        tokens = sorted([*(f"host:{word}" for word in host_words), f"path:{path}"])
        for itemset in (
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ):
            verdicts.setdefault(frozenset(itemset), []).append(verdict)
    strong_rules = {
        key: labels[0]
        for key, labels in verdicts.items()
        if len(labels) >= 20 and len(set(labels)) == 1
    }
    minimal_rules = {
        key: label
        for key, label in strong_rules.items()
        if not any(other < key for other in strong_rules)
    }
    mined_rules = mine_rules(
        spark.createDataFrame(examples * 2, "url string, verdict string")
    ).collect()
    assert {
        frozenset(rule.tokens): rule.verdict for rule in mined_rules
    } == minimal_rules
    assert minimal_rules[frozenset({"host:free", "path:bets"})] == "block"


def test_mined_rules_classify_unseen_sites_despite_long_training_urls(spark):
    long_examples = [
        (f"http://long.test/{'/'.join(VOCABULARY[-60:])}/{n}", "block")
        for n in range(25)
    ]
    examples = [
        *generate_labelled_urls(VOCABULARY[:30]),
        *long_examples,
        (None, "block"),
        ("http://a.test/", None),
    ]
    labelled_df = spark.createDataFrame(examples, "url string, verdict string")
    holdout = list(generate_labelled_urls(VOCABULARY[100:103]))
    pages_df = create_pages_df(spark, enumerate(url for url, _ in holdout))
    results = sorted(
        classify_urls(
            pages_df, [], labelled_df, MiningSettings(basket_tokens=8)
        ).collect()
    )
    assert [row.verdict for row in results] == [verdict for _, verdict in holdout]


def test_long_url_counterexamples_lower_rule_confidence(spark):
    examples = [
        (f"http://a.test/{'/'.join(VOCABULARY[:10])}/{n}.html", "allow")
        for n in range(50)
    ]
    examples += [(f"http://b.test/{n}.html", "block") for n in range(50)]
    labelled_df = spark.createDataFrame(examples, "url string, verdict string")
    pages_df = create_pages_df(
        spark, enumerate(["http://c.test/1.html", "http://b.test/1.html"])
    )
    results = sorted(classify_urls(pages_df, [], labelled_df).collect())
    assert [row.verdict for row in results] == ["allow", "block"]


def test_support_and_confidence_are_exact_for_short_and_long_urls(spark):
    rng, examples, verdicts = random.Random(0), [], {}
    for n in range(400):
        words = rng.sample(VOCABULARY[:16], rng.choice([5, 8, 12]))
        verdict = "block" if len({*words} & {*VOCABULARY[:4]}) in (0, 4) else "allow"
        examples.append((f"http://{n}/{'/'.join(words)}", verdict))
        tokens = sorted(f"path:{word}" for word in words)
        for itemset in (
            itemset for size in (1, 2, 3, 4) for itemset in combinations(tokens, size)
        ):
            verdicts.setdefault(frozenset(itemset), []).append(verdict)
    strong_rules = {
        (key, verdict): (
            labels.count(verdict) / len(labels),
            labels.count(verdict) / len(examples),
        )
        for key, labels in verdicts.items()
        for verdict in set(labels)
        if labels.count(verdict) >= 20 and labels.count(verdict) / len(labels) >= 0.8
    }
    expected = {
        (key, verdict): metrics
        for (key, verdict), metrics in strong_rules.items()
        if not any(
            k < key and v == verdict and c >= metrics[0]
            for (k, v), (c, _) in strong_rules.items()
        )
    }
    labelled_df = spark.createDataFrame(examples, "url string, verdict string")
    mined_rules = mine_rules(
        labelled_df, MiningSettings(min_confidence=0.8, max_rule_tokens=4)
    ).collect()
    assert {
        (frozenset(r.tokens), r.verdict): (r.confidence, r.support) for r in mined_rules
    } == expected
    assert any(len(key) == 4 for key, _ in expected)


def test_classifies_sample_pages_without_python_udfs(spark, data_root):
    verdicts_df = url_verdicts(spark, str(data_root / "sf0.01"))
    assert any(row.mined_rule for row in verdicts_df.collect())
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(create_pages_df(spark, []), CRAWL_RULES).collect() == []
