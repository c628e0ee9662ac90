"""Tests for URL rule matching against a brute-force check of every rule on every URL."""

import re
from itertools import product
from random import Random

import pytest
from pyspark.errors import PySparkException

from hemwise.llm.url_rules import (
    judge_urls,
    compile_pattern_rules,
    compile_prefix_rules,
    build_rule_index,
)
from hemwise.operators import joins
from hemwise.sources.tables import create_local_df
from tests.llm.corpus import create_documents_df, collect_by_doc_id
from tests.support import assert_rows, get_physical_plan


def create_prefix_rules(spark, *rules):
    return compile_prefix_rules(
        create_local_df(spark, rules, "host string, path string, action string")
    )


def create_pattern_rules(spark, *rules):
    return compile_pattern_rules(
        create_local_df(spark, rules, "pattern string, action string")
    )


def collect_url_verdicts(spark, urls, rules, *columns, **options):
    return collect_by_doc_id(
        judge_urls(create_documents_df(spark, urls), rules, url="text", **options),
        *columns,
    )


def matches_pattern(pattern, address):
    """Return whether the pattern matches the address by tracking all reachable positions."""
    host = re.match("[^/?#]*", address)[0]
    positions = set(range(len(address) + 1))
    if pattern.startswith("||"):
        positions = {0} | {i + 1 for i, char in enumerate(host) if char == "."}
    for char in pattern.removeprefix("||").removesuffix("|").lower():
        if char == "*":
            positions = set(
                range(min(positions, default=len(address) + 1), len(address) + 1)
            )
        elif char == "^":
            positions = {
                i for i in positions if not f" {address} "[i : i + 2].isalnum()
            }
        else:
            positions = {i + 1 for i in positions if address[i : i + 1].lower() == char}
    return len(address) in positions if pattern.endswith("|") else bool(positions)


@pytest.mark.parametrize("broadcast_rows", [200_000, 1])
def test_indexed_lookup_matches_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = Random(1)
    tokens = ["ad", "ads", "Bad", "x1"]
    addresses = list(
        map("".join, product(tokens, ".", tokens, "/", tokens, "?+", tokens))
    )
    fragments = [*tokens, *tokens, ".", "/", "?", "+", "*", "^"]
    sampled_rules = {
        rng.choice(["", "||"])
        + "".join(rng.choices(fragments, k=4))
        + rng.choice(["", "|"])
        for _ in range(1000)
    }
    # Exclude overly broad rules, which would shadow the others.
    matches_by_rule = {
        rule: {address for address in addresses if matches_pattern(rule, address)}
        for rule in sampled_rules
    }
    rules = [
        rule
        for rule in sampled_rules
        if len(matches_by_rule[rule]) <= len(addresses) / 8
    ]
    expected = [
        max(
            ((len(rule), rule) for rule in rules if address in matches_by_rule[rule]),
            default=(0, None),
        )[1]
        for address in addresses
    ]
    rules_df = create_pattern_rules(spark, *((rule, "block") for rule in rules))
    assert len(set(expected)) > 20
    assert (
        collect_url_verdicts(
            spark, [f"http://{address}" for address in addresses], rules_df, "rule"
        )
        == expected
    )


def test_extracts_host_and_path(spark):
    cases = {
        "HTTP://WWW.Ä.Com/En/a?q=/b#c": ("www.Ä.com", "/En/a"),
        "a://user@b.com:80#x/y": ("user@b.com:80", ""),
        "b.com/?next=http://c.org/d\n": ("c.org", "/d\n"),
        "file:///etc": ("", "/etc"),
        "b.com/en/": ("", ""),
        None: ("", ""),
    }
    assert collect_url_verdicts(
        spark, cases, create_pattern_rules(spark), "host", "path"
    ) == list(cases.values())


def test_longest_prefix_takes_precedence_over_patterns(spark):
    rules_df = create_prefix_rules(
        spark,
        ("com", "/", "allow"),
        ("Shop.com", "/en/", "block"),
        ("www.shop.com", "/en/", "allow"),
        ("tie.org", None, "allow"),
        ("tie.org", None, "block"),
        ("tie.org", None, "block"),
        (None, "/", "block"),
        ("net", "/", None),
    ).union(
        create_pattern_rules(
            spark, ("^casino-with-a-long-name^", "block"), (None, "block")
        )
    )
    cases = {
        "http://a.b.shop.com/en/1": ("shop.com/en/", "block"),
        "http://www.shop.com/en/": ("www.shop.com/en/", "allow"),
        "http://myshop.com/en/": ("com/", "allow"),
        "http://shop.com/EN/": ("com/", "allow"),
        "http://shop.com?/en/": (None, "review"),
        "http://a.net/shop.com/en/": (None, "review"),
        "http://tie.org": ("tie.org", "block"),
        "http://tie.org.uk": (None, "review"),
        "http://casino-with-a-long-name.com/": ("com/", "allow"),
        "http://casino-with-a-long-name.net/": ("^casino-with-a-long-name^", "block"),
    }
    assert collect_url_verdicts(
        spark, cases, rules_df, "rule", "verdict", default="review"
    ) == list(cases.values())


def test_indexes_rule_by_rarest_complete_token(spark):
    expected = {
        "||ads.shop.com/": "shop",
        "/ads/ban*/com/": "ads",
        "^new^ads^": "new",
        "shop": "",
    }
    rules_df = create_pattern_rules(spark, *((rule, "block") for rule in expected))
    tokens_df = create_local_df(
        spark, [("com",)] * 9 + [("ads",)] * 3 + [("shop",)], "token string"
    )
    assert_rows(
        build_rule_index(rules_df, tokens_df).select("rule", "token"), expected.items()
    )


def test_plan_has_no_python_udfs_or_cross_joins(spark):
    rules_df = create_pattern_rules(spark, ("^b^", "block"))
    verdicts_df = judge_urls(
        create_documents_df(spark, ["a://b"]), rules_df, url="text"
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )


def test_rejects_unknown_action(spark):
    with pytest.raises(PySparkException, match="not deny"):
        collect_url_verdicts(
            spark, ["a://b"], create_pattern_rules(spark, ("b", "deny")), "verdict"
        )
