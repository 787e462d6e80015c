"""URL filter tests. All hostnames are fictitious."""

from random import Random

import numpy as np
import pytest

from flowtally.llm.queries import URL_RULES
from flowtally.llm.url_filter import (
    Rule,
    extract_host_links,
    compute_host_trust,
    classify_urls,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, get_query_plan


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    )


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/x">x</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.COM/en/1?q#f",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://net/fr/a://b/c", "net", "/fr/a://b/c", "net/fr/", "block"),
        ("http://planet/fr/", "planet", "/fr/", None, "allow"),
        ("http://b.com?next=/en/", "b.com", "", None, "allow"),
        (
            "://É.org:80/\n" + "x" * 100_000,
            "É.org:80",
            "/\n" + "x" * 100_000,
            None,
            "allow",
        ),
        *((url, "", "", None, "allow") for url in (None, None, "", "example.com/en/")),
    ]
    classified_df = classify_urls(
        make_pages_df(spark, [(None, url, None) for url, *_ in cases]), URL_RULES
    )
    assert_rows_equal(
        classified_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )
    assert "Python" not in get_query_plan(classified_df)


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [Rule("allow", "test"), Rule("block", "test")]
    assert (
        classify_urls(make_pages_df(spark, [(1, "http://a.test/", "")]), rules)
        .first()
        .verdict
        == "block"
    )


def test_extracts_only_anchor_links_to_external_hosts(spark):
    html = """<A class=x HREF = 'HTTP://B.test/p'> <a href=//c.test?q> <a href="/d.test">
        <link href="http://e.test/"> <a data-href="http://f.test"> <a href="mailto:x@g.test">"""
    rows = [
        (1, "http://a.test/", html + make_links_html("a.test", "b.test")),
        (2, None, html),
    ]
    assert_rows_equal(
        extract_host_links(make_pages_df(spark, rows)),
        [("a.test", "b.test"), ("a.test", "c.test")],
    )


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(spark):
    links = {
        "good": ["critic"],
        "critic": ["spam"],
        "farm": ["spam"],
        "feeder": ["farm"],
        "spam": ["victim"],
        "victim": [],
    }
    rows = [
        (1, f"http://{host}/", make_links_html(*targets))
        for host, targets in links.items()
    ]
    classified_df = classify_urls(
        make_pages_df(spark, rows), [Rule("allow", "good"), Rule("block", "spam")]
    )
    blocked_hosts = {
        row.host for row in classified_df.where("verdict = 'block'").collect()
    }
    assert blocked_hosts == {"spam", "farm", "feeder"}


def test_scores_propagate_through_high_fan_out(spark):
    farm_hosts, trusted_hosts = (
        [f"{prefix}{n}" for n in range(3000)] for prefix in ("farm", "fan")
    )
    links = {"spam": [], "feeder": farm_hosts, "good": trusted_hosts, "star": []}
    links |= dict.fromkeys(farm_hosts, ["spam"]) | dict.fromkeys(
        trusted_hosts, ["star"]
    )
    rows = [
        (1, f"http://{host}/", make_links_html(*targets))
        for host, targets in links.items()
    ]
    classified_df = classify_urls(
        make_pages_df(spark, rows), [Rule("allow", "good"), Rule("block", "spam")]
    )
    feeder_row, star_row = (
        classified_df.where("host IN ('feeder', 'star')").orderBy("host").collect()
    )
    assert (feeder_row.distrust, star_row.trust) == pytest.approx((0.85**2, 0.85**2))
    assert feeder_row.verdict == "block"


@pytest.mark.usefixtures("large_cluster_plans")
def test_scores_match_exact_pagerank_on_graph_with_hubs(spark):
    rng, num_hosts, damping = Random(8), 400, 0.5
    edges = {(rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(500)}
    edges |= {(0, node) for node in range(num_hosts)} | {
        (node, 1) for node in range(num_hosts)
    }
    seeds = [
        ("0", "allow"),
        ("5", "allow"),
        ("5", "allow"),
        ("1", "block"),
        (None, "block"),
    ]
    trust_df = compute_host_trust(
        spark.createDataFrame(
            [(str(src), str(dst)) for src, dst in edges], "src STRING, dst STRING"
        ),
        spark.createDataFrame(seeds, "host STRING, verdict STRING"),
        damping,
    )
    actual = np.zeros((num_hosts, 2))
    for host, *scores in trust_df.collect():
        actual[int(host)] = scores

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for scores, links, seed_ids in zip(
        actual.T, (adjacency, adjacency.T), ([0, 5], [1])
    ):
        transitions = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transitions.T,
            np.isin(range(num_hosts), seed_ids),
        )
        assert scores == pytest.approx(expected, abs=5e-3)


def test_handles_empty_pages_and_rules(spark):
    assert_rows_equal(classify_urls(make_pages_df(spark, []), []), [])
