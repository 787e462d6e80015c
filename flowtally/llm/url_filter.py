"""Allow or block URLs by rule, falling back to host reputation when no rule matches.

Trust propagates forward along links from trusted hosts, and distrust backward from blocked hosts,
each as a personalised PageRank (Gyöngyi et al., "Combating Web Spam with TrustRank", 2004; Krishnan
and Raj, "Web Spam Detection with Anti-Trust Rank", 2006). Uses only the DataFrame API.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from flowtally.functions.columns import named, sums
from flowtally.operators.joins import hot_keys, join_skewed
from flowtally.sources.scratch import scratch_table, scratch_table_with_metrics

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lower-case host and its subdomains, with a `path` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _lower_ascii(text: str | Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest `rule` matching `host` and `path`, and its `verdict`. Block wins ties."""
    host = concat(lit("."), "host")
    path = col("path")
    rule_matches = [
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(*named(rule=lit(rule.name), verdict=lit(rule.verdict))),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.name), rule.verdict), reverse=True
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (`src`, `dst`) host pairs from links in `html`, excluding self-links."""
    linked_hosts = explode(
        array_distinct(regexp_extract_all("html", lit(_LINKED_HOST)))
    )
    return (
        pages.select(*named(src=_lower_ascii(_url_part(1)), dst=linked_hosts))
        .withColumn("dst", _lower_ascii("dst"))
        .where("src != '' AND src != dst")
        .distinct()
    )


def compute_host_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from `seeds` via `links`.

    Each seed (`host`, `verdict`) starts with a trust or distrust of 1, so the scale does not depend
    on the number of seeds. In each iteration a host splits `damping` times the score it has just
    received among its neighbours, until the total left to propagate is below `tolerance` for both
    score types. The total error of each type is then below `tolerance * damping / (1 - damping)`.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be in [0, 1) and the tolerance positive")
    edges = scratch_table(
        links.selectExpr(
            "stack(2, 'allow', src, dst, 'block', dst, src) AS (verdict, host, next)"
        )
    )
    node_key = ("verdict", "host")
    hot_nodes = hot_keys(edges, *node_key)
    updates = (
        seeds.select(*node_key)
        .dropna()
        .distinct()
        .selectExpr(*node_key, "1D AS score", "1D AS received", "0L AS degree")
        .union(edges.selectExpr(*node_key, "0D", "0D", "1L"))
    )
    while True:
        hosts, residuals = scratch_table_with_metrics(
            updates.groupBy(*node_key).agg(*sums("score", "received", "degree")),
            trust="sum(if(verdict = 'allow' AND degree > 0, received, 0))",
            distrust="sum(if(verdict = 'block' AND degree > 0, received, 0))",
        )
        if all((total or 0) < tolerance for total in residuals.values()):
            break
        senders = hosts.where("received > 0 AND degree > 0").selectExpr(
            *node_key, f"{damping!r}D * received / degree AS share"
        )
        contributions = join_skewed(
            edges, senders, *node_key, how="inner", hot=hot_nodes
        )
        updates = hosts.selectExpr(
            *node_key, "score", "0D AS received", "degree"
        ).union(contributions.selectExpr("verdict", "next", "share", "share", "0L"))
    totals = named(
        trust="sum(if(verdict = 'allow', score, 0))",
        distrust="sum(if(verdict = 'block', score, 0))",
    )
    return hosts.where("score > 0").groupBy("host").agg(*totals)


def _seeds_from_rules(labeled_pages: DataFrame) -> DataFrame:
    """Label each host with the rule verdict shared by a majority of its pages, or null."""
    majority = """CASE WHEN 2 * count_if(verdict = 'allow') > count(*) THEN 'allow'
                       WHEN 2 * count_if(verdict = 'block') > count(*) THEN 'block' END"""
    return labeled_pages.groupBy("host").agg(*named(verdict=majority))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    *,
    min_distrust: float = 0.1,
    damping: float = 0.85,
) -> DataFrame:
    """Classify every row of `pages` (`page_id`, `url`, `html`); other columns are ignored.

    Returns `page_id`, `host`, `path`, the longest matching `rule` or null, the `verdict`, and the
    host's `trust` and `distrust`. If no rule matches, a page is blocked when its host's distrust is
    at least `min_distrust` and exceeds its trust. `seeds` defaults to the hosts where a majority
    of pages share a rule verdict.

    A URL that is null or has no `://` gets an empty host and path and is allowed. Null HTML has no
    links, duplicate rows are preserved, and empty input returns no rows.
    """
    labeled_pages = scratch_table(
        pages.select(
            "page_id", *named(host=_lower_ascii(_url_part(1)), path=_url_part(2))
        )
        .withColumn("found", _match_longest_rule(rules))
        .select("page_id", "host", "path", "found.*")
    )
    seeds = _seeds_from_rules(labeled_pages) if seeds is None else seeds
    host_scores = compute_host_trust(extract_host_links(pages), seeds, damping)
    fallback_verdict = (
        f"if(distrust >= {min_distrust!r} AND distrust > trust, 'block', 'allow')"
    )
    return join_skewed(labeled_pages, host_scores, "host").selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        f"coalesce(verdict, {fallback_verdict}) AS verdict",
        "coalesce(trust, 0) AS trust",
        "coalesce(distrust, 0) AS distrust",
    )
