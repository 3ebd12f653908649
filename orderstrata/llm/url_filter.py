"""URL filtering that propagates blocks to every alias of a blocked URL, using only built-in Spark operators.

Redirects and canonical links are the edges of a graph whose nodes are normalized URLs (see ``normalized_url_key``).
Each connected component is an alias class of equivalent URLs. A URL's verdict is the first of these that applies:

1. the verdict of its own matching rule;
2. allow, if a rule allows any URL in its alias class;
3. block, if a rule blocks any URL in its alias class;
4. allow.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstrata.llm.components import find_component_roots, with_component_root
from orderstrata.llm.tables import scratch_tables
from orderstrata.llm.urls import (
    extract_declared_aliases,
    extract_host,
    extract_path,
    resolve,
    normalized_url_key,
)
from orderstrata.operators.joins import null_safe_join
from orderstrata.session import materialized


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of ``(verdict, host, path)`` rules. Read large lists from files instead."""
    rules_array = F.lit([list(rule) for rule in rules]).cast("array<array<string>>")
    rows = spark.range(1, numPartitions=1).select(F.explode(rules_array).alias("rule"))
    return rows.selectExpr("rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path")


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return a ``(source, target)`` row of absolute URLs for each canonical link and meta refresh in ``html``."""
    links = pages.select(
        F.col("url").cast("string"),
        F.explode(extract_declared_aliases(F.col("html").cast("string"))).alias("link"),
    )
    return links.select(
        F.col("url").alias("source"),
        resolve(F.col("url"), F.col("link")).alias("target"),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    The result has one row per page with ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``alias_class`` and
    ``inherited_from``. For a page with no matching rule, ``inherited_from`` is the alias that supplied the verdict.

    ``rules`` has ``verdict`` (allow or block), a lowercase ``host`` and ``path``. A rule matches its host and all
    subdomains by path prefix. The longest rule wins, with ties going to allow. ``redirects`` adds ``(source, target)``
    URLs from a crawl log to the links in the pages; like a ``Location`` header, a target may be relative to its source.

    A URL that is null or has no host has no rule or alias, and is allowed. Rules and redirects containing nulls are
    ignored. Duplicate pages are preserved.
    """
    links = extract_alias_links(pages)
    if redirects is not None:
        source, target = (F.col(name).cast("string") for name in links.columns)
        links = links.union(redirects.select(source, resolve(source, target)))
    page_urls = pages.select("page_id", F.col("url").cast("string"))
    with scratch_tables(pages.sparkSession) as store:
        links = store(links)
        edges = links.select(
            normalized_url_key(F.col("source")).alias("a"),
            normalized_url_key(F.col("target")).alias("b"),
        )
        roots = find_component_roots(edges, store)

        url = F.col("url")
        urls = (
            page_urls.select("url")
            .union(links.selectExpr("explode(array(source, target))"))
            .distinct()
        )
        urls = store(
            urls.withColumns(
                {
                    "host": extract_host(url),
                    "path": extract_path(url),
                    "resource": normalized_url_key(url),
                }
            )
        )
        url_rules = urls.join(_match_rules(urls, rules), "url", "left")
        url_rules = store(
            with_component_root(url_rules, "resource", roots, "alias_class")
        )

        # "allow" sorts before "block", which gives it precedence.
        class_verdicts = (
            url_rules.filter("rule IS NOT NULL AND alias_class IS NOT NULL")
            .groupBy("alias_class")
            .agg(F.min(F.struct("verdict", "url")).alias("decider"))
        )
        page_verdicts = null_safe_join(
            page_urls,
            null_safe_join(url_rules, class_verdicts, ["alias_class"], "left"),
            ["url"],
            "inner",
        )
        return materialized(
            page_verdicts.selectExpr(
                "page_id",
                "host",
                "path",
                "rule",
                "coalesce(verdict, decider.verdict, 'allow') AS verdict",
                "alias_class",
                "IF(rule IS NULL, decider.url, NULL) AS inherited_from",
            )
        )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each ``url`` that has a match.

    Each URL is looked up once per host suffix and rule path length, which avoids joining it to every rule for its host.
    """
    rules = (
        rules.select("verdict", "host", "path")
        .filter("verdict IN ('allow', 'block') AND host <> ''")
        .dropna()
    )
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    path_lengths = rules.groupBy("host").agg(
        F.collect_set(F.length("path")).alias("lengths")
    )
    suffixes = F.expr(
        f"array_distinct(transform(sequence(1, {depth}), labels -> substring_index(host, '.', -labels)))"
    )
    by_suffix = urls.select("url", "path", F.explode(suffixes).alias("host"))
    prefixes = F.expr("array_distinct(transform(lengths, size -> left(path, size)))")
    by_prefix = null_safe_join(by_suffix, path_lengths, ["host"], "inner").select(
        "url", "host", F.explode(prefixes).alias("path")
    )
    matches = null_safe_join(by_prefix, rules, ["host", "path"], "inner").withColumn(
        "rule", F.concat("host", "path")
    )
    best_match = F.min(F.struct(-F.length("rule"), "verdict", "rule")).alias("winner")
    return (
        matches.groupBy("url")
        .agg(best_match)
        .select("url", "winner.rule", "winner.verdict")
    )
