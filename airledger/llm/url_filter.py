"""URL filtering that propagates blocks to a page's aliases, using only DataFrame functions.

Redirects and canonical links group equivalent URLs into connected components. If a rule blocks any
URL in a component, crawled or not, every URL in it is blocked unless its own rule allows it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
)

from airledger.distributed.components import connected_components
from airledger.distributed.frames import (
    broadcast_if_small,
    add_optimizer_barrier,
    join_summary,
    materialize_as_parquet,
)

ALLOW, BLOCK = "allow", "block"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Captures the host, path and query of a URL.
_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)(\?[^#]*+)?"

# Captures link and meta tags in group 1. Comments and scripts are matched only to skip them.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_PATTERN = r"""(?i)^link\b[^>]*\srel\s*=\s*(?:["'][^"']*)?\bcanonical\b"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^\s"']*)"""
_REFRESH_PATTERN = r"""(?i)^meta\b[^>]*\shttp-equiv\s*=\s*["']?refresh\b"""
_REFRESH_URL_PATTERN = (
    r"""(?i)\scontent\s*=\s*["']?[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^\s"']*)"""
)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for `apply_url_rules` from a small set of (action, host, path) tuples."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    rows = rows.cast("array<struct<action: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(rows))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(
        coalesce(url.cast("string"), lit("")), _URL_PARTS_PATTERN, group_index
    )


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to a page key without scheme or fragment, or null if it has no host."""
    host = _ascii_lower(_extract_url_part(url, 1))
    path = coalesce(nullif(_extract_url_part(url, 2), lit("")), lit("/"))
    return when(host != "", concat(lit("://"), host, path, _extract_url_part(url, 3)))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        appended = when(segment == ".", acc).otherwise(array_append(acc, segment))
        return when(segment == "..", parent).otherwise(appended)

    segments = split(regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    resolved_segments = aggregate(
        segments, array().cast("array<string>"), apply_segment
    )
    return when(path.contains("/."), array_join(resolved_segments, "/")).otherwise(path)


def _resolve_links(links: DataFrame) -> DataFrame:
    """Resolve each absolute or relative ``link`` against its ``source`` URL."""
    link, source = col("link"), col("source")
    origin = concat(lit("://"), _extract_url_part(source, 1))
    path = _extract_url_part(source, 2)
    url = (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*+://"), link)
        .when(link.rlike("^(?:[A-Za-z][A-Za-z0-9+.-]*+:|#|$)"), None)
        .when(link.startswith("//"), concat(lit(":"), link))
        .when(link.startswith("/"), concat(origin, link))
        .when(link.startswith("?"), concat(origin, path, link))
        .otherwise(concat(origin, regexp_extract(path, "(?s)^.*/", 0), link))
    )
    links = add_optimizer_barrier(
        links.select("source", _normalize_url(url).alias("target"))
    ).dropna()
    target = col("target")
    parts = (
        _extract_url_part(target, 1),
        _remove_dot_segments(_extract_url_part(target, 2)),
        _extract_url_part(target, 3),
    )
    return links.select("source", concat(lit("://"), *parts).alias("target"))


def _extract_alias_links(html: Column) -> Column:
    """Extract the targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        canonical = when(
            tag.rlike(_CANONICAL_PATTERN), regexp_extract(tag, _HREF_PATTERN, 1)
        )
        link = canonical.when(
            tag.rlike(_REFRESH_PATTERN), regexp_extract(tag, _REFRESH_URL_PATTERN, 1)
        )
        return replace(link, lit("&amp;"), lit("&"))

    tags = regexp_extract_all(html.cast("string"), lit(_TAG_PATTERN), 1)
    return array_compact(transform(tags, extract_target))


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``action`` for each distinct ``host`` and ``path`` with a match."""
    rules = rules.where(col("action").isin(ALLOW, BLOCK) & (col("host") != "")).select(
        _ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        (col("action") == ALLOW).alias("allows"),
    )
    n_rules, max_labels = rules.agg(
        count("*"), F.max(size(split("domain", r"\.")))
    ).first()
    n_labels = least(size(split("host", r"\.")), lit(max_labels or 1))
    domains = urls.select(
        "host", "path", explode(sequence(lit(1), n_labels)).alias("n")
    )
    domains = domains.selectExpr(
        "host", "path", "substring_index(host, '.', -n) AS domain"
    )
    matches = join_summary(domains, broadcast_if_small(rules, n_rules), ["domain"])
    matches = matches.where("startswith(path, prefix)").selectExpr(
        "*", "domain || prefix AS rule"
    )
    best_matches = matches.groupBy("host", "path").agg(
        expr("max((length(rule), allows, rule)) AS best")
    )
    return best_matches.selectExpr(
        "host", "path", "best.rule", f"if(best.allows, '{ALLOW}', '{BLOCK}') AS action"
    )


def _join_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    return join_summary(
        urls, _find_best_matching_rules(urls, rules), ["host", "path"], "left"
    )


def _extract_host_and_path(url: Column) -> list[Column]:
    return [
        _ascii_lower(_extract_url_part(url, 1)).alias("host"),
        _extract_url_part(url, 2).alias("path"),
    ]


def _find_blocked_aliases(edges: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``address`` whose component has a blocked URL, with the first such URL in sort order."""
    components = connected_components(edges, "source", "target")
    nodes = components.union(
        components.select("component").distinct().select("component", "component")
    )
    nodes = nodes.select("*", *_extract_host_and_path(col("node")))
    blocked_nodes = _join_rules(nodes, rules).where(col("action") == BLOCK)
    blocked_components = blocked_nodes.groupBy("component").agg(
        expr("substr(min(node), 4) AS blocked_alias")
    )
    aliases = join_summary(
        nodes.select("node", "component"), blocked_components, ["component"]
    )
    return aliases.selectExpr("node AS address", "blocked_alias")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each of the ``pages`` (``page_id``, ``url``, ``html``).

    Each of the ``rules`` (``action``, ``host``, ``path``) matches URLs on its host or any subdomain
    whose path starts with the rule's path. The longest match applies, and allow wins ties.
    A page with no matching rule is blocked if one of its aliases is, and allowed otherwise. Aliases
    come from the pages' canonical links and refresh tags, and from the crawler's ``redirects``
    (``url``, ``location``).

    Returns one row per input row: ``page_id``, ``host``, ``path``, the matching ``rule``,
    ``verdict``, and ``blocked_alias`` if an alias caused the block. A URL that is null or lacks
    ``://`` has an empty host and path and no aliases. A rule without a host or an action is
    ignored, and a rule without a path matches any path.
    """
    url = col("url")
    pages = materialize_as_parquet(
        pages.select(
            col("page_id").cast("long"),
            *_extract_host_and_path(url),
            _normalize_url(url).alias("address"),
            _extract_alias_links(col("html")).alias("links"),
        )
    )
    links = pages.select(col("address").alias("source"), explode("links").alias("link"))
    if redirects is not None:
        links = links.union(redirects.select(_normalize_url(url), trim("location")))
    aliases = _find_blocked_aliases(_resolve_links(links), rules)
    annotated_pages = join_summary(
        _join_rules(pages.drop("links"), rules), aliases, ["address"], "left"
    )
    return annotated_pages.selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        f"nvl(action, if(blocked_alias IS NULL, '{ALLOW}', '{BLOCK}')) AS verdict",
        "if(action IS NULL, blocked_alias, NULL) AS blocked_alias",
    )
