"""Allow or block pages based on their URLs and on aliases that lead to the same page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    inline,
    least,
    left,
    length,
    lit,
    raise_error,
    sequence,
    size,
    split,
    struct,
    when,
)

from lexmill.llm.components import connected_components
from lexmill.llm.skew import join_salted
from lexmill.llm.urls import (
    normalize_url,
    extract_aliases,
    extract_host,
    extract_path,
    resolve_url,
)
from lexmill.plans.numbering import with_row_key
from lexmill.plans.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# The DNS limit on labels per hostname, so no rule's host can exceed it.
MAX_HOST_LABELS = 127


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``.

    A rule has a ``host``, a ``path`` and a ``verdict`` of allow or block. It matches its host and
    all subdomains by path prefix. The longest matching rule applies, and allow wins ties.

    URLs are aliases if they are connected, in either direction, by a chain of canonical links or
    meta refresh tags in the pages' ``html``, or ``source`` and ``target`` pairs in ``redirects``.
    A page with no matching rule is blocked if a rule blocks one of its aliases, the smallest of
    which is reported in ``blocked_alias``. A page that a rule explicitly allows stays allowed.

    A null URL, or one without ``://``, has an empty host and path and no alias, and is allowed.
    Null HTML has no links. Rules and redirects containing a null are ignored.
    """
    links = extract_aliases("html").alias("links")
    page_links = materialize(pages.select("page_id", "url", links))
    edges = page_links.select("url", explode("links").alias("link"))
    edges = edges.select("url", resolve_url(col("url"), col("link"))).toDF(
        "source", "target"
    )
    if redirects is not None:
        edges = edges.union(redirects.select("source", "target"))
    aliases = connected_components(
        edges.select(normalize_url("source"), normalize_url("target"))
    )

    # Also evaluate the rules on both endpoints of each edge, as they may not have been crawled.
    endpoints = (
        edges.dropna()
        .select(explode(array("source", "target")).alias("url"))
        .distinct()
    )
    crawled = page_links.select("page_id", "url", lit(True).alias("is_page"))
    urls = crawled.unionByName(endpoints, allowMissingColumns=True)
    url_columns = {
        "host": extract_host("url"),
        "path": extract_path("url"),
        "node": normalize_url("url"),
    }
    urls = _with_matching_rule(
        with_row_key(urls.withColumns(url_columns), "row"), rules
    )
    urls = join_salted(urls, aliases, "node", "left", spread_by="row")
    urls = materialize(urls.withColumn("component", coalesce("component", "node")))

    blocked = urls.filter(col("verdict") == BLOCK).groupBy("component")
    blocked = blocked.agg(F.min("node").alias("blocked_alias"))
    evaluated_pages = join_salted(
        urls.filter("is_page"), blocked, "component", "left", spread_by="row"
    )
    blocked_alias = when(col("rule").isNull(), col("blocked_alias"))
    verdict = coalesce("verdict", when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK))
    verdict_columns = verdict.alias("verdict"), blocked_alias.alias("blocked_alias")
    return evaluated_pages.select(
        "page_id", "url", "host", "path", "rule", *verdict_columns
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` and its ``verdict``. Rules stay a DataFrame at any size."""
    verdict = col("verdict")
    validated_verdict = when(verdict.isin(ALLOW, BLOCK), verdict)
    validated_verdict = validated_verdict.otherwise(
        raise_error("a rule must allow or block")
    )
    prefix = struct(extract_host(concat(lit("://"), "host")).alias("domain"), "path")
    rules = rules.select("host", "path", "verdict").dropna()
    rules = materialize(
        rules.groupBy(prefix.alias("prefix")).agg(
            F.min(validated_verdict).alias("verdict")
        )
    )

    matches = join_salted(
        _explode_prefixes(urls, rules), rules, "prefix", spread_by="row"
    )
    rule_name = concat("prefix.domain", "prefix.path")
    best_rule = F.min(
        struct((-length(rule_name)).alias("rank"), "verdict", rule_name.alias("rule"))
    )
    best_matches = matches.groupBy("row").agg(best_rule.alias("best"))
    return urls.join(best_matches, "row", "left").select(
        *urls.columns, "best.rule", "best.verdict"
    )


def _explode_prefixes(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each ``row`` into every URL ``prefix`` that could match a rule.

    Each host collects only the distinct path lengths of its domains' rules, so its row size is
    bounded by the length of the rules rather than by their number.
    """
    lengths = collect_set(length("path")).alias("lengths")
    lengths_by_domain = rules.select("prefix.*").groupBy("domain").agg(lengths)
    depths = sequence(lit(1), least(size(split("host", r"\.")), lit(MAX_HOST_LABELS)))
    domains = urls.select("host").distinct().withColumn("depth", explode(depths))
    domains = domains.selectExpr("host", "substring_index(host, '.', -depth) AS domain")
    prefix_lengths = join_salted(domains, lengths_by_domain, "domain", spread_by="host")
    prefix_lengths = prefix_lengths.withColumn("length", explode("lengths"))
    lengths_by_host = prefix_lengths.groupBy("host").agg(
        collect_list(struct("domain", "length")).alias("cuts")
    )

    candidates = join_salted(
        urls.select("row", "host", "path"), lengths_by_host, "host", spread_by="row"
    )
    candidates = candidates.select("row", "path", inline("cuts")).filter(
        "length <= length(path)"
    )
    prefix = struct("domain", left("path", "length").alias("path"))
    return materialize(candidates.select("row", prefix.alias("prefix")))
