"""Column expressions to parse, normalize and resolve URLs, and to extract them from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    when,
)

# Captures the host, path and query: everything after the first "://", up to the fragment.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Query parameters that track the traffic source and do not affect the page content.
TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_[a-z]+|fbclid|gclid)=[^&]*&?"

# Comments and scripts are matched whole, so that tags inside them are skipped.
HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|(?:link|meta)\s[^>]*)"
)
CANONICAL_LINK_PATTERN = r"""(?is)^<link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
META_REFRESH_PATTERN = r"""(?is)^<meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'\s]+)"""


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host, or an empty string if the URL is null or lacks ``://``."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Return the raw path, or an empty string if the URL is null or lacks ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column | str) -> Column:
    """Strip the scheme, default port, fragment and tracking parameters; null if there is no host."""
    host = regexp_replace(extract_host(url), r"\.?(?::(?:80|443))?\z", "")
    query = regexp_replace(
        regexp_replace(_extract_url_part(url, 3), TRACKING_PARAM_PATTERN, ""),
        r"[?&]\z",
        "",
    )
    path = when(extract_path(url) == "", "/").otherwise(extract_path(url))
    return when(host != "", concat(host, path, query))


def extract_aliases(html: Column | str) -> Column:
    """Return the unresolved targets of a page's canonical links and meta refresh redirects."""
    tags = regexp_extract_all(html, lit(HEAD_TAG_PATTERN), 0)

    def extract_target(tag: Column) -> Column:
        target = concat(
            regexp_extract(tag, CANONICAL_LINK_PATTERN, 1),
            regexp_extract(tag, META_REFRESH_PATTERN, 1),
        )
        return replace(target, lit("&amp;"), lit("&"))

    return array_remove(transform(tags, extract_target), "")


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base``; null for hostless schemes such as ``mailto:``."""
    path, suffix = (
        regexp_extract(reference, r"(?s)([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = concat(lit("/"), regexp_extract(extract_path(base), r"(?s)/(.*/)", 1))
    path = when(path.startswith("/"), path).otherwise(concat(base_dir, path))
    origin = concat(lit("https://"), extract_host(base))
    return (
        when(reference.rlike(r"(?i)^[a-z][a-z0-9+.-]*://"), reference)
        .when(reference.rlike(r"(?i)^[a-z][a-z0-9+.-]*:"), None)
        .when(reference.startswith("//"), concat(lit("https:"), reference))
        .when(reference.startswith("#"), base)
        .when(reference.startswith("?"), concat(origin, extract_path(base), reference))
        .otherwise(concat(origin, _remove_dot_segments(path), suffix))
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, URL_PARTS_PATTERN, group), lit(""))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_path = regexp_replace(acc, r"/[^/]*\z", "")
        child_path = concat(acc, segment)
        return (
            when(segment == "/..", parent_path)
            .when(segment == "/.", acc)
            .otherwise(child_path)
        )

    terminated_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return aggregate(
        regexp_extract_all(terminated_path, lit("/[^/]*"), 0), lit(""), apply_segment
    )
