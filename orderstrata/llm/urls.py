"""Column expressions to parse, normalize and resolve URLs, and to extract canonical and redirect URLs from HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?i)(?<![^&])(?:utm_\w*|gclid|fbclid|msclkid)=[^&]*&?"
# Comments and scripts are matched only so that tags inside them are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^[\d.\s]*+[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def extract_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) with A-Z lowercased. Empty if absent."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``). Empty if absent."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def normalized_url_key(url: Column) -> Column:
    """Return a key shared by URL variants that commonly redirect to each other, or null if the URL has no host.

    Normalization strips the scheme, credentials, ``www.``, the host's trailing dot or default port, a trailing slash,
    tracking parameters and the fragment.
    """
    host = F.regexp_replace(
        extract_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    path = F.regexp_replace(extract_path(url), r"/\z", "")
    query = F.regexp_replace(
        F.regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAM_PATTERN, ""),
        r"&\z",
        "",
    )
    return F.when(host != "", F.concat(host, path, F.lit("?"), query))


def extract_declared_aliases(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refreshes. Null if ``html`` is null."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(?<!\S)canonical(?!\S)"
        )
        is_refresh = tag.rlike("(?i)^meta") & _extract_attribute(
            tag, "http-equiv"
        ).rlike(r"(?i)^\s*refresh\s*$")
        raw_target = F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh,
            F.regexp_extract(
                _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
            ),
        )
        return F.trim(
            F.regexp_replace(
                F.replace(raw_target, F.lit("&amp;"), F.lit("&")), r"[\t\n\r]", ""
            )
        )

    tags = F.regexp_extract_all(html, F.lit(_HEAD_TAG_PATTERN), 1)
    return F.filter(F.transform(tags, extract_target), lambda target: target != "")


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|\S*)""", 1)
    return F.regexp_replace(value, """^["']""", "")


def resolve(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL (RFC 3986, section 5)."""
    origin = F.regexp_extract(base, "(?s)^.*?://[^/?#]*", 0)
    base_dir = F.regexp_extract(extract_path(base), "(?s)^(.*)/", 1)
    link_path, query_and_fragment = (
        F.regexp_extract(link, "(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    path = F.when(link.startswith("/"), link_path).otherwise(
        F.concat(base_dir, F.lit("/"), link_path)
    )
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.substring_index(base, "//", 1), link))
        .when(link.startswith("#"), base)
        .when(link.startswith("?"), F.concat(origin, extract_path(base), link))
        .otherwise(F.concat(origin, _remove_dot_segments(path), query_and_fragment))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), F.lit(2)), "/"
    )
    return F.aggregate(segments, F.lit(""), apply_segment)
