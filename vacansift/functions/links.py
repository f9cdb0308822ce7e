"""Resolve, validate, normalize and canonicalize links.

Spark's `parse_url` rejects the spaces, underscores and invalid escapes found in real job links, and
Spark cannot resolve relative URLs, so these functions work on the generic syntax of RFC 3986.
"""

from string import ascii_lowercase, ascii_uppercase

from vacansift.functions.syntax import let

# The non-ASCII characters whose NFKC form contains one of / ? # @ :
NFKC_UNSAFE_DELIMITERS = "⁇⁈⁉℀℁℅℆⩴︓︖﹕﹖﹟﹫＃／：？＠"

_SCHEME_PATTERN = "[A-Za-z][A-Za-z0-9+.-]*+:"


def _build_ip_literal_pattern() -> str:
    """Build the regex for an IPv6 or IPvFuture host inside square brackets (RFC 3986, section 3.2.2)."""
    hextet = "[0-9A-Fa-f]{1,4}"
    octet = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    low_32_bits = rf"(?:{hextet}:{hextet}|(?:{octet}\.){{3}}{octet})"
    suffixes = [
        f"(?:{hextet}:){{{count}}}{low_32_bits}" for count in range(5, -1, -1)
    ] + [hextet, ""]
    prefixes = [""] + [f"(?:(?:{hextet}:){{0,{count}}}{hextet})?" for count in range(7)]
    compressed_forms = [
        f"{prefix}::{suffix}" for prefix, suffix in zip(prefixes, suffixes, strict=True)
    ]
    ipv_future = r"[vV][0-9A-Fa-f]+\.[\w.~!$&\x27()*+,;=:-]+"
    return "|".join([f"(?:{hextet}:){{6}}{low_32_bits}", *compressed_forms, ipv_future])


_AUTHORITY_EXCLUDED_CHARS = rf"/?#\[\]{NFKC_UNSAFE_DELIMITERS}"
_BRACKETED_AUTHORITY_PATTERN = rf"(?:[^{_AUTHORITY_EXCLUDED_CHARS}]*@)?\[(?:{_build_ip_literal_pattern()})\](?::[^{_AUTHORITY_EXCLUDED_CHARS}@]*+)?"
_MALFORMED_AUTHORITY_PATTERN = rf"^(?:{_SCHEME_PATTERN})?//(?!(?:[^{_AUTHORITY_EXCLUDED_CHARS}]*+|{_BRACKETED_AUTHORITY_PATTERN})(?:[/?#]|\z))"

# Fast paths for common forms that need no full parsing: an HTTP(S) link with a plain host, and a
# relative link without control characters, dot segments, empty segments or empty components.
_SIMPLE_HTTP_LINK_PATTERN = r"^https?://[\w.:-]++(?:[/?#]|\z)"
_SIMPLE_SEGMENT_PATTERN = r"[\w%~-][\w%~.-]*+"
_SIMPLE_RELATIVE_LINK_PATTERN = (
    rf"^(?://[\w.:-]++(?=/))?/?(?:{_SIMPLE_SEGMENT_PATTERN}/)*+(?:{_SIMPLE_SEGMENT_PATTERN}(?:;[\w%.=-]++)?)?"
    r"(?:\?[^\x00-\x20#]++)?(?:#[^\x00-\x20]++)?\z"
)


def _strip_control_chars(link: str) -> str:
    """Remove characters that browsers ignore: leading characters up to U+0020 and every tab, CR and LF."""
    return rf"regexp_replace({link}, r'^[\x00-\x20]+|[\t\r\n]', '')"


def _extract_scheme(link: str) -> str:
    """Return the lowercase scheme including its colon, or an empty string if there is none."""
    return f"translate(regexp_extract({link}, '^{_SCHEME_PATTERN}', 0), '{ascii_uppercase}', '{ascii_lowercase}')"


def _strip_scheme(link: str) -> str:
    """Remove the scheme and the delimiter of any empty fragment, query or path parameter."""
    remainder = f"regexp_replace({link}, '^{_SCHEME_PATTERN}', '')"
    for empty_component_pattern in (
        r"^([^#]*+)#\z",
        r"^([^?#]*+)\?(?=#|\z)",
        r"^((?://[^/?#]*+)?+(?:[^?#]*/)?+[^;?#]*+);(?=[?#]|\z)",
    ):
        remainder = f"regexp_replace({remainder}, r'{empty_component_pattern}', '$1')"
    return remainder


def _remove_dot_segments(absolute_path: str) -> str:
    segments = (
        rf"split(substr(regexp_replace({absolute_path}, r'/\.\.?\z', '$0/'), 2), '/')"
    )
    return f"""aggregate({segments}, '', (walked, segment) -> CASE segment
        WHEN '.' THEN walked
        WHEN '..' THEN regexp_extract(walked, '(?s)^(.*)/', 1)
        ELSE concat(walked, '/', segment) END)"""


def parse_base_url(base_url: str) -> str:
    """Parse an absolute URL into a struct for `resolve_link`. Compute it once per site, not once per link."""
    remainder = _strip_scheme("address")
    path = "regexp_extract(rest, '^(?://[^/?#]*)?([^?#]*)', 1)"
    directory = f"regexp_replace(concat('/', regexp_extract({path}, '(?s)^.*/', 0)), '//+', '/')"
    components = rf"""named_struct(
        'url', {base_url},
        'scheme', {_extract_scheme("address")},
        'origin', concat({_extract_scheme("address")}, regexp_extract(rest, '^//[^/?#]*', 0)),
        'path', {path},
        'folder', {_remove_dot_segments(directory)},
        'query', regexp_extract(rest, r'^[^?#]*(\?[^#]*)', 1))"""
    return let(
        "address", _strip_control_chars(base_url), let("rest", remainder, components)
    )


def _resolve_general_link(href: str, base: str) -> str:
    path = "regexp_extract(rest, '^(?://)?([^?#]*)', 1)"
    query_and_fragment = "regexp_extract(rest, '(?s)[?#].*', 0)"
    absolute_path = f"IF(startswith({path}, '/'), {path}, regexp_replace({base}.folder || {path}, '//+', '/'))"
    resolved = f"""CASE
        WHEN rest RLIKE '^//[^/?#]' THEN {base}.scheme || rest
        WHEN {path} != '' THEN concat({base}.origin, {_remove_dot_segments(absolute_path)}, {query_and_fragment})
        ELSE concat({base}.origin, {base}.path, IF(startswith({query_and_fragment}, '?'), '', {base}.query), {query_and_fragment}) END"""
    validated = f"""CASE
        WHEN address RLIKE r'{_MALFORMED_AUTHORITY_PATTERN}' THEN NULL
        WHEN {_extract_scheme("address")} NOT IN ('', {base}.scheme) THEN {href}
        ELSE {let("rest", _strip_scheme("address"), resolved)} END"""
    return let("address", _strip_control_chars(href), validated)


def resolve_link(href: str, base: str) -> str:
    """Resolve `href` to an absolute URL against `base`, a struct from `parse_base_url`.

    A link that starts with lowercase 'http', or whose scheme differs from the base's, is returned unchanged.
    Otherwise the result is null if the link is null or its authority is malformed. No percent-encoding
    or decoding is applied.
    """
    return f"""CASE
        WHEN {href} IS NULL OR startswith({href}, 'http') THEN {href}
        WHEN {href} = '' THEN {base}.url
        WHEN NOT {href} RLIKE r'{_SIMPLE_RELATIVE_LINK_PATTERN}' THEN {_resolve_general_link(href, base)}
        WHEN startswith({href}, '//') THEN concat({base}.scheme, {href})
        WHEN startswith({href}, '/') THEN concat({base}.origin, {href})
        WHEN startswith({href}, '?') THEN concat({base}.origin, {base}.path, {href})
        WHEN startswith({href}, '#') THEN concat({base}.origin, {base}.path, {base}.query, {href})
        ELSE concat({base}.origin, {base}.folder, {href}) END"""


def link_error_code(link: str) -> str:
    """Return 'scheme', 'no_authority' or 'bad_authority' for an invalid HTTP(S) URL, or null for a valid one."""
    cleaned_link = _strip_control_chars(link)
    return f"""CASE
        WHEN {link} RLIKE r'{_SIMPLE_HTTP_LINK_PATTERN}' THEN NULL
        WHEN NOT {cleaned_link} RLIKE '(?i)^https?:' THEN 'scheme'
        WHEN NOT {cleaned_link} RLIKE '(?i)^https?://[^/?#]' THEN 'no_authority'
        WHEN {cleaned_link} RLIKE r'{_MALFORMED_AUTHORITY_PATTERN}' THEN 'bad_authority' END"""


def reserialize_link(link: str) -> str:
    """Normalize a link for feeds: strip control characters, lowercase the scheme and drop empty components."""
    cleaned_link = _strip_control_chars(link)
    return f"concat({_extract_scheme(cleaned_link)}, {_strip_scheme(cleaned_link)})"


def canonical_link(link: str) -> str:
    """Remove the fragment, session ID and tracking parameters from a link, and lowercase its origin."""
    origin_and_path = f"regexp_replace(regexp_extract({link}, '^[^?#]*', 0), '(?i);jsessionid=[^/;]*', '')"
    origin_pattern = "'(?i)^https?://[^/]*'"
    query = rf"regexp_extract({link}, r'^[^?#]*+\?([^#]*)', 1)"
    non_tracking_params = (
        rf"regexp_extract_all({query}, r'(?:^|&)(?!source(?:[=&]|\z)|utm_)([^&]+)', 1)"
    )
    return f"""concat_ws('?',
        lower(regexp_extract({origin_and_path}, {origin_pattern}, 0)) || regexp_replace({origin_and_path}, {origin_pattern}, ''),
        nullif(array_join({non_tracking_params}, '&'), ''))"""
