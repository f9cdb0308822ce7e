import sys
import unicodedata
from ipaddress import IPv6Address
from itertools import product
from urllib.parse import urljoin, urlparse, urlunparse

from hypothesis import strategies as st

from tests.support.examples import draw_examples, joined, text_from_fragments
from tests.support.tables import evaluate_expression
from vacansift.functions import links

RESOLVE_LINK_EXPR = links.resolve_link("href", links.parse_base_url("base"))
BASE_URLS = [
    "https://a.example",
    "http://a.example/",
    "https://a.example:8/b/c/d;p?q#f",
    "https://A.example/b//c/../d/",
]
PATH_STRATEGY = text_from_fragments(
    "/", "/", "p", "1", "./", "../", "q;x", "é", " ", "\t", "%zz", "_.x", max_size=6
)
URL_SUFFIXES = ["", "", "", "a;", "?", "#", "?x=/../y", "#f?", "?#f", "a;?#", "?x#"]


def test_resolve_link_matches_urljoin(spark):
    prefixes = [
        "",
        "",
        "",
        "",
        " \n",
        "//b.example",
        "//b.example/",
        "HTTPS:",
        "HTTP://B.example/",
        "mailto:",
        "http",
    ]
    hrefs = draw_examples(joined(prefixes, PATH_STRATEGY, URL_SUFFIXES), 2500)
    # Unlike RFC 3986, Python lets '..' remove the root itself. This only affects the result before an empty segment.
    hrefs = [
        href
        for href in hrefs
        if "../" not in href or "//" not in href.replace("\t", "")
    ]
    pairs = list(product(BASE_URLS, hrefs))

    resolved = evaluate_expression(
        spark,
        RESOLVE_LINK_EXPR,
        base=[base for base, _ in pairs],
        href=[href for _, href in pairs],
    )

    expected = {
        (base, href): href if href.startswith("http") else urljoin(base, href)
        for base, href in pairs
    }
    assert dict(zip(pairs, resolved, strict=True)) == expected


def test_resolve_link_matches_rfc_3986_examples(spark):
    examples = {
        "g:h": "g:h",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        ";x": "http://a/b/c/;x",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/../g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g#s/../x": "http://a/b/c/g#s/../x",
    }
    resolved = evaluate_expression(
        spark,
        RESOLVE_LINK_EXPR,
        href=list(examples),
        base=["http://a/b/c/d;p?q"] * len(examples),
    )
    assert dict(zip(examples, resolved, strict=True)) == examples


def test_resolve_link_returns_null_for_malformed_authority(spark):
    hrefs = ["//[bad", "ftp://x]/p", "//a＠b/p", None]
    assert (
        evaluate_expression(spark, RESOLVE_LINK_EXPR, href=hrefs, base=BASE_URLS)
        == [None] * 4
    )


def test_resolve_link_handles_very_long_links(spark):
    hrefs = ["a/" * 20_000 + "b", "./" + "a/" * 20_000 + "../b?" + "x" * 100_000]
    assert evaluate_expression(
        spark, RESOLVE_LINK_EXPR, href=hrefs, base=BASE_URLS[:2]
    ) == list(map(urljoin, BASE_URLS, hrefs))


def test_link_error_codes(spark):
    expected = {
        "https://a_b.example:port/p 1%zz": None,
        " \x01HT\tTP://user:pw@[2001:db8::7]:80?x": None,
        "http://[v1.fe:80]": None,
        "https://été.example/[x]": None,
        "httpfoo": "scheme",
        "/p/1": "scheme",
        "ftp://[bad": "scheme",
        "https:///p": "no_authority",
        "http:p": "no_authority",
        "http://?x": "no_authority",
        "https://[bad/p]": "bad_authority",
        "https://[1.2.3.4]/": "bad_authority",
        "https://x[::1]/": "bad_authority",
        "https://[::1][::1]/": "bad_authority",
        "https://a／b/": "bad_authority",
    }
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(
                    spark, links.link_error_code("l"), l=list(expected)
                ),
                strict=True,
            )
        )
        == expected
    )


def test_ip_literal_validation_matches_ipaddress(spark):
    def is_valid_ipv6(host):
        try:
            return IPv6Address(host) is not None
        except ValueError:
            return False

    groups = st.lists(
        st.sampled_from(
            ["1", "ab", "FFFF", "0", "", "", "12345", "1.2.3.4", "1.2.3.256"]
        ),
        max_size=9,
    )
    hosts = draw_examples(groups.map(":".join) | st.ip_addresses(v=6).map(str), 2000)
    error_codes = evaluate_expression(
        spark, links.link_error_code("l"), l=[f"http://[{host}]/" for host in hosts]
    )
    assert [code is None for code in error_codes] == list(map(is_valid_ipv6, hosts))


def test_nfkc_unsafe_delimiters_are_complete():
    characters = map(chr, range(128, sys.maxunicode + 1))
    expected = "".join(
        c for c in characters if set(unicodedata.normalize("NFKC", c)) & set("/?#@:")
    )
    assert expected == links.NFKC_UNSAFE_DELIMITERS


def test_reserialize_link_matches_urlunparse(spark):
    urls = draw_examples(
        joined(
            ["https://a.example", " HTTP://A.example;", "ht\ntp://a:80/"],
            PATH_STRATEGY,
            URL_SUFFIXES,
        ),
        1500,
    )
    assert evaluate_expression(spark, links.reserialize_link("l"), l=urls) == [
        urlunparse(urlparse(url)) for url in urls
    ]


def test_canonical_links(spark):
    expected = {
        "HTTP://A.test/P;JSessionID=X1;v=2/q;jsessionid=?b=1&utm_x&&source=s&a=2#f": "http://a.test/P;v=2/q?b=1&a=2",
        "https://a.example/p?source&utm_source=x": "https://a.example/p",
        "http://a.test/p?Source=1&sources=2&x=?;jsessionid=3": "http://a.test/p?Source=1&sources=2&x=?;jsessionid=3",
        "/Relative/P#a?b": "/Relative/P",
        "": "",
    }
    assert evaluate_expression(
        spark, links.canonical_link("l"), l=list(expected)
    ) == list(expected.values())
