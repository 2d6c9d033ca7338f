"""Tests for URL and HTML processing. All sites are fictional."""

import pytest
from pyspark.sql import functions as F
from rowtide.llm.urls import ALLOW, BLOCK, extract_visible_text

URL_RULE_CASES = {
    "https://WWW.Example.com/en/a?x=/es/": ("www.example.com/en/", ALLOW),
    "https://a.www.example.com/en/": ("www.example.com/en/", ALLOW),
    "http://example.com/en/#b": ("example.com/en/", BLOCK),
    "http://awww.example.com/en/": ("example.com/en/", BLOCK),
    "http://notexample.com/en/": ("com/", ALLOW),
    "http://example.com/EN/": ("com/", ALLOW),
    "x://net/fr/\n1/http://a.com/": ("net/fr/", BLOCK),
    "http://example.com?/en/": (None, ALLOW),
    "http://example.net:80/es/": (None, ALLOW),
    "http://Ä.org" + "/deep" * 2000: (None, ALLOW),
    "example.net/es/": (None, ALLOW),
    "://": (None, ALLOW),
    "": (None, ALLOW),
    None: (None, ALLOW),
}


def test_extracts_visible_text(spark):
    html = '<style>p{}</style><p>a &amp; b&nbsp;c</p><!-- <b>d --><SCRIPT>"</p>"</script>e<script>f'
    (text,) = spark.range(1).select(extract_visible_text(F.lit(html))).first()
    assert text.split() == ["a", "&", "b", "c", "e"]
