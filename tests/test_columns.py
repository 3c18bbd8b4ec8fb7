"""Column expressions on single values, including malformed input."""

import pytest
from pyspark.sql import functions as F

from clicktrail.functions.arrays import collapse_repeats
from clicktrail.functions.search import search_terms
from clicktrail.functions.urls import apply_aliases, page_section, path_tokens, url_authority, url_path, url_query


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "url,parts",
    [
        ("https://A.example:8080/x;a/y;s=1?q=A+b%2C#f", ("A.example:8080", "/x;a/y", "q=A+b%2C")),
        ("https://a.example/a b?q=1", ("a.example", "/a b", "q=1")),
        ("a.example/x?q=1", ("", "a.example/x", "q=1")),
        ("", ("", "", "")),
        # The address and the user info below are made up for the test.
        ("mailto:someone@example.com", ("", "someone@example.com", "")),
        ("https://user:pw@h.example", ("user:pw@h.example", "", "")),
    ],
)
def test_url_parts(spark, url, parts):
    x = F.col("x")
    got = tuple(one(spark, e, url) for e in (url_authority(x), url_path(x), url_query(x)))
    assert got == parts


def test_null_url_gives_nulls(spark):
    x = F.col("x")
    assert one(spark, url_authority(x), None) is None
    assert one(spark, url_path(x), None) is None


def test_aliases_are_literal_and_ordered(spark):
    rules = F.array(
        F.struct(F.lit("r.search.portal.example").alias("find_text"), F.lit("search.portal.example").alias("replace_text")),
        F.struct(F.lit("us.search.portal.example").alias("find_text"), F.lit("search.portal.example").alias("replace_text")),
    )
    x = F.col("x")
    assert one(spark, apply_aliases(x, rules), "us.search.portal.example") == "search.portal.example"
    assert one(spark, apply_aliases(x, rules), "fr.search.portal.example") == "fsearch.portal.example"


def test_collapse_repeats(spark):
    got = one(spark, collapse_repeats(F.col("x")), ["a", "a", "b", "a"], "x array<string>")
    assert got == ["a", "b", "a"]


@pytest.mark.parametrize(
    "url,terms",
    [
        ("https://www.find.example/s?hl=en&q=Best+Hotels&q=z", ["best", "hotels"]),
        ("https://www.find.example/s?q=rome%2C+italy", ["rome%2c", "italy"]),
        ("https://www.find.example/s?oq=a", [""]),
        ("https://www.find.example/s?q=faq=1", ["fa1"]),
        ("https://www.find.example/s?q=a++b", ["a", "", "b"]),
    ],
)
def test_search_terms(spark, url, terms):
    assert one(spark, search_terms(F.col("x"), "q="), url) == terms


def test_path_tokens_and_sections(spark):
    x = F.col("x")
    assert one(spark, path_tokens(x), "https://www.trips.example/Hotel_Review-g1-Inn.html") == ["hotel_review", "g1", "inn"]
    assert one(spark, path_tokens(x), "https://www.trips.example/") == [""]
    assert one(spark, page_section(x), "https://www.trips.example/Flights.html") == "/flights.html"
    assert one(spark, page_section(x, keep_html=False), "https://www.trips.example/Flights.html") == "/flights"
    assert one(spark, page_section(x), "https://www.trips.example/Hotel_Review-g1-d2.html") == "/hotel_review"
