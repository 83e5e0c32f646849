from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mailsift.functions.patterns import fold_ascii, like, spark_like_pattern
from mailsift.functions.text import address_domain, normal_address, percent_decode

# value, pattern, expected match under the mail index's LIKE
CASES = [
    ("Inbox", "%INBOX%", True),       # ASCII case is ignored
    ("École", "école", False),        # other letters keep their case
    ("ÉCOLE", "École", True),         # only the ASCII letters differ
    ("axb", "a_b", True),             # _ is exactly one character
    ("ab", "a_b", False),             # _ is not optional
    ("a\\b", "a\\b", True),           # backslash is a literal
    ("a%", "a\\%", False),            # backslash escapes nothing
    ("x@notexample.com", "%example.com", True),  # a suffix test, not a domain test
    ("line\nbreak", "line%", True),   # % spans line breaks
    ("", "%", True),
    ("abc", "", False),
]


@pytest.mark.parametrize("value,pattern,expected", CASES)
def test_like_cases(spark, value, pattern, expected):
    got = spark.createDataFrame([(value,)], "v string").select(like("v", pattern).alias("m")).first()["m"]
    assert got is expected


def test_like_null_never_matches(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.where(like("v", "%")).count() == 0


def test_like_with_pattern_column(spark):
    rows = [(v, p) for v, p, _ in CASES]
    df = spark.createDataFrame(rows, "v string, p string").select(like("v", F.col("p")).alias("m"))
    assert [r["m"] for r in df.collect()] == [e for _, _, e in CASES]


def test_pattern_helpers():
    assert fold_ascii("AbÉ") == "abÉ"
    assert spark_like_pattern("A\\%") == "a\\\\%"


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [(" Alerts@Shop.TEST ",), ("no-at-sign",), (None,), ("a@b@Ünï.Example",)], "a string"
    ).select(normal_address("a").alias("n"), address_domain("a").alias("d"))
    got = [(r["n"], r["d"]) for r in df.collect()]
    assert got == [
        ("alerts@shop.test", "shop.test"),
        ("no-at-sign", None),
        (None, None),
        ("a@b@ünï.example", "ünï.example"),
    ]


def test_percent_decode(spark):
    df = spark.createDataFrame([("Sent%20Messages",), ("R%C3%A9unions",), ("a+b",), ("bad%zz",)], "u string")
    got = [r[0] for r in df.select(percent_decode("u")).collect()]
    assert got == ["Sent Messages", "Réunions", "a+b", "bad%zz"]
