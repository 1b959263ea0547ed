"""Tests that strict type conversions accept exactly the strings matching their patterns."""

from itertools import combinations, product

from pyspark.sql.functions import col

from epimart.functions import conversions
from epimart.runtime import create_local_df
from epimart.schemas import columns
from tests import plain
from tests.compare import assert_rows

EDGE_CASE_CHARACTERS = [
    "",
    "0",
    "1",
    " ",
    "-",
    "+",
    "T",
    ".",
    "\t",
    "\n",
    "\x00",
    "\x7f",
    "１",
]


def apply_conversions(spark, texts, *converters):
    df = create_local_df(spark, zip(texts), columns(text="string")).repartition(2)
    return df.select("text", *(convert(col("text")) for convert in converters))


def generate_two_character_mutations(text: str) -> set[str]:
    index_pairs = combinations(range(len(text) + 1), 2)
    return {
        text[:i] + char_i + text[i + 1 : j] + char_j + text[j + 1 :]
        for (i, j), char_i, char_j in product(
            index_pairs, EDGE_CASE_CHARACTERS, EDGE_CASE_CHARACTERS
        )
    }


def test_dates_require_strict_iso_format(spark):
    edge_cases = [
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "2020-02-29",
        "2021-02-29",
        "1582-10-10",
    ]
    texts = [
        *generate_two_character_mutations("2021-11-21"),
        *edge_cases,
        "2021-1-100",
        "20211-1-21",
        None,
    ]
    assert_rows(
        apply_conversions(spark, texts, conversions.iso_date),
        [(text, plain.to_date(text)) for text in texts],
    )


def test_integers_allow_spaces_but_no_other_padding(spark):
    limits = [
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "0" * 30 + "7",
        "1e3",
    ]
    texts = [
        *set(map("".join, product(EDGE_CASE_CHARACTERS, repeat=3))),
        *limits,
        " +12 ",
        None,
    ]
    assert_rows(
        apply_conversions(
            spark, texts, conversions.padded_integer, conversions.unsigned_integer
        ),
        [
            (text, plain.to_int(text), plain.to_int(text, " *[0-9]+ *"))
            for text in texts
        ],
    )


def test_decimals_are_truncated_toward_zero(spark):
    expected = [
        ("3.9", 3.9, 3),
        ("-3.9", -3.9, -3),
        (" 12.0 ", 12.0, 12),
        (".5", 0.5, 0),
        ("7.", 7.0, 7),
        ("0.99999999999999999999", 1.0, 0),
        ("2147483647.9", 2147483647.9, 2147483647),
        ("2147483648", 2147483648.0, None),
        *(
            (text, None, None)
            for text in ["1e3", "1,5", "NaN", "Infinity", "1d", "", ".", None]
        ),
    ]
    texts = [text for text, _, _ in expected]
    converters = (conversions.decimal_number, conversions.truncated_integer)
    assert_rows(apply_conversions(spark, texts, *converters), expected)
