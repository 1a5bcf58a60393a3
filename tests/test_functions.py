"""Edge-case tests for row-level column expressions."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from showsift.functions import attributes, display, genres, parsing
from showsift.functions.lists import first_distinct_titles
from showsift.operators.space import VectorSpace
from showsift.sources.records import records_to_df


@pytest.fixture
def check(spark):
    """Return a function that asserts an expression over column ``x`` maps each input to its expected output."""

    def assert_expression(expression, data_type: str, cases: dict) -> None:
        rows = (
            records_to_df(spark, [(value,) for value in cases], f"x {data_type}")
            .select(expression)
            .collect()
        )
        assert dict(zip(cases, (row[0] for row in rows))) == cases

    return assert_expression


def test_decade(check):
    date_cases = {
        date(1899, 12, 31): 1890,
        date(1900, 1, 1): 1900,
        date(2029, 12, 31): 2020,
        None: None,
    }
    check(attributes.decade_of("x"), "date", date_cases)
    decade_cases = {1890: False, 1900: True, 2020: True, 2030: False, None: True}
    check(attributes.is_plausible_decade(F.col("x")), "int", decade_cases)


def test_season_count_bucket_treats_zero_seasons_as_short(check):
    check(
        attributes.season_count_bucket(F.col("x")),
        "int",
        {-1: 2, 0: 2, 1: 1, 3: 2, 4: 3, 7: 3, 8: 4},
    )


def test_popularity_bucket(check):
    check(
        attributes.popularity_bucket(F.col("x")),
        "double",
        {49.9: 1, 50.0: 2, 199.9: 2, 200.0: 3},
    )


def test_vote_weighted_rating_avoids_overflow_and_division_by_zero(check):
    max_int = 2**31 - 1
    cases = {
        100: 4.0,
        25: 1.6,
        0: 0.0,
        -100: None,
        max_int: 8.0 * (max_int / (max_int + 100)),
    }
    check(attributes.vote_quality(F.lit(8.0), F.col("x")), "int", cases)


def test_episodes_per_season(check):
    check(
        attributes.episodes_per_season(F.lit(25), F.col("x")),
        "int",
        {2: 12.5, 0: 0.0, -1: 0.0},
    )


def test_round_to_tenth_matches_python_float_rounding(check):
    rng = random.Random(0)
    values = [step / 1000 for step in range(-1000, 10_001, 5)] + [
        rng.uniform(0, 10) for _ in range(500)
    ]
    check(
        display.round_to_tenth(F.col("x")),
        "double",
        {value: round(value, 1) for value in values} | {None: None},
    )


def test_card_labels(check):
    x = F.col("x")
    band_cases = {4.94: "low", 4.96: "mid", 6.94: "mid", 6.96: "high", None: "low"}
    check(display.rating_band(display.round_to_tenth(x)), "double", band_cases)
    check(display.decade_label(x), "int", {1990: "1990s", None: "N/A"})
    check(display.seasons_label(x), "int", {-1: "-1", None: "?"})
    check(
        display.network_label(x),
        "string",
        {"NaN": "NaN"} | dict.fromkeys([None, "", "nan"], "Chaîne inconnue"),
    )


def test_genre_functions(check):
    x = F.col("x")
    check(
        genres.format_genres(x),
        "array<string>",
        {("A", "B"): "A, B", (): "Non renseigné", None: "Non renseigné"},
    )
    check(
        genres.split_genres(x),
        "string",
        {"A,  B\u00a0, , A": ["A", "B"], "Non renseigné": []},
    )
    check(
        genres.match_genres(x, ["Ballad", "B.llad", "Saga"]),
        "string",
        {"Balladry": ["Ballad"], "saga": []},
    )
    check(
        genres.genre_flags(x, ["A", "B"]),
        "array<string>",
        {("B", "C"): "01", (): "00", None: "00"},
    )
    check(genres.genre_flags(x, []), "array<string>", {("A",): ""})
    check(
        genres.has_common_genre(x, F.lit("011")),
        "string",
        {"010": True, "100": False, "000": False},
    )


def test_csv_field_parsing(check):
    # Synthetic records, most of them deliberately malformed.
    long_text = 'ab"' * 50_000
    cases = {
        'a,"b,""c""\r\n"': ["a", 'b,"c"\r\n'],
        ',""': [None, None],
        " a\\, b": [" a\\", " b"],
        'a,"' + long_text.replace('"', '""') + '"': ["a", long_text],
    } | dict.fromkeys(
        [None, "", "a", "a,b,", 'a,b"', 'a,"b', 'a,"b" ', "a,b\n", 'a,"b"c"']
    )
    check(
        F.transform(parsing.split_csv_record(F.col("x"), 2), parsing.unquoted),
        "string",
        cases,
    )


def test_numeric_parsing_is_strict(check):
    x = F.col("x")
    integer_cases = {" +7 ": 7, "007": 7} | dict.fromkeys(
        ["7.0", "1e1", "\t7", "٧", "2147483648"]
    )
    check(parsing.parse_as_type(x, IntegerType()), "string", integer_cases)
    check(
        parsing.parse_as_type(x, LongType()),
        "string",
        {"2147483648": 2**31, "9" * 19: None},
    )
    double_cases = {"1.25e2": 125.0, "-.5": -0.5, "3.": 3.0} | dict.fromkeys(
        ["NaN", "inf", "1e999", "1d", "0x1p3", "1,5"]
    )
    check(parsing.parse_as_type(x, DoubleType()), "string", double_cases)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["1", "-2147483648", None], "int"),
        (["1", "2147483648"], "bigint"),
        (["1", "9" * 19], "double"),
        (["1", "1.0E-3", "NaN"], "double"),
        (["2024-02-29", None], "date"),
        (["2023-02-29"], "string"),
        (["2024-02-29", "1"], "string"),
        (["1d"], "string"),
        ([None], "string"),
    ],
)
def test_infer_narrowest_type(spark, values, expected):
    df = records_to_df(spark, [(value,) for value in values], "x string")
    assert df.select(parsing.infer_narrowest_type("x")).first()[0] == expected


def test_first_distinct_titles(spark):
    shows_df = records_to_df(
        spark,
        [([("A", 1), ("A", 2), ("B", 3), ("C", 4)],)],
        "x array<struct<name: string, id: int>>",
    )
    assert [
        show.id for show in shows_df.select(first_distinct_titles("x", 2)).first()[0]
    ] == [1, 3]


def test_cosine_similarity(spark):
    df = records_to_df(
        spark,
        [(2.0, "0"), (0.0, "1"), (-1.0, "0"), (0.0, "0")],
        "x double, genre_flags string",
    )
    scores_df = df.select(
        VectorSpace(("x",), 1).cosine_to({"x": 1.0, "genre_flags": "0"})
    )
    assert [row[0] for row in scores_df.collect()] == [1, 0, -1, 0]
