"""Tests for language identification from text, with markup, domain suffix and host resolving ambiguous cases."""

import random

import pytest
from pyspark.sql import functions as F

from showsift.llm import markup, queries
from showsift.llm.language_id import identify_languages, filter_by_language_confidence
from showsift.llm.language_model import fit_language_model
from showsift.sources.records import records_to_df
from tests.llm.corpus import SYLLABLES, documents, generate_text
from tests.support import assert_same_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# A word shared by all three synthetic languages.
AMBIGUOUS_TEXT = "ke"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, 100, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 60)
    ]
    return fit_language_model(
        records_to_df(
            spark, [*rows, (None, None, "aa"), (0, "x", None)], LABELLED_SCHEMA
        ),
        40,
    )


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    rng = random.Random(1)
    sites = [
        ("aa", "a.one.example"),
        ("bb", "b.one.example"),
        ("bb", "www.two.example"),
        ("fr", "three.example"),
    ]
    sites += [("aa", "four.test")]
    cases = [
        (lang, generate_text(rng, 30, lang), host, lang) for lang, host in sites * 20
    ]
    cases += [
        ("aa", AMBIGUOUS_TEXT, "a.one.example", None),
        ("bb", AMBIGUOUS_TEXT, "B.one.example", None),
        ("bb", AMBIGUOUS_TEXT, "new.two.example", None),
        ("aa", AMBIGUOUS_TEXT, "unseen.test", None),
        ("fr", AMBIGUOUS_TEXT, "unseen.fr", None),
        ("fr", AMBIGUOUS_TEXT, None, "FR-ca"),
        ("bb", AMBIGUOUS_TEXT, "", "bb"),
        ("fr", generate_text(rng, 30, "fr"), "a.one.example", "aa"),
        ("und", "совсем другой язык и другие буквы", "a.one.example", "xx"),
    ]
    cases_df = records_to_df(
        spark, cases, "wanted string, text string, host string, declared string"
    )
    predictions = identify_languages(
        cases_df, model, ["wanted"], host=F.col("host"), declared=F.col("declared")
    ).collect()
    assert len(predictions) == len(cases)
    assert [
        row
        for row in predictions
        if row.lang != row.wanted or row.accepted == (row.lang == "und")
    ] == []


def test_filter_keeps_dominant_language_of_mixed_text_and_drops_unknown_language(
    spark, model
):
    rng = random.Random(3)
    mixed_text = " ".join(
        generate_text(rng, 200, lang)[:size]
        for lang, size in [("bb", 500), ("aa", 300), ("fr", 300)]
    )
    unknown_text = " ".join(
        "".join(rng.choices(["wy", "dz", "pro", "gy", "vb", "ke"], k=3))
        for _ in range(100)
    )
    filtered_df = filter_by_language_confidence(
        documents(spark, [(1, mixed_text), (2, unknown_text)]), model
    )
    assert_same_rows(filtered_df.select("doc_id", "lang"), [(1, "bb")])


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    text = generate_text(rng, 20, "bb")
    mixed_text = (
        generate_text(rng, 20_000, "aa") + " " + generate_text(rng, 100_000, "fr")
    )
    rows = [
        (1, text),
        (1, text),
        (1, "12 34"),
        (None, text),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, mixed_text),
    ]
    docs_df = documents(spark, rows, ["lang", "host", "votes", "keys", "row_key"])
    filtered_df = filter_by_language_confidence(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    expected = [(1, "bb"), (1, "bb"), (None, "bb"), (5, "fr")]
    assert_same_rows(
        filtered_df.select("doc_id", "lang", "votes"),
        [(*row, "mine") for row in expected],
    )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_model = fit_language_model(records_to_df(spark, [], LABELLED_SCHEMA))
    assert identify_languages(documents(spark, []), untrained_model).collect() == []
    assert_same_rows(
        identify_languages(documents(spark, [(1, "text")]), untrained_model),
        [(1, "und", 1.0, "und", False)],
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    fitted_model = fit_language_model(docs_df.filter("doc_id % 2 = 0"))
    predictions = identify_languages(
        docs_df.filter("doc_id % 2 = 1"), fitted_model, [F.col("lang").alias("label")]
    ).collect()
    assert sum(
        row.accepted and row.lang == row.label for row in predictions
    ) >= 0.97 * len(predictions)


def test_extracts_host_declared_language_and_visible_text(spark):
    pages = [
        (
            "HTTP://me@Shop.example.org.:80/a?b",
            "<HTML xml:lang='fr-CA'><nav>m</nav>un<!-- <p> -->&amp;deux<script>x",
        ),
        (
            "no address",
            '<meta content="de" http-equiv="Content-Language"><p lang="es">1 < 2',
        ),
        (None, None),
    ]
    url, html = F.col("url"), F.col("html")
    extracted_columns = [
        markup.extract_host(url),
        markup.extract_declared_language(html),
        F.replace(markup.extract_visible_text(html), F.lit(" ")),
    ]
    expected = [
        ("Shop.example.org", "fr-CA", "undeux"),
        ("", "de", "1<2"),
        (None, None, None),
    ]
    assert_same_rows(
        records_to_df(spark, pages, "url string, html string").select(
            *extracted_columns
        ),
        expected,
    )
