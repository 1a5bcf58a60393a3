"""Test the cleaning rules on handcrafted shows, and approximate statistics against exact results."""

from datetime import date

import numpy as np
import pytest

from showsift.plans import catalog, cleaning, features, summaries
from showsift.plans.features import Features
from showsift.queries import cleaning_sql, profiling
from showsift.sources.inputs import Sources
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    show,
    write_tables,
)


@pytest.fixture
def sources(spark, tmp_path):
    return lambda **tables: Sources(spark, write_tables(tmp_path / "data", **tables))


def test_deduplicate_keeps_complete_record_over_incomplete_duplicates(sources):
    shows = [
        show(1, None, 9.0),
        show(1, "", 9.0),
        show(1, "Lost", float("nan")),
        show(1, " ", 0.0),
        show(None),
    ]
    assert_same_rows(
        cleaning.deduplicate(sources(shows=shows)["shows"]).select("name", "copies"),
        [(" ", 1)],
    )


def test_deduplicate_breaks_popularity_ties_with_nulls_last(sources):
    shows = [
        show(1, seasons=None, episodes=1),
        show(1, seasons=3, episodes=2),
        show(1, seasons=2, episodes=None),
    ]
    deduplicated_df = cleaning.deduplicate(sources(shows=shows)["shows"])
    assert_same_rows(
        deduplicated_df.select("number_of_seasons", "number_of_episodes"), [(2, None)]
    )


def test_joins_fan_out_rows_and_invalid_premiere_drops_show(sources):
    inputs = sources(
        shows=[show(1), show(2), show(3)],
        genres=[(1, 1), (1, 2)],
        networks=[(1, 1), (1, 1), (1, None)],
        air_dates=[
            (3, 1, date(1899, 1, 1)),
            (3, 1, date(2001, 1, 1)),
            (2, 0, date(1819, 1, 1)),
        ],
    )
    assert_same_rows(
        cleaning.clean_rows(inputs).groupBy("show_id").count(), [(1, 6), (2, 1)]
    )
    assert_same_rows(
        cleaning.build_weighted_rows(inputs).select("show_id", "row_count"),
        [(1, 6), (2, 1)],
    )


def test_salting_hot_keys_preserves_results(spark, awkward_dir):
    salted_df = cleaning.clean_rows(Sources(spark, awkward_dir), hot_rows=3)
    assert_matches_sql(salted_df, cleaning_sql.CLEAN_SHOWS, awkward_dir)


def test_catalog_from_sources_matches_catalog_from_clean_rows(spark, awkward_dir):
    inputs = Sources(spark, awkward_dir)
    from_sources_df = catalog.build_stored_entries(
        summaries.from_sources(inputs, genres=True, network=True, kinds=True)
    )
    assert_same_rows(
        from_sources_df, catalog.build_from_clean_rows(cleaning.clean_rows(inputs))
    )


def test_show_with_nulls_is_kept_in_features_but_excluded_from_catalog(sources):
    inputs = sources(
        shows=[show(1, run_time=None, adult=None)], show_votes=[(1, 5, None)]
    )
    shows = summaries.from_sources(inputs, genres=True)
    assert_same_rows(
        features.build(shows).rows.select("decade", "vote_quality", "genre_flags"),
        [(0, 0.0, "")],
    )
    assert features.build(shows, drop_undated=True).rows.isEmpty()
    assert catalog.build_entries(shows).isEmpty()


def test_genre_columns_support_arbitrary_names(spark, awkward_dir, warehouse):
    show_features = features.build(
        summaries.from_sources(Sources(spark, awkward_dir), genres=True)
    )
    stored_df = warehouse.store("wide", show_features.with_genre_columns())
    assert Features.from_genre_columns(stored_df).vocabulary == show_features.vocabulary
    assert {"Saga", "saga", "It's `odd`.", "name", ""} <= set(show_features.vocabulary)
    assert all(
        "".join(map(str, row[len(show_features.rows.columns) :])) == row.genre_flags
        for row in stored_df.collect()
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, awkward_dir):
    columns, clean_rows = run_sql(cleaning_sql.CLEAN_SHOWS, awkward_dir)
    estimates = profiling.approx_numeric_quantiles(spark, awkward_dir).collect()
    assert len(estimates) == 36
    for column, percent, count, estimate in estimates:
        values = np.array(
            [
                value
                for row in clean_rows
                if (value := row[columns.index(column)]) is not None
            ]
        )
        assert count == len(values) and estimate in values
        assert np.sum(values < estimate) <= (percent / 100 + 0.001) * count + 1
        assert np.sum(values <= estimate) >= (percent / 100 - 0.001) * count - 1


def test_approx_distinct_counts_are_within_tolerance(spark, awkward_dir):
    exact_sql = f"""SELECT coalesce(genre_name, 'Non renseigné'), count(*), count(DISTINCT show_id), count(DISTINCT name),
                count(DISTINCT network_name) FROM ({cleaning_sql.CLEAN_SHOWS}) GROUP BY 1"""
    estimates = {
        row[0]: tuple(row[1:])
        for row in profiling.approx_distinct_counts(spark, awkward_dir).collect()
    }
    assert estimates == {
        row[0]: pytest.approx(row[1:], rel=0.02)
        for row in run_sql(exact_sql, awkward_dir)[1]
    }
