"""Test that profiling reports computed in a single pass match those computed separately."""

from showsift.plans import profiling
from showsift.sources.records import records_to_df

CLEANED_SCHEMA = "show_id bigint, genre_name string, status_name string, decade int, row_count bigint"


def test_single_pass_distributions_keep_null_groups_separate(spark):
    cleaned_rows = [
        (1, "Saga", "Ended", 1990, 2),
        (1, "Farce", "Ended", 1990, 1),
        (2, "Saga", None, 1980, 1),
    ]
    df = records_to_df(spark, [*cleaned_rows, (3, None, None, None, 4)], CLEANED_SCHEMA)
    single_pass_reports = profiling.distributions(df, ["genre_name", "status_name"])
    genres_df = single_pass_reports["genre_name"].select(
        "position", "genre_name", "row_count", "show_count"
    )
    assert sorted(genres_df.collect()) == [
        (1, None, 4, 1),
        (2, "Saga", 3, 2),
        (3, "Farce", 1, 1),
    ]
    standalone_reports = {
        "status_name": profiling.label_distribution(df, "status_name")
    }
    for column, expected_df in (
        standalone_reports | {"decade": profiling.decade_distribution(df)}
    ).items():
        assert single_pass_reports[column].dtypes == expected_df.dtypes
        assert (
            single_pass_reports[column].orderBy("position").collect()
            == expected_df.orderBy("position").collect()
        )
