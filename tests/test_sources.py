"""Tests for reading and validating CSV and Parquet sources."""

import csv
import random
from pathlib import Path

import pytest

from showsift.cli import main
from showsift.errors import SourceError
from showsift.plans import cleaning
from showsift.queries import cleaning_sql
from showsift.sources import inputs, loading
from showsift.sources.inputs import Sources
from showsift.sources.schemas import SOURCE_SCHEMAS
from tests.awkward_catalog import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    settings,
    show,
)


def export(path: Path, header, rows, line_end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])


def nullify_empty_strings(rows) -> list[tuple]:
    return [tuple(None if value == "" else value for value in row) for row in rows]


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("exports")
    tables = make_edge_case_tables()
    file_names = {"status_types": "status", "show_types": "types"}
    for table, schema in SOURCE_SCHEMAS.items():
        export(
            export_dir / f"{file_names.get(table, table)}.csv",
            schema.names,
            tables[table],
        )
    return str(export_dir)


def test_load_csv_preserves_schema_and_rows(spark, exports, tmp_path):
    tables = make_edge_case_tables()
    for table, loaded_df in loading.load_csv(spark, exports, str(tmp_path)).items():
        assert loaded_df.schema == SOURCE_SCHEMAS[table]
        assert_same_rows(loaded_df, nullify_empty_strings(tables[table]))


def test_cleaning_gives_same_result_for_csv_and_parquet(spark, exports, tmp_path):
    loading.load_csv(spark, exports, str(tmp_path))
    assert_matches_sql(
        cleaning.clean_rows(Sources(spark, exports)),
        cleaning_sql.CLEAN_SHOWS,
        str(tmp_path),
    )


def test_load_and_infer_commands_print_reports(spark, exports, tmp_path, capsys):
    main(["load", exports, str(tmp_path)])
    assert "distinct_count" in capsys.readouterr().out
    main(["infer", exports])
    assert "inferred_type" in capsys.readouterr().out


def test_schema_inference_flags_ids_that_fit_a_narrower_type(spark, exports):
    report_df = loading.infer_schemas(spark, exports, ["air_dates", "genre_types"])
    assert_same_rows(
        report_df.filter("differs"),
        [("genre_types", "genre_type_id", 1, "int", "bigint", True)],
    )
    assert report_df.count() == 5


@pytest.fixture(params=["whole", "split"])
def file_reading(request, spark):
    """Run a test with unsplit files, then with small input splits to simulate large files."""
    with settings(
        spark,
        (
            {"spark.sql.files.maxPartitionBytes": "5000"}
            if request.param == "split"
            else {}
        ),
    ):
        yield


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_arbitrary_text_round_trips_through_csv(
    spark, tmp_path, line_end, file_reading
):
    # Fuzz with random strings built from characters that commonly break CSV parsers.
    rng, tokens = random.Random(0), [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "😀",
        "null",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3000)] + [
        "x\n" * 40_000
    ]
    rows = [show(i, rng.choice(texts), overview=text) for i, text in enumerate(texts)]
    export(tmp_path / "shows.csv", SOURCE_SCHEMAS["shows"].names, rows, line_end)
    assert_same_rows(
        Sources(spark, str(tmp_path))["shows"], nullify_empty_strings(rows)
    )


@pytest.mark.parametrize(
    ("table", "row"), [("genres", (1, 2)), ("genre_types", (1, "Épopée"))]
)
def test_reads_spreadsheet_export_with_bom(spark, tmp_path, table, row):
    lines = [",".join(SOURCE_SCHEMAS[table].names), ",".join(map(str, row)), "", ""]
    (tmp_path / f"{table}.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    assert_same_rows(Sources(spark, str(tmp_path))[table], [row])


def test_malformed_field_becomes_null_without_dropping_row(spark, tmp_path):
    rows = [(" 7 ", 1, 2.5), ("7.5", 2, 2.5), ("x", 3, 2.5), (8, "many", 2.5)]
    export(tmp_path / "show_votes.csv", SOURCE_SCHEMAS["show_votes"].names, rows)
    expected = [(7, 1, 2.5), (None, 2, 2.5), (None, 3, 2.5), (8, None, 2.5)]
    assert_same_rows(Sources(spark, str(tmp_path))["show_votes"], expected)


def test_sources_resolve_columns_by_name_but_load_csv_requires_exact_header(
    spark, tmp_path
):
    export(
        tmp_path / "genres.csv",
        ["genre_type_id", "note", "show_id"],
        [(3, "two\nlines", 1)],
    )
    assert_same_rows(Sources(spark, str(tmp_path))["genres"], [(1, 3)])
    with pytest.raises(SourceError, match="has the columns"):
        loading.load_csv(spark, str(tmp_path), str(tmp_path / "out"), ["genres"])


def test_read_fails_on_part_file_with_mismatched_header(spark, tmp_path, file_reading):
    export(
        tmp_path / "types.csv" / "a.csv", ["type_id", "type_name"], [(1, "Staged")] * 50
    )
    export(tmp_path / "types.csv" / "b.csv", ["type_name", "type_id"], [("Staged", 1)])
    with pytest.raises(Exception, match="header does not conform"):
        Sources(spark, str(tmp_path))["show_types"].collect()


def test_quote_in_unquoted_field_is_read_literally(spark, tmp_path, file_reading):
    (tmp_path / "types.csv").write_text(
        'type_id,type_name\n1,12" Reel\n2,"Two\nLines"\n3,Last'
    )
    assert_same_rows(
        Sources(spark, str(tmp_path))["show_types"],
        [(1, '12" Reel'), (2, "Two\nLines"), (3, "Last")],
    )


def test_part_files_may_differ_in_line_endings_quoting_and_bom(spark, tmp_path):
    parts = [
        'type_id,type_name\n1,"A\r\nB"\n2,Padding to make this the largest part\n',
        'type_id,type_name\r\n3,"A\r\nB"\r\n',
        '\ufeff"type_id","type_name"\r\n"4","A\nB"\r\n',
    ]
    (tmp_path / "types.csv").mkdir()
    for index, part in enumerate(parts):
        (tmp_path / "types.csv" / f"{index}.csv").write_bytes(part.encode())
    expected = [
        (1, "A\r\nB"),
        (2, "Padding to make this the largest part"),
        (3, "A\r\nB"),
        (4, "A\nB"),
    ]
    assert_same_rows(Sources(spark, str(tmp_path))["show_types"], expected)


@pytest.mark.parametrize(
    "last", ["Last", '"Last"'], ids=["to_the_end", "to_the_next_quote"]
)
def test_unclosed_quote_error_includes_file_name(spark, tmp_path, file_reading, last):
    # A deliberately corrupted export.
    (tmp_path / "types.csv").write_text(
        'type_id,type_name\n1,"Open\n' + "2,Plain\n" * 2000 + f"3,{last}\n"
    )
    with pytest.raises(
        SourceError, match=r"types\.csv has a quoted field that is never closed"
    ):
        Sources(spark, str(tmp_path))["show_types"].collect()


def test_check_reports_missing_tables_and_columns(spark, tmp_path):
    spark.range(1).toDF("show_id").write.parquet(str(tmp_path / "genres.parquet"))
    with pytest.raises(SourceError, match="source shows is missing"):
        Sources(spark, str(tmp_path)).check(["shows"])
    with pytest.raises(SourceError, match=r"lacks the columns \['genre_type_id'\]"):
        Sources(spark, str(tmp_path)).check(["genres"])


def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, awkward_dir, monkeypatch
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_executed_plan(
            cleaning.get_detail_rows(Sources(spark, awkward_dir), "genres")
        )
        monkeypatch.setattr(inputs, "MAX_BROADCAST_BYTES", 10)
        assert "BroadcastHashJoin" not in get_executed_plan(
            cleaning.get_detail_rows(Sources(spark, awkward_dir), "genres")
        )
