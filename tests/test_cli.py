"""End-to-end tests that run the CLI commands in sequence on the sample tables."""

import pytest

from showsift.cli import main
from showsift.queries import search_sql
from tests.support import run_sql


@pytest.fixture(scope="module")
def built(spark, sample_dir, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("cli"))
    main(["rebuild", sample_dir, warehouse_dir, "--k", "4"])
    return warehouse_dir


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: str) -> str:
        capsys.readouterr()
        main(args)
        return capsys.readouterr().out

    return run_command


def test_stage_fails_when_input_is_missing(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["catalog", str(tmp_path)])
    assert "shows_clean is missing or half written" in capsys.readouterr().err


def test_rejects_non_positive_count(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["top", "anywhere", "-n", "0"])
    assert "must be at least 1" in capsys.readouterr().err


def test_stages_run_individually(run, sample_dir, built):
    assert "genre_distribution:" in run("clean", sample_dir, built)
    assert "eligible" in run("features", built)
    assert "silhouette" in run("cluster", built, "--k", "3", "--fixed-start")
    assert f"|{len(run_sql(search_sql.SEARCH_CATALOG, sample_dir)[1])}" in run(
        "catalog", built
    )
    assert "best_run:" in run("sweep", built, "--k", "2", "3", "--seed", "1")


def test_search_and_recommendation_commands(run, sample_dir, built, tmp_path):
    top_saga_sql = f"SELECT name FROM ({search_sql.TOP_BY_GENRE}) WHERE genre = 'Saga' AND rank = 1"
    ((title,),) = run_sql(top_saga_sql, sample_dir)[1]
    assert title in run("top", built, "--genre", "Saga", "-n", "1")
    assert title in run(
        "search", built, "--genre", "Saga", "--decade", "Toutes", "-n", "1"
    )
    assert "|1 " not in run("search", built, "--length", "long", "--note-min", "11")
    assert "\n|2 " in run("similar", built, title, "-n", "2")
    assert "decade_clean" in run("similar", built, "No Such Title")
    assert "Saga" in run("--save", str(tmp_path), "facets", built)
    assert (tmp_path / "titles" / "_SUCCESS").exists()


def test_query_command_runs_predefined_query(run, sample_dir, tmp_path):
    assert "eposide_run_time" in run(
        "query", sample_dir, "null_profile", "--output", str(tmp_path / "nulls")
    )
    assert (tmp_path / "nulls" / "_SUCCESS").exists()


def test_maintenance_commands(run, sample_dir, built, tmp_path):
    assert "changed" in run("refresh", sample_dir, built)
    assert "false" in run("retrain", sample_dir, built)
    assert "search_grid:" in run("precompute", built)
    assert "search_catalog:" in run("export", built, str(tmp_path), "search_catalog")
    assert run("stream", sample_dir, built, "premieres") == ""
