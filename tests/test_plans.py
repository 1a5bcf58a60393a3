"""Test the physical plan properties that the queries rely on to scale."""

import re

import pytest

from showsift.plans.cleaning import DETAIL_TABLES, clean_rows
from showsift.queries import cleaning, profiling, search, similarity
from showsift.sources.inputs import Sources
from tests.support import settings

JVM_QUERIES = [
    cleaning.dedup_shows,
    cleaning.repeated_keys,
    cleaning.orphan_references,
    cleaning.premiere_audit,
    profiling.genre_distribution,
    profiling.airings_by_genre_decade,
    search.top_by_genre_exact,
    search.multi_filter_search,
    search.search_grid_counts,
    search.answer_search_requests,
    search.show_cards,
]


@pytest.fixture
def plan(spark, sample_dir):
    """Return a function that gets a query's physical plan with auto-broadcast off, so only lookup tables are broadcast."""

    def explain(query) -> str:
        large_table_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        with settings(spark, large_table_conf):
            return (
                query(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
            )

    return explain


@pytest.mark.parametrize("query", JVM_QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(plan, query):
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan(query))


def test_unclustered_neighbour_join_shuffles_each_side_once(plan):
    plan_text = plan(similarity.similar_shows_unclustered)
    assert not re.search("Cartesian|NestedLoop", plan_text)
    assert len(re.findall(r"\bExchange", plan_text)) == 2


def test_each_source_is_shuffled_once_and_joins_add_no_shuffle(plan):
    plan_text = plan(search.show_cards)
    assert (
        re.findall(r"Exchange hashpartitioning\((\w+)#", plan_text) == ["show_id"] * 5
    )


def test_scans_use_pruning_and_predicate_pushdown(plan):
    plan_text = plan(search.decade_facet)
    assert (
        "overview" not in plan_text
        and "genres" not in plan_text
        and "networks" not in plan_text
    )
    assert "EqualTo(is_first,1)" in plan_text


def test_top_n_limits_are_applied_before_each_shuffle(plan):
    assert (
        len(re.findall(r"WindowGroupLimit.*Partial", plan(search.top_by_genre_exact)))
        == 2
    )
    assert "TakeOrderedAndProject(limit=5" in plan(search.multi_filter_search)


def test_salting_hot_key_leaves_plan_for_other_keys_unchanged(
    spark, sample_dir, monkeypatch
):
    def get_shuffles_and_sorts(physical_plan) -> list[str]:
        return re.findall(
            r"Exchange hashpartitioning\([^)]*|Sort \[[^]]*",
            re.sub(r"#\d+L?", "", physical_plan.toString()),
        )

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        baseline_plan = (
            clean_rows(Sources(spark, sample_dir))._jdf.queryExecution().executedPlan()
        )
        monkeypatch.setattr(
            "showsift.plans.cleaning.hot_keys",
            lambda *_: dict.fromkeys(DETAIL_TABLES, [7]),
        )
        skew_plan = (
            clean_rows(Sources(spark, sample_dir))._jdf.queryExecution().executedPlan()
        )
    unsalted = skew_plan.children().head()
    salted = skew_plan.children().last()
    assert (
        get_shuffles_and_sorts(unsalted) == get_shuffles_and_sorts(baseline_plan)
        and sum("Exchange" in node for node in get_shuffles_and_sorts(unsalted)) == 5
    )
    assert "_salt" in salted.toString()
