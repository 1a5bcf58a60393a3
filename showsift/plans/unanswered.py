"""Find and diagnose requests that return no results, without computing full results for the other requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showsift.operators.reshape import union_all
from showsift.operators.skew import lookup_join
from showsift.plans import bulk_search, similarity
from showsift.plans.catalog import MIN_VOTES
from showsift.plans.features import Features
from showsift.plans.search import HIGHEST, LOWEST, NORMALIZED_FILTERS
from showsift.sources.scratch import materialize

# Search filters in the order they are applied, each mapped to the values that disable it.
FILTERS = {
    "votes": {},
    "genre": {"wanted_genre": "''"},
    "decade": {"wanted_decade": "''"},
    "rating": {"lowest_rating": LOWEST},
    "seasons": {"fewest_seasons": LOWEST, "most_seasons": HIGHEST},
}

_REQUEST_COLUMNS = ["request_id", "requested_at", "tab"]


def find_unanswered_requests(
    requests: DataFrame, catalog: DataFrame, clustered: Features
) -> DataFrame:
    """Return the distinct requests that have no results, each with its ``cause``.

    The cause is 'unknown_title' or 'no_candidates' for title requests, the first of the ``FILTERS`` that leaves
    no matches for search and genre requests, and 'unknown_tab' otherwise.
    """
    unknown_tab_requests = requests.filter(
        "tab NOT IN ('title', 'genre', 'search')"
    ).withColumn("cause", F.lit("unknown_tab"))
    diagnosed_dfs = [
        _diagnose_title_requests(requests, clustered),
        _diagnose_search_requests(requests, catalog),
        unknown_tab_requests,
    ]
    return (
        union_all(df.select(*_REQUEST_COLUMNS, "cause") for df in diagnosed_dfs)
        .filter("cause IS NOT NULL")
        .distinct()
    )


def daily_counts(unanswered_requests: DataFrame, requests: DataFrame) -> DataFrame:
    """Count unanswered requests per day, tab and cause, alongside the total distinct requests for that day and tab."""
    day = F.to_date("requested_at").alias("request_day")
    cause_counts = unanswered_requests.groupBy(day, "tab", "cause").agg(
        F.count("*").alias("unanswered_count")
    )
    totals = requests.groupBy(day, "tab").agg(
        F.count_distinct("request_id").alias("tab_request_count")
    )
    return cause_counts.join(totals, ["request_day", "tab"])


def _diagnose_title_requests(requests: DataFrame, clustered: Features) -> DataFrame:
    """Add ``cause`` to title requests. A seed has results if its cluster's min or max candidate name differs from its own."""
    candidates = clustered.rows.filter(f"vote_count >= {MIN_VOTES}")
    name_bounds = candidates.groupBy("cluster_id").agg(
        F.min("name").alias("first"), F.max("name").alias("last")
    )
    seeds = similarity.title_seeds(clustered, requests).join(
        F.broadcast(name_bounds), "cluster_id", "left"
    )
    titles = seeds.selectExpr(
        "name AS title", "(name != first OR name != last) IS TRUE AS has_answer"
    )
    title_requests = lookup_join(
        requests.filter("tab = 'title'").select(*_REQUEST_COLUMNS, "title"),
        titles,
        ["title"],
        "request_id",
    )
    cause_sql = "CASE WHEN has_answer IS NULL THEN 'unknown_title' WHEN NOT has_answer THEN 'no_candidates' END"
    return title_requests.withColumn("cause", F.expr(cause_sql))


def _diagnose_search_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Apply each distinct search's filters cumulatively and set ``cause`` to the first that leaves no matches."""
    search_requests = bulk_search.normalize_searches(requests, *_REQUEST_COLUMNS[1:])
    searches = search_requests.select(*NORMALIZED_FILTERS).distinct()
    prefixes_sql = ", ".join(
        _first_filters_sql(filter_count) for filter_count in range(1, len(FILTERS) + 1)
    )
    partial_searches = materialize(
        searches.select(
            F.struct(*NORMALIZED_FILTERS).alias("search"),
            F.expr(f"inline(array({prefixes_sql}))"),
        )
    )
    results = bulk_search.answer_searches(
        partial_searches,
        materialize(bulk_search.select_search_candidates(catalog, n=1)),
        n=1,
    )
    unmatched = lookup_join(
        partial_searches, results, list(NORMALIZED_FILTERS), "search"
    ).filter("rank IS NULL")
    causes = unmatched.groupBy("search").agg(
        F.element_at(F.lit(list(FILTERS)), F.min("filter_count")).alias("cause")
    )
    diagnosed = lookup_join(
        search_requests,
        causes.select("search.*", "cause"),
        list(NORMALIZED_FILTERS),
        "request_id",
    )
    # A genre request without a genre is normalized to an unreachable rating, so report its cause as 'genre'.
    return diagnosed.withColumn(
        "cause", F.expr("if(tab = 'genre' AND cause = 'rating', 'genre', cause)")
    )


def _first_filters_sql(filter_count: int) -> str:
    """Return SQL for a search struct with all but the first ``filter_count`` filters disabled."""
    disabled_values = {
        name: value
        for values in list(FILTERS.values())[filter_count:]
        for name, value in values.items()
    }
    fields = ", ".join(
        f"{disabled_values.get(name, name)} AS {name}" for name in NORMALIZED_FILTERS
    )
    return f"struct({filter_count} AS filter_count, {fields})"
