"""Batch search that avoids matching every request against the full catalog.

1. Prune the catalog to candidates: shows that could appear in the results of some search.
2. Prune the candidates again for each requested scope (a combination of genre, decade and season range).
3. Apply each distinct search's minimum rating and vote count to its scope's candidates, page by page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showsift.functions.lists import first_distinct_titles
from showsift.operators.ranking import top_titles
from showsift.operators.skew import lookup_join, get_salt_bucket_count
from showsift.operators.skyband import skyband
from showsift.operators.small_sides import broadcast_if_small
from showsift.operators.substrings import substring_join
from showsift.plans.catalog import RESULT_LIMIT, MIN_VOTES
from showsift.plans.search import (
    RESULT_COLUMNS,
    SEASON_RANGE_CONDITION,
    HIGHEST,
    LOWEST,
    NORMALIZED_FILTERS,
    ranking_order,
)
from showsift.sources.scratch import materialize

_SCOPE_COLUMNS = ["wanted_genre", "wanted_decade", "fewest_seasons", "most_seasons"]
_PAGE_ROWS = 1_000


def select_search_candidates(catalog: DataFrame, n: int = RESULT_LIMIT) -> DataFrame:
    """Prune the catalog to the shows that a search could return, without changing any search result.

    Shows with the same genres, decade and season count compete only on rating and vote count. Most are
    dominated on both by ``n`` other titles, so the output barely grows with the catalog.
    """
    group_keys = ["genres", "decade", "number_of_seasons"]
    return _drop_dominated_shows(
        catalog.select(*group_keys, *RESULT_COLUMNS), group_keys, n
    ).drop("page_number")


def answer_requests(
    requests: DataFrame, shows: DataFrame, n: int = RESULT_LIMIT
) -> DataFrame:
    """Return results for all 'search' and 'genre' tab requests.

    ``shows`` is the stored or materialized output of ``select_search_candidates``. Identical searches
    are evaluated once. A request without matches gets one row with rank 0.
    """
    searches = normalize_searches(requests)
    results = lookup_join(
        searches.distinct(),
        answer_searches(searches, shows, n),
        list(NORMALIZED_FILTERS),
        "request_id",
    )
    return results.selectExpr(
        "request_id", "coalesce(rank, 0) AS rank", *RESULT_COLUMNS
    )


def answer_searches(searches: DataFrame, shows: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` candidate titles and their ``rank`` for each distinct normalized search."""
    searches = materialize(searches.select(*NORMALIZED_FILTERS).distinct())
    pages = materialize(
        _build_candidate_pages(shows, searches.select(*_SCOPE_COLUMNS).distinct(), n)
    )
    # Fan searches out by page so that a scope's pages don't all end up in one task.
    search_page_keys = searches.join(pages.drop("page"), _SCOPE_COLUMNS)
    search_pages = lookup_join(
        search_page_keys,
        pages,
        [*_SCOPE_COLUMNS, "page_number"],
        "lowest_rating, fewest_votes",
        costly=True,
    )
    filter_expr = f"""filter(page, show ->
        coalesce(show.vote_average, {LOWEST}) >= lowest_rating AND show.vote_count >= fewest_votes) AS passing"""
    top_per_page = search_pages.selectExpr(*NORMALIZED_FILTERS, filter_expr).select(
        *NORMALIZED_FILTERS, F.inline(first_distinct_titles("passing", n))
    )
    return top_titles(top_per_page, list(NORMALIZED_FILTERS), ranking_order(), n)


def normalize_searches(requests: DataFrame, *keep: str) -> DataFrame:
    """Return ``request_id``, the ``keep`` columns and the normalized filters of each search or genre request.

    The genre tab matches its text literally and has no other user-supplied filter.
    """
    genre_filters = {
        "wanted_genre": "coalesce(genre, '')",
        "wanted_decade": "''",
        "fewest_seasons": LOWEST,
        "most_seasons": HIGHEST,
        "lowest_rating": f"if(genre != '', {LOWEST}, {HIGHEST})",
        "fewest_votes": MIN_VOTES,
    }
    filter_exprs = [
        f"if(tab = 'genre', {genre_filters[name]}, {search_filter}) AS {name}"
        for name, search_filter in NORMALIZED_FILTERS.items()
    ]
    return requests.filter("tab IN ('search', 'genre')").selectExpr(
        "request_id", *keep, *filter_exprs
    )


def _build_candidate_pages(shows: DataFrame, scopes: DataFrame, n: int) -> DataFrame:
    """Group each scope's candidates into sorted pages of bounded size."""
    genre_matches = materialize(substring_join(shows, "genres", scopes, "wanted_genre"))
    scoped_shows = (
        shows.repartition(get_salt_bucket_count(shows.sparkSession), "show_id")
        .join(broadcast_if_small(genre_matches), "genres")
        .selectExpr("*", "explode(array('', string(decade))) AS wanted_decade")
        .join(broadcast_if_small(scopes), ["wanted_genre", "wanted_decade"])
        .filter(SEASON_RANGE_CONDITION)
        .select(*_SCOPE_COLUMNS, *RESULT_COLUMNS)
    )
    sortable_entry = f"struct(vote_quality IS NULL, -vote_quality, show_id, struct({', '.join(RESULT_COLUMNS)}) AS show)"
    pages = _drop_dominated_shows(scoped_shows, _SCOPE_COLUMNS, n).groupBy(
        *_SCOPE_COLUMNS, "page_number"
    )
    return pages.agg(F.expr(f"sort_array(collect_list({sortable_entry})).show AS page"))


def _drop_dominated_shows(shows: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Prune shows dominated by at least ``n`` other titles within each ``keys`` group.

    A show dominates another if its rating and vote count are at least as high: it passes every threshold
    that the other passes, and outranks it. Shows with a negative rating never dominate, because more
    votes lower their score.
    """
    order = "vote_average DESC, vote_quality DESC, show_id"
    can_dominate = "(vote_average < 0) IS NOT TRUE"
    return skyband(
        shows, keys, order, "struct(vote_count, ~show_id)", n, can_dominate, _PAGE_ROWS
    )
