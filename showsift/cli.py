"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from showsift.errors import ShowsiftError
from showsift.jobs import build, experiments, merge, recommend, refresh
from showsift.plans import catalog, search, selection, summaries
from showsift.plans.clustering import DEFAULT_K, DEFAULT_SEED
from showsift.plans.search_grid import LENGTH_PRESETS
from showsift.queries.index import all_queries
from showsift.session import build_session
from showsift.sources import filesystem, loading
from showsift.sources.inputs import Sources
from showsift.sources.warehouse import Warehouse
from showsift.streaming import clusters, premieres, records, requests, top_lists
from showsift.streaming.runner import TriggerConfig

Tables = Mapping[str, DataFrame]
Command = Callable[[SparkSession, argparse.Namespace], Tables]

STREAMS = {
    "records": records.ingest_records,
    "premieres": premieres.track_premieres,
    "top-lists": top_lists.track_top_lists,
    "requests": requests.serve_requests,
    "assignment": clusters.assign_records,
    "training": clusters.follow_records,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result tables."""
    parser = build_parser()
    options = parser.parse_args(argv)
    try:
        tables = options.command(build_session(options.master), options)
    except ShowsiftError as error:
        parser.exit(1, f"error: {error}\n")
    for name, df in tables.items():
        if options.save:
            df = _write_and_reload(df, filesystem.join(options.save, name))
        print(f"{name}:")
        df.show(options.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="showsift", description="Clean, cluster and search a catalog of shows."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--rows", type=int, default=120, help="how many rows of each table to print"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="also store each printed table whole, as Parquet below here",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help="a path or URI")
        return subparser

    add_command("load", _load, "exports", "sources")
    add_command("infer", _infer, "exports")
    add_command("clean", _clean, "sources", "warehouse")
    add_command("features", _features, "warehouse")
    add_command("catalog", _catalog, "warehouse")
    for fit_parser in (
        add_command("cluster", _cluster, "warehouse"),
        add_command("rebuild", _rebuild, "sources", "warehouse"),
    ):
        fit_parser.add_argument("--k", type=_min_int_parser(2), default=DEFAULT_K)
        fit_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
        fit_parser.add_argument(
            "--fixed-start",
            dest="seed",
            action="store_const",
            const=None,
            help="use no randomness",
        )

    sweep_parser = add_command("sweep", _sweep, "warehouse")
    sweep_parser.add_argument(
        "--k", type=_min_int_parser(2), nargs="+", default=selection.SWEEP_KS
    )
    sweep_parser.add_argument(
        "--seed", type=int, nargs="+", default=selection.SWEEP_SEEDS
    )
    sweep_parser.add_argument(
        "--min-cluster-size",
        type=int,
        default=1,
        help="pass over runs with a smaller cluster",
    )

    similar_parser = add_command("similar", _similar, "warehouse")
    similar_parser.add_argument("title")
    similar_parser.add_argument(
        "--cards",
        action="store_true",
        help="print display cards, the title's own first",
    )
    top_parser = add_command("top", _top, "warehouse")
    top_parser.add_argument("--genre", help="by default, every genre")
    top_parser.add_argument(
        "--exact", action="store_true", help="match whole genre names only"
    )
    search_parser = add_command("search", _search, "warehouse")
    for flag, arg_type in {
        "genre": str,
        "decade": str,
        "note-min": float,
        "votes-min": int,
    }.items():
        search_parser.add_argument(f"--{flag}", type=arg_type)
    length_group = search_parser.add_mutually_exclusive_group()
    length_group.add_argument(
        "--seasons", type=int, nargs=2, default=(None, None), metavar=("MIN", "MAX")
    )
    length_group.add_argument("--length", choices=LENGTH_PRESETS)
    precompute_parser = add_command("precompute", _precompute, "warehouse")
    serve_parser = add_command("serve", _serve, "sources", "warehouse")
    for command_parser in (
        similar_parser,
        top_parser,
        search_parser,
        precompute_parser,
        serve_parser,
    ):
        command_parser.add_argument(
            "-n",
            type=_min_int_parser(1),
            default=catalog.RESULT_LIMIT,
            help="titles per answer",
        )

    add_command("facets", _facets, "warehouse")
    add_command("unanswered", _unanswered, "sources", "warehouse")
    add_command("refresh", _refresh, "sources", "warehouse")
    add_command("retrain", _retrain, "sources", "warehouse")
    add_command("promote", _promote, "sources", "warehouse")
    add_command("export", _export, "warehouse", "folder").add_argument(
        "tables", nargs="+", metavar="table"
    )
    stream_parser = add_command("stream", _stream, "sources", "warehouse")
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch every '1 minute' or so"
    )
    stream_parser.add_argument("--files-per-batch", type=_min_int_parser(1))

    query_parser = add_command("query", _query, "sources")
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--output",
        help="store the result here as Parquet; the location must not exist yet",
    )
    return parser


def _load(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Load the CSV exports into typed Parquet source tables."""
    return {
        "columns": loading.column_report(
            loading.load_csv(spark, options.exports, options.sources)
        )
    }


def _infer(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Compare the inferred schemas of the CSV exports with the declared schemas."""
    return {"types": loading.infer_schemas(spark, options.exports)}


def _clean(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Build shows_clean, quarantine the rejected rows, and profile the data."""
    sources, warehouse = _open_storage(spark, options)
    build.clean(sources, warehouse)
    rejected_counts_df = (
        build.quarantine_shows(sources, warehouse)
        .groupBy("reason")
        .count()
        .orderBy("reason")
    )
    return build.profile(sources, warehouse) | {"rejected_rows": rejected_counts_df}


def _features(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Build show_features from shows_clean, with one column per genre."""
    warehouse = Warehouse(spark, options.warehouse)
    return build.build_features(
        summaries.from_clean(warehouse[build.CLEAN].read()), warehouse
    )


def _catalog(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Build search_catalog from shows_clean."""
    return {
        build.CATALOG: build.build_catalog(Warehouse(spark, options.warehouse))
        .groupBy()
        .count()
    }


def _cluster(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Build shows_clustered from shows_clean, and report on the clusters."""
    return build.cluster(Warehouse(spark, options.warehouse), options.k, options.seed)


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Rebuild shows_clean, shows_clustered and search_catalog from the sources."""
    sources, warehouse = _open_storage(spark, options)
    build.rebuild_all(sources, warehouse, options.k, options.seed)
    return {"tables": build.table_sizes(warehouse)}


def _sweep(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Fit a model for every k and seed, write the run log, and save the best run's cluster assignments."""
    warehouse = Warehouse(spark, options.warehouse)
    shows = build.load_features(warehouse)
    run_log_df, best_run = experiments.sweep(
        shows, warehouse, options.k, options.seed, options.min_cluster_size
    )
    experiments.store_run(shows, warehouse, best_run)
    return {"runs": run_log_df, "best_run": run_log_df.filter("is_best")}


def _similar(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Recommend the titles most similar to a given title."""
    recommend_fn = recommend.title_page if options.cards else recommend.similar_shows
    return {
        "similar": recommend_fn(
            Warehouse(spark, options.warehouse), options.title, options.n
        ).orderBy("rank")
    }


def _top(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """List the top-rated titles by genre."""
    top_df = recommend.top_by_genre(
        Warehouse(spark, options.warehouse),
        options.genre,
        options.n,
        exact=options.exact,
    )
    return {"top": catalog.cards(top_df, "genre", "rank").orderBy("genre", "rank")}


def _search(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Find the top-ranked titles matching the given filters."""
    season_range = LENGTH_PRESETS.get(options.length, options.seasons)
    filters = search.Filters(
        options.genre,
        options.decade,
        options.note_min,
        options.votes_min,
        *season_range,
    )
    results_df = recommend.find_shows(
        Warehouse(spark, options.warehouse), filters, options.n
    )
    return {"found": catalog.cards(results_df, "rank").orderBy("rank")}


def _facets(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """List the genres, decades and titles that a user can choose from."""
    warehouse = Warehouse(spark, options.warehouse)
    catalog_df = warehouse[build.CATALOG].read()
    facets = {
        "genres": catalog.genre_facet(catalog_df),
        "decades": catalog.decade_facet(catalog_df),
        "titles": catalog.title_facet(warehouse[build.CLUSTERED].read()),
    }
    return {name: facet_df.orderBy("position") for name, facet_df in facets.items()}


def _precompute(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Precompute recommendations for every show and results for every combination of search form filters."""
    warehouse = Warehouse(spark, options.warehouse)
    tables = {
        recommend.RECOMMENDATIONS: recommend.current_recommendations(
            warehouse, options.n
        ),
        recommend.SEARCH_GRID: recommend.current_search_grid(warehouse, options.n),
    }
    return {name: df.groupBy().count() for name, df in tables.items()}


def _serve(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Serve the logged requests, using the precomputed tables where possible."""
    sources, warehouse = _open_storage(spark, options)
    return {"answers": recommend.serve(sources["app_requests"], warehouse, options.n)}


def _unanswered(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Save the requests that return no results, and count them by day, tab and cause."""
    sources, warehouse = _open_storage(spark, options)
    catalog_and_clusters = warehouse[build.CATALOG].read(), build.load_clusters(
        warehouse
    )
    counts_df = recommend.report_unanswered(
        sources["app_requests"], *catalog_and_clusters, warehouse
    )
    return {"unanswered": counts_df.orderBy("request_day", "tab", "cause")}


def _refresh(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Apply the show and vote change logs to all derived tables."""
    sources, warehouse = _open_storage(spark, options)
    changes_df = refresh.refresh_all(merge.apply_logs(sources, warehouse), warehouse)
    return {
        refresh.CATALOG_CHANGES: changes_df.groupBy("change").count().orderBy("change")
    }


def _retrain(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Refit the saved model on the current shows, preserving cluster ids."""
    sources, warehouse = _open_storage(spark, options)
    reassignments_df = refresh.retrain(merge.apply_logs(sources, warehouse), warehouse)
    return {
        refresh.CLUSTER_MOVES: reassignments_df.groupBy("moved")
        .count()
        .orderBy("moved")
    }


def _promote(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Promote the training stream's centroids to the saved model without refitting."""
    sources, warehouse = _open_storage(spark, options)
    reassignments_df = refresh.promote(
        merge.apply_logs(sources, warehouse),
        warehouse,
        clusters.streamed_centres(warehouse),
    )
    return {
        refresh.PROMOTION_MOVES: reassignments_df.groupBy("moved")
        .count()
        .orderBy("moved")
    }


def _export(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Export current table snapshots as plain Parquet for external consumers."""
    exported = Warehouse(spark, options.warehouse).export(
        options.tables, options.folder
    )
    return {name: df.groupBy().count() for name, df in exported.items()}


def _stream(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Run one of the streaming jobs."""
    trigger = TriggerConfig(options.interval, options.files_per_batch)
    STREAMS[options.job](*_open_storage(spark, options), trigger).awaitTermination()
    return {}


def _query(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Run a predefined query against a data directory."""
    result_df = all_queries()[options.name](spark, options.sources)
    return {
        options.name: (
            _write_and_reload(result_df, options.output)
            if options.output
            else result_df
        )
    }


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _min_int_parser(min_value: int) -> Callable[[str], int]:
    def count(text: str) -> int:
        if int(text) < min_value:
            raise argparse.ArgumentTypeError(f"must be at least {min_value}")
        return int(text)

    return count


def _open_storage(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Sources, Warehouse]:
    return Sources(spark, options.sources), Warehouse(spark, options.warehouse)
