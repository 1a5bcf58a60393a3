"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Count shingles across the corpus and build an adaptive prefix from each document's rarest shingles.
   Prune documents with too many unique shingles and deduplicate identical shingle sets.
2. Self-join on rare prefix shingles and keep pairs with enough matches as candidates.
   Documents that share a frequent prefix shingle form one candidate group instead of being expanded into pairs.
3. Assign each such group, and each document with its candidates, to the bucket of a pivot document, where
   the full sets are compared. Split large buckets into chunks and replicate the pivot to each chunk.
4. Compare members not connected to the pivot within their chunk against all other chunks, so no link is missed.

Work is therefore linear in the size of a near-duplicate cluster, and no task holds more than two chunks.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showsift.llm.arrays import release_memory
from showsift.llm.blocks import BlockPartitioner
from showsift.llm.components import connected_components
from showsift.llm.frames import keep_representatives, with_group_aggregates
from showsift.llm.link_counts import count_links_per_set
from showsift.llm.prefix_filter import (
    PROFILE_SCHEMA,
    TILE_LINK_SCHEMA,
    is_similar,
    verify_tile_links,
    profile_block,
    shingle_sets,
)
from showsift.operators.skew import lookup_join
from showsift.sources.scratch import materialize, staged

# Fixed weight added to each document's shingle count, which bounds the number of documents per chunk.
DOCUMENT_WEIGHT = 256


@dataclass(frozen=True)
class NearDuplicates:
    """The result of ``jaccard_join``.

    ``documents`` has ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component)
    and, if requested, ``n_links`` (the number of other rows linked to the row).
    ``links`` has ``doc_id``, a smaller ``other_id`` and their ``similarity``. It contains enough verified pairs to
    connect each component; pairs of documents already known to be connected are skipped.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = False,
    max_rare: int = 8,
    chunk_weight: int = 2**18,
) -> NearDuplicates:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    ``max_rare`` (maximum document frequency of a rare shingle) and ``chunk_weight`` (shingles per chunk) only
    affect how work is distributed. ``count_links`` adds an exact ``n_links`` to each row. This costs nothing extra
    for identical sets, but the number of tiles is quadratic in the distinct texts of a near-duplicate cluster.

    A text shorter than ``width`` words is a single shingle. Null and blank texts have no shingles and no links.
    The threshold is inclusive. Every row gets a result; rows that share an id are treated as one document with
    the links of all its texts, although ``n_links`` counts them separately. Rows with a null id are dropped,
    other columns are ignored, and empty input produces empty output.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"need width >= 1 and 0 < threshold <= 1, got {width} and {threshold}"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    partitioner = BlockPartitioner(docs)
    shingle_counts = partitioner.count(
        lambda block: shingle_sets(block.texts, width)[0]
    )
    profile_fn = partial(
        profile_block, width=width, threshold=exact_threshold, max_rare=max_rare
    )
    with staged(
        partitioner.read_with(shingle_counts, profile_fn, PROFILE_SCHEMA)
    ) as profiles:
        doc_stats, linkable = profiles.select(
            "doc_id", "n_shingles", "set_digest"
        ), profiles.filter("n_shared > 0")
        if count_links:
            with_counts = lookup_join(
                doc_stats,
                _compute_link_counts(linkable, exact_threshold, chunk_weight),
                ["set_digest"],
                "doc_id",
            )
            doc_stats = with_counts.fillna(0, ["n_links"])
        doc_stats = materialize(doc_stats.drop("set_digest"))
        links = materialize(_links(linkable, exact_threshold, chunk_weight))
    documents = doc_stats.join(connected_components(links), "doc_id", "left")
    columns = ["doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"]
    return NearDuplicates(
        documents.selectExpr([*columns, "n_links"] if count_links else columns), links
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per ``jaccard_join`` component, choosing the smallest id and preserving all columns.

    Rows with a null id and documents without words are always kept.
    """
    return keep_representatives(
        docs, jaccard_join(docs, width, threshold).documents, "component_id"
    )


def _links(profiles: DataFrame, threshold: Fraction, chunk_weight: int) -> DataFrame:
    digests = profiles.select("doc_id", "set_digest")
    canonical_ids = materialize(
        with_group_aggregates(
            digests, "set_digest", {"other_id": F.min("doc_id")}, "doc_id"
        )
    )
    distinct_sets = profiles.join(
        canonical_ids.filter("doc_id = other_id"), ["doc_id", "set_digest"], "left_semi"
    )

    members = _assign_buckets(distinct_sets, threshold, chunk_weight)
    intra_chunk_links = materialize(
        _verified(_build_pivot_tiles(members), profiles, threshold)
    )
    cross_chunk_links = _verified(
        _build_unconnected_tiles(members, intra_chunk_links, chunk_weight),
        profiles,
        threshold,
    )

    verified_links = intra_chunk_links.union(cross_chunk_links).select(
        "doc_id", "other_id", "similarity"
    )
    links = verified_links.union(
        canonical_ids.select("doc_id", "other_id", F.lit(1.0))
    ).filter("doc_id != other_id")
    endpoints = F.greatest("doc_id", "other_id").alias("doc_id"), F.least(
        "doc_id", "other_id"
    ).alias("other_id")
    return links.groupBy(*endpoints).agg(F.max("similarity").alias("similarity"))


def _compute_link_counts(
    profiles: DataFrame, threshold: Fraction, chunk_weight: int
) -> DataFrame:
    """Count links once per distinct set, using a surrogate id. Identical sets have identical profiles."""
    profile_aggs = [
        F.first(name).alias(name)
        for name in profiles.drop("doc_id", "set_digest").columns
    ]
    distinct_sets = profiles.groupBy("set_digest").agg(
        F.count("*").alias("copies"), *profile_aggs
    )
    with staged(distinct_sets.withColumn("doc_id", F.xxhash64("set_digest"))) as sets:
        return materialize(
            count_links_per_set(
                sets, _assign_buckets(sets, threshold, chunk_weight), threshold
            )
        )


def _assign_buckets(
    distinct_sets: DataFrame, threshold: Fraction, chunk_weight: int
) -> DataFrame:
    """Assign distinct sets to chunked buckets so that every similar pair shares a bucket."""
    prefixes = materialize(distinct_sets.drop("set_digest", "shared"))
    candidate_groups = _group_by_frequent_shingle(prefixes).unionByName(
        _generate_candidates(prefixes, threshold)
    )
    return materialize(_build_chunked_buckets(candidate_groups, chunk_weight))


def _group_by_frequent_shingle(prefixes: DataFrame) -> DataFrame:
    """Group documents by frequent prefix shingle. This covers similar pairs that share no rare shingle."""
    return prefixes.select(
        F.explode("crowded").alias("gathering"), "doc_id", "n_shared", "centrality"
    )


def _generate_candidates(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Group each document with higher-id documents that have enough prefix overlap, including a rare shingle."""
    doc_struct = F.struct(
        "doc_id", "n_shingles", "n_shared", "matches", "n_crowded"
    ).alias("holder")
    postings = prefixes.select(doc_struct, F.explode("rare").alias("shingle"))
    matches = (
        postings.toDF("a", "shingle")
        .join(postings.toDF("b", "shingle"), "shingle")
        .filter("a.doc_id < b.doc_id")
    )
    max_overlap = F.least("a.n_shared", "b.n_shared")
    pairs = matches.filter(
        is_similar(max_overlap, F.col("a.n_shingles"), F.col("b.n_shingles"), threshold)
    )
    # Use an upper bound on prefix overlap by assuming that the frequent shingles match.
    overlap_condition = (
        "count + least(a.n_crowded, b.n_crowded) >= least(a.matches, b.matches)"
    )
    candidates = pairs.groupBy("a", "b").count().filter(overlap_condition)
    members = candidates.select(
        F.xxhash64("a.doc_id").alias("gathering"), F.inline(F.array("a", "b"))
    )
    return members.select(
        "gathering", "doc_id", "n_shared", F.lit(0.0).alias("centrality")
    )


def _build_chunked_buckets(candidate_groups: DataFrame, chunk_weight: int) -> DataFrame:
    """Merge groups by pivot (most central member) so near duplicates are compared once rather than per shingle."""
    aggregates = {
        "pivot": F.min(F.struct(-F.col("centrality"), "doc_id"))["doc_id"],
        "n_members": F.count("*"),
    }
    with_pivot = with_group_aggregates(
        materialize(candidate_groups),
        "gathering",
        aggregates,
        "doc_id",
        having="n_members > 1",
    )
    members = (
        with_pivot.filter("doc_id != pivot")
        .groupBy("pivot", "doc_id")
        .agg(F.max("n_shared").alias("n_shared"))
    )
    with_n_chunks = with_group_aggregates(
        materialize(members), "pivot", {"n_chunks": _n_chunks(chunk_weight)}, "doc_id"
    )
    return with_n_chunks.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), "n_chunks"))


def _n_chunks(chunk_weight: int, among: str = "true") -> Column:
    total_weight = F.sum(F.when(F.expr(among), F.col("n_shared") + DOCUMENT_WEIGHT))
    return F.least(F.ceil(total_weight / chunk_weight), F.count_if(F.expr(among)))


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per chunk, containing its members and the bucket's pivot."""
    pivots = members.selectExpr(
        "pivot", "chunk", "pivot AS doc_id", "true AS settled"
    ).distinct()
    return pivots.union(
        members.selectExpr("pivot", "chunk", "doc_id", "false")
    ).withColumn("visit", F.lit(0))


def _build_unconnected_tiles(
    members: DataFrame, links: DataFrame, chunk_weight: int
) -> DataFrame:
    """Pair each chunk of a multi-chunk bucket with each chunk of its members not yet connected to the pivot."""
    connected = links.filter("reaches_pivot").selectExpr(
        "pivot", "explode(array(doc_id, other_id)) AS doc_id"
    )
    connected_flags = connected.distinct().withColumn("settled", F.lit(True))
    flagged = materialize(
        members.filter("n_chunks > 1")
        .join(connected_flags, ["pivot", "doc_id"], "left")
        .fillna(False)
    )
    aggregates = {"n_visits": _n_chunks(chunk_weight, among="NOT settled")}
    pending_buckets = with_group_aggregates(
        flagged, "pivot", aggregates, "doc_id", having="n_visits > 0"
    )
    own_chunk_sql = "transform(sequence(0, n_visits - 1), visit -> named_struct('chunk', chunk, 'visit', visit))"
    cross_chunk_sql = """transform(sequence(0, n_chunks - 1),
        host -> named_struct('chunk', host, 'visit', pmod(xxhash64(doc_id, pivot), n_visits)))"""
    tiles_sql = f"inline(if(settled, {own_chunk_sql}, array_union({own_chunk_sql}, {cross_chunk_sql})))"
    return pending_buckets.selectExpr("pivot", "doc_id", "settled", tiles_sql)


def _verified(tiles: DataFrame, profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Join each tile's documents to their shingle sets and return the verified links."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        release_memory()
        return verify_tile_links(tile, threshold)

    prefix_length_sql = "size(rare) + n_crowded AS prefix_length"
    sets = profiles.selectExpr(
        "doc_id", "n_shingles", "matches", prefix_length_sql, "centrality", "shared"
    )
    grouped = tiles.join(sets, "doc_id").groupBy("pivot", "chunk", "visit")
    return grouped.applyInArrow(verify_tile, TILE_LINK_SCHEMA)
