"""Task-local shingling and adaptive prefix filtering (Wang, Li and Feng, 2012).

With all sets in one global order, rarest shingle first, two sets that overlap in ``o`` shingles share at least
``m`` of their first ``size - o + m``. A larger ``m`` needs a longer prefix but yields fewer candidates, so
``m`` is chosen per document. A candidate pair needs as many prefix matches as the smaller of its two values.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from showsift.llm.arrays import (
    from_binary,
    list_sums,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    to_binary,
    to_lists,
)
from showsift.llm.blocks import Block
from showsift.llm.words import Words, window_hashes, sliding_windows

MAX_MATCHES = 8

# ``shared`` holds the shingles that may occur in other documents, rarest first; the rest can never match.
# Its prefix has two parts: the ``rare`` shingles, then ``n_crowded`` frequent ones. ``crowded`` lists the
# frequent shingles within the prefix for ``m = 1``. All are empty if the document cannot match any other.
PROFILE_SCHEMA = """doc_id bigint, n_shingles bigint, n_shared bigint, matches bigint, n_crowded bigint,
    centrality double, set_digest binary, rare array<bigint>, crowded array<bigint>, shared binary"""

TILE_LINK_SCHEMA = "pivot bigint, doc_id bigint, other_id bigint, similarity double, reaches_pivot boolean"

Numbers = TypeVar("Numbers")


def is_similar(
    overlap: Numbers, size: Numbers, other_size: Numbers, threshold: Fraction
) -> Numbers:
    """Check whether an overlap meets the Jaccard threshold, using integer arithmetic. Accepts arrays or columns."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    # Pad non-empty texts shorter than ``width`` words so that they produce one shingle.
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    word_hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 1)
    rows, starts = sliding_windows(sizes_to_offsets(n_words + padding), width)
    hashes = window_hashes(word_hashes, starts, width)
    row_indices = np.arange(len(texts) + 1)
    for start, end in pairwise(np.searchsorted(rows, row_indices).tolist()):
        hashes[start:end].sort()
    distinct_indices = run_offsets(hashes + rows.view(np.uint64))[:-1]
    return hashes[distinct_indices], np.searchsorted(
        rows[distinct_indices], row_indices
    )


def profile_block(
    block: Block, counts: pa.Table, width: int, threshold: Fraction, max_rare: int
) -> pa.Table:
    """Build one ``PROFILE_SCHEMA`` row per document. Rare shingles occur in at most ``max_rare`` documents."""
    hashes, offsets = shingle_sets(block.texts, width)
    frequencies = block.corpus_counts(hashes, counts)
    sizes = np.diff(offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_shared = list_sums(frequencies > 1, offsets)
    n_shared[n_shared < min_overlap] = 0
    can_link = n_shared > 0
    doc_shingles = np.split(hashes, offsets[1:-1])
    digests = [
        xxhash.xxh3_128_digest(shingles) if eligible else None
        for shingles, eligible in zip(doc_shingles, can_link)
    ]

    rows = np.repeat(np.arange(len(sizes)), sizes)
    shared = np.flatnonzero((frequencies > 1) & can_link[rows])
    shared = shared[np.argsort(rows[shared] << 32 | frequencies[shared], kind="stable")]
    hashes = hashes[shared].view(np.int64)
    frequencies = frequencies[shared]
    offsets = sizes_to_offsets(n_shared)

    starts = offsets[:-1]
    spare = (n_shared - min_overlap) * can_link
    min_matches = choose_match_counts(frequencies, offsets, spare) * can_link
    n_rare = np.minimum(
        list_sums(frequencies <= max_rare, offsets), spare + min_matches
    )
    n_frequent_listed = np.maximum(spare + can_link - n_rare, 0)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_shingles": sizes,
            "n_shared": n_shared,
            "matches": min_matches,
            "n_crowded": spare + min_matches - n_rare,
            # Highest for the document that contains all of a cluster's common shingles and no others.
            "centrality": list_sums(np.log(frequencies), offsets, np.float64)
            / np.sqrt(np.maximum(sizes, 1)),
            "set_digest": pa.array(digests, pa.binary()),
            "rare": to_lists(
                hashes[concat_ranges(starts, n_rare)], sizes_to_offsets(n_rare)
            ),
            "crowded": to_lists(
                hashes[concat_ranges(starts + n_rare, n_frequent_listed)],
                sizes_to_offsets(n_frequent_listed),
            ),
            "shared": to_binary(hashes, offsets),
        }
    )


def choose_match_counts(
    frequencies: np.ndarray, offsets: np.ndarray, spare: np.ndarray
) -> np.ndarray:
    """Choose the lowest-cost prefix match count per document, given that ``spare`` shingles may go unmatched.

    Filtering scans the other documents in each prefix shingle's posting list. At most one in ``m`` of those
    postings can become a candidate, and verifying a candidate scans a full shingle set.
    """
    choices = np.arange(1, MAX_MATCHES + 1)
    sizes = np.diff(offsets)[:, None]
    starts = offsets[:-1, None]
    prefix_lengths = spare[:, None] + choices
    cumulative_postings = sizes_to_offsets(frequencies - 1)
    n_postings = (
        cumulative_postings[starts + np.minimum(prefix_lengths, sizes)]
        - cumulative_postings[starts]
    )
    costs = np.where(
        prefix_lengths <= sizes, n_postings + n_postings / choices * sizes, np.inf
    )
    return choices[costs.argmin(axis=1)]


def verify_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Verify enough links to span the connected components of a bounded tile of documents.

    Rows marked ``settled`` are known to be connected to the pivot. Each document probes only the later
    documents outside its component, so a cluster of near-duplicates is resolved in a few probes.
    """
    tile = tile.sort_by(
        [
            ("settled", "descending"),
            ("centrality", "descending"),
            ("doc_id", "ascending"),
        ]
    )
    doc_ids, sizes, min_matches, prefix_lengths, linked_to_pivot = (
        tile[name].to_numpy()
        for name in ("doc_id", "n_shingles", "matches", "prefix_length", "settled")
    )
    hashes, offsets = from_binary(tile["shared"].combine_chunks(), np.int64)
    distinct_hashes, shingles = np.unique(hashes, return_inverse=True)
    starts = offsets[:-1]
    n_shared = np.diff(offsets)
    row_indices = np.arange(len(doc_ids))

    prefixes = shingles[concat_ranges(starts, prefix_lengths)]
    postings = np.repeat(row_indices, prefix_lengths)[np.argsort(prefixes)]
    n_postings = np.bincount(prefixes, minlength=len(distinct_hashes))
    posting_offsets = sizes_to_offsets(n_postings)

    components = np.where(linked_to_pivot, -1, row_indices)
    in_probe = np.zeros(len(distinct_hashes), bool)
    links = []
    for row in row_indices[:-1]:
        is_eligible = (row_indices > row) & (components != components[row])
        is_eligible &= is_similar(
            np.minimum(n_shared, n_shared[row]), sizes, sizes[row], threshold
        )
        if not is_eligible.any():
            continue
        probe_shingles = shingles[offsets[row] : offsets[row + 1]]
        prefix = probe_shingles[: prefix_lengths[row]]
        n_matches = np.bincount(
            postings[concat_ranges(posting_offsets[prefix], n_postings[prefix])],
            minlength=len(doc_ids),
        )
        candidates = np.flatnonzero(
            is_eligible & (n_matches >= np.minimum(min_matches, min_matches[row]))
        )
        in_probe[probe_shingles] = True
        overlaps = list_sums(
            in_probe[shingles[concat_ranges(starts[candidates], n_shared[candidates])]],
            sizes_to_offsets(n_shared[candidates]),
        )
        in_probe[probe_shingles] = False
        meets_threshold = is_similar(overlaps, sizes[candidates], sizes[row], threshold)
        for candidate, overlap in zip(
            candidates[meets_threshold], overlaps[meets_threshold]
        ):
            target_component, source_component = sorted(components[[row, candidate]])
            if target_component != source_component:
                components[components == source_component] = target_component
                links.append((row, candidate, overlap))

    rows, candidates, overlaps = np.array(links, np.int64).reshape(-1, 3).T
    return pa.table(
        {
            "pivot": tile["pivot"].to_numpy()[rows],
            "doc_id": doc_ids[rows],
            "other_id": doc_ids[candidates],
            "similarity": overlaps / (sizes[rows] + sizes[candidates] - overlaps),
            "reaches_pivot": components[rows] == -1,
        }
    )
