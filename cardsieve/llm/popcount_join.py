"""Hamming-distance similarity join on 64-bit fingerprints, using per-segment popcounts.

Each fingerprint maps to a point whose coordinates are the popcounts of its 32 two-bit segments. Flipping a bit changes
one coordinate by one, so the Manhattan distance between two points is a lower bound on their Hamming distance.

A single grid over 32 axes would have too many neighboring cells to search. Instead, the axes are split into groups,
with one grid for each way of omitting ``distance`` groups. Points within that Manhattan distance differ on at most
that many axes, so they share a cell in at least one grid. Candidate pairs in a cell are filtered by Manhattan distance
and then verified by Hamming distance. More groups give more grids with sparser cells; the group count is chosen from
the number of points and never affects the result.

To handle skew, oversized cells are split into blocks, and each pair of blocks forms a separate tile. Tiles emit a
spanning forest instead of all matching pairs, so a dense cluster yields at most one edge per point and tile.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsieve.functions import exprs
from cardsieve.llm import corpus
from cardsieve.operators.components import find_connected_components
from cardsieve.storage import scratch

_AXES = 32
_LOW_BITS = 0x5555555555555555
# Probability that two random segments have the same popcount.
_EQUAL_POPCOUNT_PROBABILITY = 3 / 8
# Shuffling a row costs about as much as this many comparisons.
_COMPARISONS_PER_ROW = 600
_LINKS_PER_TASK = 1_000_000
_EDGE_SCHEMA = "high bigint, low bigint"


def find_hamming_components(
    points: DataFrame, distance: int, block_size: int = 2048
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest ID in its connected component. Root nodes are omitted.

    Args:
        points: Distinct ``fingerprint`` values, each with an ``id``.
        distance: Maximum Hamming distance between fingerprints joined by an edge.
        block_size: Upper bound on the average number of points per block within a cell.
    """
    if not 0 <= distance < _AXES:
        raise ValueError(f"the distance must be from 0 to {_AXES - 1}")
    points, metrics = scratch.materialize_with_metrics(points, "count(*) AS points")
    tiles = _assign_tiles(
        points, choose_grid_masks(metrics["points"], distance), block_size
    )
    tiles = tiles.repartition(
        corpus.get_shuffle_partitions(points), "tile"
    ).sortWithinPartitions("tile", "fingerprint")
    edges = tiles.mapInArrow(
        partial(_find_tile_edges, distance), _EDGE_SCHEMA
    ).distinct()
    edges, metrics = scratch.materialize_with_metrics(edges, "count(*) AS links")
    # Contract edges in bounded-size buckets first to avoid most of the connected components iterations.
    bucketed = edges.selectExpr(
        "*",
        f"pmod(xxhash64(high, low), {1 + metrics['links'] // _LINKS_PER_TASK}) AS share",
    )
    return find_connected_components(
        bucketed.groupBy("share").applyInArrow(_contract_edges, _EDGE_SCHEMA)
    )


def choose_grid_masks(n_points: int, distance: int) -> list[int]:
    """Return each grid's axes as a bitmask over the packed popcounts, using the lowest-cost group count."""

    def estimate_cost(n_groups: int) -> float:
        points_per_cell = n_points * _EQUAL_POPCOUNT_PROBABILITY ** (
            _AXES * (n_groups - distance) / n_groups
        )
        return comb(n_groups, distance) * (_COMPARISONS_PER_ROW + points_per_cell)

    n_groups = min(range(distance + 1, _AXES + 1), key=estimate_cost)
    masks = [
        sum(3 << 2 * axis for axis in range(group, _AXES, n_groups))
        for group in range(n_groups)
    ]
    return [sum(subset) for subset in combinations(masks, n_groups - distance)]


def _assign_tiles(points: DataFrame, masks: list[int], block_size: int) -> DataFrame:
    """Return one row per point and tile it belongs to. Tile hash collisions only cause extra comparisons."""
    popcounts = f"(fingerprint ^ (shiftrightunsigned(fingerprint, 1))) & {_LOW_BITS}L"
    popcounts = f"({popcounts}) | shiftleft(fingerprint & shiftrightunsigned(fingerprint, 1) & {_LOW_BITS}L, 1)"
    grids = ", ".join(f"{mask}L" for mask in np.array(masks, np.uint64).view(np.int64))
    cells = points.selectExpr(
        "id",
        "fingerprint",
        f"{popcounts} AS counts",
        f"explode(array({grids})) AS grid",
    )
    cells = cells.selectExpr(
        "id", "fingerprint", "xxhash64(grid, counts & grid) AS cell"
    )

    skewed_cells = (
        cells.groupBy("cell")
        .agg(*exprs(f"ceil(count(*) / {block_size}) AS blocks"))
        .where("blocks > 1")
    )
    block_pairs = corpus.join_with_adaptive_broadcast(
        cells, skewed_cells, "cell", "left"
    ).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), coalesce(blocks, 1)) AS block",
        "explode(sequence(0, coalesce(blocks, 1) - 1)) AS partner",
    )
    return block_pairs.where("partner <> block OR blocks IS NULL").selectExpr(
        "xxhash64(cell, least(block, partner), greatest(block, partner)) AS tile",
        "fingerprint",
        "id",
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by tile into column arrays that end on tile boundaries."""
    buffer = np.zeros((3, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer


def _find_tile_edges(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles, fingerprints, ids in _rebatch_by_tile(batches):
        bits = fingerprints.astype(np.uint64)
        # With unary-encoded popcounts, the Manhattan distance equals the number of differing bits.
        unary = (bits | bits >> 1) & _LOW_BITS | (bits & bits >> 1 & _LOW_BITS) << 1
        roots = np.arange(len(tiles))
        n_following = np.searchsorted(tiles, tiles, "right") - roots - 1
        order = np.argsort(-n_following, kind="stable")
        ordered_unary = unary[order]
        pairs_per_gap = np.searchsorted(
            -n_following[order], -np.arange(1, n_following.max(initial=0) + 1), "right"
        )
        pending, n_pending = [], 0
        for gap, count in enumerate(pairs_per_gap, 1):
            left = order[:count]
            left = left[
                np.bitwise_count(ordered_unary[:count] ^ unary[gap:][left]) <= distance
            ]
            left = left[np.bitwise_count(bits[left] ^ bits[left + gap]) <= distance]
            left = left[roots[left] != roots[left + gap]]
            pending.append(np.stack([left, left + gap]))
            n_pending += len(left)
            if n_pending >= len(roots) or gap == len(pairs_per_gap):
                roots = _union_sets(roots, np.hstack(pending))
                pending = []
                n_pending = 0
        yield _build_star_edges(ids, roots)


def _contract_edges(links: pa.Table) -> pa.Table:
    ids, endpoints = np.unique(
        [links["high"].to_numpy(), links["low"].to_numpy()], return_inverse=True
    )
    return pa.Table.from_batches(
        [
            _build_star_edges(
                ids, _union_sets(np.arange(len(ids)), endpoints.reshape(2, -1))
            )
        ]
    )


def _union_sets(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Run union-find over ``pairs`` and return the smallest index in each element's set."""
    while pairs.size:
        pairs = np.sort(roots[pairs], axis=0)
        pairs = pairs[:, pairs[0] != pairs[1]]
        np.minimum.at(roots, pairs[1], pairs[0])
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _build_star_edges(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each ID to the smallest ID in its set, excluding self-loops."""
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    has_edge = ids != min_ids[roots]
    return pa.record_batch({"high": ids[has_edge], "low": min_ids[roots][has_edge]})
