"""Stock co-movement analysis: correlated pairs, connected groups and the common market factor.

The number of stocks is unbounded, while a return profile's length is bounded by the calendar. This
module never builds the full stock-by-stock correlation matrix or a row for every uncorrelated pair.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from afterbell.functions import vectors
from afterbell.functions.calendar import collect_distinct_dates
from afterbell.functions.sql import summarize, with_columns
from afterbell.operators.bars import select_plausible_returns
from afterbell.operators.components import find_connected_components
from afterbell.operators.securities import select_registered_securities
from afterbell.operators.skew import salted_join
from afterbell.session import shuffle_partitions
from afterbell.sources.scratch import materialize

STRONG_CORRELATION = 0.8

# Stocks per block. A task compares two blocks (one tile) at a time, in a 32 MB matrix.
BLOCK_STOCKS = 2048

# Number of stocks, sampled by hash, used as pivots and to estimate the typical pairwise distance.
# They affect how the work is partitioned, but not which stocks are included.
_PIVOTS = 256

# Target number of stocks that collide in a hash bucket by chance.
_BUCKET_STOCKS = 32

# More projections would need many more hash tables, and each table shuffles every sketch again.
# Larger markets get larger buckets instead, which tasks subdivide by sketch bits.
_MAX_PROJECTIONS = 6
# Recall of a subdividing task for pairs at the threshold; extra tables compensate for the misses.
_TILE_RECALL = 0.6
# Subdividing tasks build no matrix, so their block size can be multiplied by this factor.
_KEYED_BLOCKS = 16

# Cell widths, as multiples of the distance between two stocks exactly at the threshold. These are
# near-optimal for distinguishing such a pair from one at 1.5 times the distance.
_BUCKET_WIDTH = 3.0
_SKETCH_WIDTH = 2.75

# Each pivot's block IDs start at a multiple of this value.
_BLOCKS_PER_PIVOT = 1 << 32


@dataclass(frozen=True)
class ReturnProfiles:
    """Eligible ``stocks`` with their dated returns (``moves``) and the calendar of return dates."""

    stocks: DataFrame
    calendar: np.ndarray

    @classmethod
    def from_bars(cls, priced: DataFrame, min_returns: int = 60) -> "ReturnProfiles":
        """Build profiles for stocks with at least ``min_returns`` returns and nonzero variance."""
        histories = summarize(
            select_plausible_returns(priced),
            ["stock_id"],
            moves="collect_list(struct(trade_date, daily_return))",
            returns="count(*)",
            lowest="min(daily_return)",
            highest="max(daily_return)",
        )
        materialized = materialize(histories, "return-profiles")
        dates = collect_distinct_dates(
            materialized.selectExpr("explode(moves.trade_date) AS trade_date")
        )
        has_variance = f"lowest != highest OR (lowest != 0 AND returns < {len(dates)})"
        eligible = materialized.where(f"returns >= {min_returns} AND ({has_variance})")
        return cls(
            eligible.select("stock_id", "moves"), np.array(dates, "datetime64[D]")
        )

    def udf(self, function: Callable, result_type: str, *args) -> Callable[..., Column]:
        """Wrap a ``vectors`` function as an Arrow UDF, binding the calendar and ``args``."""
        bound_function = partial(function, self.calendar, *args)

        def apply_to_profiles(*returns: pa.Array) -> pa.Array:
            return bound_function(*returns)

        return arrow_udf(apply_to_profiles, result_type)

    def pivots(self) -> np.ndarray:
        """Return unit-length profiles for a bounded number of stocks, sampled by ID hash."""
        sample = self.stocks.orderBy(xxhash64("stock_id")).limit(_PIVOTS).toArrow()
        if not len(sample):
            return np.zeros((1, len(self.calendar)))
        return vectors.normalize_returns(
            self.calendar, sample["moves"].combine_chunks()
        )


def _replicate_to_tiles(members: DataFrame, partners_expr: str) -> DataFrame:
    """Replicate each row to the tile for every pair of its ``block`` and a partner block.

    This splits a skewed ``pool`` into many fixed-size tasks without dropping any pairs.
    """
    tiles = members.selectExpr("*", f"explode({partners_expr}) AS partner").selectExpr(
        "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
    )
    # Tiles are compute-heavy for their size, so AQE must not coalesce these partitions.
    return tiles.repartition(
        shuffle_partitions(members.sparkSession), "pool", "low", "high"
    )


def _cell_collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points at ``distance`` share a random projection cell."""
    ratio = width / max(distance, 1e-9)
    boundary_term = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - boundary_term


def _parity_collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points at ``distance`` fall in cells of equal parity."""
    return 0.5 + 4 / math.pi**2 * math.exp(-((math.pi * distance / width) ** 2) / 2)


def _plan_lsh_search(
    num_stocks: int, median_distance: float, max_distance: float, miss_rate: float
) -> tuple[vectors.HashPlan, vectors.TileSearch]:
    """Tune LSH to find pairs within ``max_distance`` and separate those at ``median_distance``."""
    width = _BUCKET_WIDTH * max_distance
    sketch_width = _SKETCH_WIDTH * max_distance
    buckets = max(num_stocks / _BUCKET_STOCKS, 1)
    # If most pairs match, hashing cannot prune them, so use one projection and rely on tiling.
    projections = math.ceil(
        math.log(buckets)
        / -math.log(_cell_collision_probability(median_distance, width))
    )
    projections = max(projections, 1) if median_distance > max_distance else 1
    projections, recall = (
        (projections, 1.0)
        if projections <= _MAX_PROJECTIONS
        else (_MAX_PROJECTIONS, _TILE_RECALL)
    )
    tables = math.log(miss_rate) / math.log1p(
        -recall * _cell_collision_probability(max_distance, width) ** projections
    )
    # Allow a Hamming distance three standard deviations above the mean for a pair at the threshold.
    p_match = _parity_collision_probability(max_distance, sketch_width)
    bits = vectors.SKETCH_BITS
    max_hamming = round(
        bits * (1 - p_match) + 3 * math.sqrt(bits * p_match * (1 - p_match))
    )
    return (
        vectors.HashPlan(math.ceil(tables), projections, width, sketch_width),
        vectors.TileSearch(
            max_hamming,
            recall,
            p_match,
            _parity_collision_probability(median_distance, sketch_width),
        ),
    )


def find_candidate_pairs(
    profiles: ReturnProfiles,
    threshold: float = STRONG_CORRELATION,
    miss_rate: float = 0.01,
    block_stocks: int = BLOCK_STOCKS,
) -> DataFrame:
    """Find distinct ``stock_a, stock_b`` pairs that share an LSH bucket and have similar sketches.

    Profiles are hashed by bucketed random projection (Datar et al., 2004). Collision probability
    depends only on the difference between two profiles, so market-wide returns cancel out. The
    false negative rate is about ``miss_rate`` at the threshold and much lower for closer pairs.
    Only 128-byte sketches are shuffled, each to a bounded number of buckets. Large buckets are
    split into tiles, never truncated.
    """
    pivots = profiles.pivots()
    max_distance = math.sqrt(max(2 - 2 * threshold, 1e-12))
    median_distance = math.sqrt(max(2 - 2 * np.median(pivots @ pivots.T), 0))
    plan, search = _plan_lsh_search(
        profiles.stocks.count(), median_distance, max_distance, miss_rate
    )
    if search.recall < 1:
        block_stocks *= _KEYED_BLOCKS
    hash_type = "struct<sketch: binary, buckets: array<bigint>>"
    hashes = profiles.udf(vectors.hash_profiles, hash_type, plan)("moves")
    hashed = materialize(
        profiles.stocks.select("stock_id", hashes.alias("hashes")), "sketches"
    )
    members = hashed.selectExpr(
        "stock_id", "hashes.sketch", "explode(hashes.buckets) AS pool"
    )

    block_counts = summarize(
        members, ["pool"], blocks=f"int(ceil(count(*) / {block_stocks}))"
    )
    with_counts = salted_join(
        members, block_counts.where("blocks > 1"), ["pool"], "stock_id", "left"
    )
    with_blocks = with_columns(
        with_counts, block="pmod(xxhash64(stock_id), coalesce(blocks, 1))"
    )
    tiles = summarize(
        _replicate_to_tiles(with_blocks, "sequence(0, coalesce(blocks, 1) - 1)"),
        ["pool", "low", "high"],
        members="sort_array(collect_list(struct(block, stock_id, sketch)))",
    )
    candidate_tiles = tiles.where("size(members) > 1").select("pool", "members")
    pairs = candidate_tiles.mapInArrow(
        partial(vectors.sketch_candidates, search), "a string, b string"
    )
    return pairs.selectExpr(
        "least(a, b) AS stock_a", "greatest(a, b) AS stock_b"
    ).distinct()


def find_correlated_pairs(
    profiles: ReturnProfiles,
    threshold: float = STRONG_CORRELATION,
    miss_rate: float = 0.01,
    block_stocks: int = BLOCK_STOCKS,
) -> DataFrame:
    """Return the pairs from ``find_candidate_pairs`` whose exact correlation meets the threshold."""
    pairs = materialize(
        find_candidate_pairs(profiles, threshold, miss_rate, block_stocks), "candidates"
    )
    for side, other_side in (("a", "b"), ("b", "a")):
        returns = profiles.stocks.toDF(f"stock_{side}", f"moves_{side}")
        pairs = salted_join(
            pairs, returns, [f"stock_{side}"], spread_by=f"stock_{other_side}"
        )
    # Mark the UDF nondeterministic so that Spark does not evaluate it again in the filter.
    correlate = profiles.udf(vectors.correlate, "double").asNondeterministic()
    correlation = correlate("moves_a", "moves_b").alias("correlation")
    scored_pairs = pairs.select("stock_a", "stock_b", correlation)
    return scored_pairs.where(scored_pairs.correlation >= threshold)


def build_industry_tiles(
    profiles: ReturnProfiles,
    securities: DataFrame,
    threshold: float = STRONG_CORRELATION,
    block_stocks: int = BLOCK_STOCKS,
) -> DataFrame:
    """Build ``pool, low, high`` tiles so that every correlated pair in an industry shares a tile.

    A dense cluster around a pivot gets dedicated blocks, and other stocks are replicated to those
    blocks only if the pivot is within their search radius. The remaining stocks in an industry must
    all be compared pairwise.
    """
    industries = select_registered_securities(securities, "industry").where(
        "industry IS NOT NULL"
    )
    members = profiles.stocks.join(
        industries.withColumnRenamed("industry", "pool"), "stock_id"
    )
    assignment_type = "struct<pivot: bigint, reach: array<bigint>>"
    assignment = profiles.udf(
        vectors.place_by_pivots, assignment_type, profiles.pivots(), threshold
    )("moves")
    assigned = materialize(members.withColumn("place", assignment), "places").select(
        "*", "place.*"
    )

    pivot_counts = summarize(assigned, ["pool", "pivot"], stocks="count(*)")
    cell_expr = f"IF(4 * stocks >= {block_stocks}, pivot, {vectors.NO_PIVOT}) AS cell"
    cells = summarize(
        pivot_counts, ["pool", cell_expr], blocks=f"ceil(sum(stocks) / {block_stocks})"
    )
    layouts = summarize(
        cells, ["pool"], layout="map_from_entries(collect_list((cell, blocks)))"
    )
    with_cells = with_columns(
        salted_join(assigned, layouts, ["pool"], spread_by="stock_id"),
        cell=f"IF(map_contains_key(layout, pivot), pivot, {vectors.NO_PIVOT})",
    )
    block_expr = f"cell * {_BLOCKS_PER_PIVOT} + pmod(xxhash64(stock_id), layout[cell])"
    candidate_cells_expr = f"filter(map_keys(layout), c -> c = {vectors.NO_PIVOT} OR array_contains(reach, c))"
    cell_blocks_expr = (
        f"sequence(c * {_BLOCKS_PER_PIVOT}, c * {_BLOCKS_PER_PIVOT} + layout[c] - 1)"
    )
    partners_expr = (
        f"flatten(transform({candidate_cells_expr}, c -> {cell_blocks_expr}))"
    )
    tiles = _replicate_to_tiles(
        with_columns(with_cells, block=block_expr), partners_expr
    )
    return tiles.select("pool", "low", "high", "block", "stock_id", "moves")


def find_comovement_groups(
    profiles: ReturnProfiles,
    securities: DataFrame,
    threshold: float = STRONG_CORRELATION,
    block_stocks: int = BLOCK_STOCKS,
) -> DataFrame:
    """Group stocks into connected components of correlated pairs within each industry.

    The search is exact. Each tile reduces its pairs to a spanning forest, so even many identical
    stocks yield at most one edge per stock per tile. A group's ID is its smallest stock ID.
    """
    find_edges = partial(vectors.correlation_links, profiles.calendar, threshold)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return find_edges(tile.sort_by("stock_id"))

    tiles = build_industry_tiles(profiles, securities, threshold, block_stocks)
    edges = tiles.groupBy("pool", "low", "high").applyInArrow(
        find_tile_edges, "a string, b string"
    )
    roots = find_connected_components(edges)
    sizes = summarize(roots, ["root AS group_id"], others="count(*)")
    with_roots = profiles.stocks.join(
        roots.withColumnRenamed("node", "stock_id"), "stock_id", "left"
    )
    labelled = with_roots.selectExpr("stock_id", "coalesce(root, stock_id) AS group_id")
    return salted_join(labelled, sizes, ["group_id"], "stock_id", "left").selectExpr(
        "stock_id", "group_id", "coalesce(others, 0) + 1 AS group_size"
    )


def compute_principal_factor(profiles: ReturnProfiles) -> DataFrame:
    """Compute each stock's ``loading`` on the first principal component of the correlation matrix.

    The correlation matrix has the same leading eigenvalue as the date-by-date Gram matrix, whose
    size is bounded by the calendar. One pass sums the Gram matrix and a second projects the stocks.
    """
    partials = profiles.stocks.select("moves").mapInArrow(
        partial(vectors.partial_gram, profiles.calendar),
        "row_no bigint, cells array<double>",
    )
    summed = partials.groupBy("row_no").agg(Summarizer.sum(array_to_vector("cells")))
    totals = dict(summed.collect())
    if not totals:
        return profiles.stocks.selectExpr(
            "stock_id", "0D AS loading", "0D AS explained_share"
        )
    *gram, profile_sum = (totals[row_no].toArray() for row_no in sorted(totals))
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    direction = eigenvectors[:, -1] / math.sqrt(eigenvalues[-1])
    if profile_sum @ direction < 0:
        direction = -direction
    return profiles.stocks.select(
        "stock_id",
        profiles.udf(vectors.project, "double", direction)("moves").alias("loading"),
        lit(float(eigenvalues[-1] / np.trace(gram))).alias("explained_share"),
    )
