"""Mine hard negatives: rows with a different label that score close to an anchor's positives.

Anchors and rows are hash-partitioned into blocks by id, so frequent labels and duplicate vectors
cannot skew a block. Each anchor block is cogrouped with each row block to form a tile, where
``segment_bounds`` finds each anchor's exact top-k rows, and the task emits only those. No vectors
are broadcast or collected. The search runs twice: once for the positives, and once for the
negatives within the score bands derived from them.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, xxhash64

from afterbell.functions.sql import summarize
from afterbell.llm.batches import map_cogroups
from afterbell.llm.segment_bounds import SCORE_LIMIT, SegmentIndex
from afterbell.operators.bars import keep_first
from afterbell.sources.scratch import materialize

_TILE_KEYS = ["anchor_block", "row_block"]
_CANDIDATE_SCHEMA = "anchor_id long, band int, vec_id long, score long"

_ANCHOR_BATCH_SIZE = 128
# Smaller row blocks are not worth the task overhead, even if cores are idle.
_MIN_BLOCK_ROWS = 1024


def _to_padded_matrix(
    lists: pa.ChunkedArray, width: int, fill_value: int = 0
) -> np.ndarray:
    """Convert integer lists to matrix rows, right-padded to ``width`` with ``fill_value``."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lists), width), fill_value, np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(lists).to_numpy()
    return matrix


def _max_list_length(*columns: pa.ChunkedArray) -> int:
    return max(pc.max(pc.list_value_length(column)).as_py() for column in columns)


def _search_tile(anchors: pa.Table, rows: pa.Table, same_label: bool, k: int) -> list:
    """Search one row block for one anchor block and return the ``_CANDIDATE_SCHEMA`` columns."""
    if not len(anchors) or not len(rows):
        return [[]] * 4
    anchors = anchors.sort_by("label")
    rows = rows.sort_by("vec_id")
    dim = _max_list_length(anchors["vector"], rows["vector"])
    num_bands = _max_list_length(anchors["lowest"])
    index = SegmentIndex(_to_padded_matrix(rows["vector"], dim))
    ids = rows["vec_id"].to_numpy()
    labels = rows["label"].to_numpy()
    candidates = []
    for start in range(0, len(anchors), _ANCHOR_BATCH_SIZE):
        batch = anchors[start : start + _ANCHOR_BATCH_SIZE]
        batch_labels = batch["label"].to_numpy()
        anchor_idx, band_idx, row_idx, scores = index.best_in_bands(
            SegmentIndex(_to_padded_matrix(batch["vector"], dim)),
            _to_padded_matrix(batch["lowest"], num_bands, SCORE_LIMIT),
            _to_padded_matrix(batch["highest"], num_bands, -SCORE_LIMIT),
            k,
            rows=(
                np.flatnonzero(np.isin(labels, batch_labels))
                if same_label
                else np.arange(len(rows))
            ),
            eligible=lambda idx, batch_labels=batch_labels: (
                batch_labels[:, None] == labels[idx]
            )
            == same_label,
        )
        candidates.append(
            [batch["anchor_id"].to_numpy()[anchor_idx], band_idx, ids[row_idx], scores]
        )
    return list(np.hstack(candidates))


@dataclass(frozen=True)
class _Tiling:
    """The valid rows, with the number of anchor blocks and row blocks to partition them into."""

    rows: DataFrame
    anchor_blocks: int
    row_blocks: int

    @classmethod
    def of(cls, rows: DataFrame, block_components: int) -> "_Tiling":
        aggregations = {
            "rows": "count(*)",
            "anchors": "count_if(is_anchor)",
            "width": "max(size(vector))",
        }
        num_rows, num_anchors, dim = summarize(rows, [], **aggregations).first()
        rows_per_block = max(1, block_components // max(dim or 0, 16))
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        row_blocks = max(
            1,
            math.ceil(num_rows / rows_per_block),
            min(parallelism, num_rows // _MIN_BLOCK_ROWS),
        )
        return cls(rows, max(1, math.ceil(num_anchors / rows_per_block)), row_blocks)

    def search(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return each tile's top ``k`` rows per anchor and band (``lowest`` to ``highest``)."""
        tiled_anchors = anchors.selectExpr(
            f"int(pmod(xxhash64(anchor_id), {self.anchor_blocks})) AS anchor_block",
            f"explode(sequence(0, {self.row_blocks - 1})) AS row_block",
            *["anchor_id", "label", "vector", "lowest", "highest"],
        )
        # Both sides derive from the same DataFrame, so alias one side to avoid ambiguous columns.
        tiled_rows = self.rows.selectExpr(
            f"explode(sequence(0, {self.anchor_blocks - 1})) AS anchor_block",
            f"int(pmod(xxhash64(vec_id), {self.row_blocks})) AS row_block",
            *(f"{name} AS {name}" for name in ("vec_id", "label", "vector")),
        )
        return map_cogroups(
            tiled_anchors,
            tiled_rows,
            _TILE_KEYS,
            _CANDIDATE_SCHEMA,
            lambda *tile: _search_tile(*tile, same_label, k),
        )


def _top_k_per_band(candidates: DataFrame, k: int) -> DataFrame:
    """Rank and keep the top ``k`` rows per anchor and band. Tasks shuffle only their local top k."""
    rank_expr = (
        "row_number() OVER (PARTITION BY anchor_id, band ORDER BY score DESC, vec_id)"
    )
    return candidates.selectExpr("*", f"{rank_expr} AS rank").where(f"rank <= {k}")


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    """Drop invalid rows, hash labels, quantize vectors to integers and deduplicate by id."""
    scaled_expr = f"{float(scale)!r}D * double(x)"
    # Null, NaN and infinity all fail this comparison.
    squared_norm_expr = (
        f"aggregate(embedding, 0D, (sum, x) -> sum + pow(abs({scaled_expr}) + 1, 2))"
    )
    valid_embeddings = embeddings.dropna(subset=["vec_id", "label"]).where(
        f"{squared_norm_expr} < {SCORE_LIMIT // 2}"
    )
    quantized = valid_embeddings.select(
        col("vec_id").cast("long"),
        xxhash64("label").alias("label"),
        expr(f"transform(embedding, x -> floor({scaled_expr}))").alias("vector"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    return materialize(
        keep_first(quantized, ["vec_id"], "vector, label, is_anchor"), "vectors"
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: float = 256,
    block_components: int = 1 << 21,
) -> DataFrame:
    """Build training triplets for the anchor rows from ``vec_id``, ``label`` and ``embedding``.

    Each component x is quantized to ``floor(scale * x)``, and a row's score is its integer inner
    product with the anchor. Rows are ranked by descending score, with ties broken by ascending id.
    An anchor's positives are the top rows with the same label, excluding itself. For each positive,
    the negatives are the top rows with a different label whose score is within ``band``, an
    inclusive range given as percentages of the positive's score.

    Returns ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``. Anchors with too few positives or negatives produce fewer rows, and
    empty input produces none. ``block_components`` is the approximate number of vector components
    per block and does not affect the result.

    A row is dropped if its id, label, vector or any component is null, if a component is not
    finite, or if its scores could overflow 64 bits. Shorter or empty vectors are zero-padded.
    For duplicate ids, the row with the smallest vector in sort order is kept. Other columns are
    ignored.
    """
    if positives < 1 or negatives < 1:
        raise ValueError("positives and negatives must be at least 1")
    tiling = _Tiling.of(
        _prepare_embeddings(embeddings, is_anchor, scale), block_components
    )
    anchors = tiling.rows.where("is_anchor").selectExpr(
        "vec_id AS anchor_id", "label", "vector"
    )

    unbounded_band = (
        f"array({-SCORE_LIMIT}) AS lowest",
        f"array({SCORE_LIMIT}) AS highest",
    )
    positive_candidates = tiling.search(
        anchors.selectExpr("*", *unbounded_band), True, positives + 1
    )
    top_positives = _top_k_per_band(
        positive_candidates.where("vec_id != anchor_id"), positives
    )
    positives_expr = "sort_array(collect_list(struct(rank, vec_id, score)))"
    positives_by_anchor = materialize(
        summarize(top_positives, ["anchor_id"], positives=positives_expr), "positives"
    )

    def build_bounds_expr(rounding_fn: str, percent: int) -> str:
        threshold_expr = f"CAST(score AS DECIMAL(20)) * {int(percent)} / 100"
        return f"transform(positives.score, score -> bigint({rounding_fn}({threshold_expr})))"

    anchors_with_bands = anchors.join(positives_by_anchor, "anchor_id").selectExpr(
        "*",
        f"{build_bounds_expr('ceil', band[0])} AS lowest",
        f"{build_bounds_expr('floor', band[1])} AS highest",
    )
    hard_negatives = _top_k_per_band(
        tiling.search(anchors_with_bands, False, negatives), negatives
    )
    return hard_negatives.join(positives_by_anchor, "anchor_id").selectExpr(
        "anchor_id",
        "positives[band].vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positives[band].score AS positive_score",
        "score AS negative_score",
    )
