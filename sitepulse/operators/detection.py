"""Tiled object detection on site photos: tile layout, box clean-up, per-image counts and batch scoring.

Only box rows shuffle. Suppression works per (image, class): groups of bounded size are folded inside one task,
and larger groups are resolved by rounds over the graph of overlapping box pairs, so no image, however many boxes
it holds, is gathered into one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.operators.imagery import CLASSES
from sitepulse.session import checkpoint_root, materialised

# Run parameters of tiled detection.
TILE_SIZE = 1024
TILE_OVERLAP = 128
CONFIDENCE = 0.25
IOU_LIMIT = 0.45

TILED_DATASETS = ["earth_tiled", "retail_tiled", "city_tiled"]


def axis_starts(extent: Column, size: int, overlap: int) -> Column:
    """Tile origins along one axis: i * stride, a short last tile moved back to max(0, extent - size)."""
    stride = size - overlap
    n = F.greatest(F.floor((extent - F.lit(overlap)).cast("double") / F.lit(stride)) + 1, F.lit(1)).cast("int")
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.when(i * stride + size > extent, F.greatest(F.lit(0), extent - size)).otherwise(i * stride),
    )


def tile_grid(images: DataFrame, size: int = TILE_SIZE, overlap: int = TILE_OVERLAP) -> DataFrame:
    """One row per tile (row over height, column over width) with origin, size and a repeat flag.

    A tile repeats when an earlier tile of the image (smaller row, or same row and smaller column) has the same
    origin; because rows fix y and columns fix x, that is a repeated y origin or a repeated x origin. The grid is
    generated per image by one ``explode``, with no join.
    """
    g = images.select(
        "image_id",
        "width",
        "height",
        axis_starts(F.col("height"), size, overlap).alias("_ys"),
        axis_starts(F.col("width"), size, overlap).alias("_xs"),
    )
    nr, nc = F.size("_ys"), F.size("_xs")
    g = g.withColumn("_k", F.explode(F.sequence(F.lit(0), nr * nc - 1)))
    r = (F.col("_k") / nc).cast("int")
    c = F.pmod(F.col("_k"), nc)
    g = g.withColumns({"tile_row": r, "tile_col": c})
    y = F.element_at("_ys", F.col("tile_row") + 1)
    x = F.element_at("_xs", F.col("tile_col") + 1)
    ydup = F.array_position("_ys", y) < F.col("tile_row") + 1
    xdup = F.array_position("_xs", x) < F.col("tile_col") + 1
    return g.select(
        "image_id",
        F.col("tile_row").cast("int").alias("tile_row"),
        F.col("tile_col").cast("int").alias("tile_col"),
        x.alias("x"),
        y.alias("y"),
        F.least(F.lit(size), F.col("width") - x).alias("width"),
        F.least(F.lit(size), F.col("height") - y).alias("height"),
        (ydup | xdup).alias("repeated"),
    )


def tile_counts(images: DataFrame, size: int = TILE_SIZE, overlap: int = TILE_OVERLAP) -> DataFrame:
    """Number of grid tiles per image (repeats included), from the axis counts alone."""
    return images.select(
        "image_id",
        (F.size(axis_starts(F.col("height"), size, overlap)) * F.size(axis_starts(F.col("width"), size, overlap)))
        .cast("int")
        .alias("tiles"),
    )


def iou(a: Column, b: Column) -> Column:
    """Intersection over union of two boxes given as structs with x1, y1, x2, y2; touching boxes give 0.

    NULL where a corner is missing or not a number: such a box overlaps nothing.
    """
    iw = F.greatest(F.lit(0.0), F.least(a["x2"], b["x2"]) - F.greatest(a["x1"], b["x1"]))
    ih = F.greatest(F.lit(0.0), F.least(a["y2"], b["y2"]) - F.greatest(a["y1"], b["y1"]))
    inter = iw * ih
    area_a = (a["x2"] - a["x1"]) * (a["y2"] - a["y1"])
    area_b = (b["x2"] - b["x1"]) * (b["y2"] - b["y1"])
    return F.nanvl(F.try_divide(inter, area_a + area_b - inter), F.lit(None).cast("double"))


BOX_COLUMNS = ["det_id", "image_id", "class_name", "confidence", "x1", "y1", "x2", "y2"]


# Groups up to this many boxes are suppressed by an ordered fold inside one task; larger ones by graph rounds.
FOLD_GROUP_ROWS = 4096
# Large groups are suppressed in blocks of falling confidence, the first of about this many boxes, each twice the last.
FIRST_BLOCK_ROWS = 1024
BLOCK_SAMPLE = 1024  # boxes per large group from which the limits of its blocks are taken
# Side (pixels) of the smallest grid cells for finding overlapping box pairs; each level doubles it.
PAIR_CELL = 64.0


def _fold_suppress(cut: DataFrame, rest: list[str], iou_limit: float, group: list[str]) -> DataFrame:
    """Exact greedy suppression of each (bounded) group by folding its ordered boxes with ``aggregate``."""
    item = F.struct(
        (-F.col("confidence")).alias("neg_conf"),
        F.col("det_id"),
        F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"),
        F.col("confidence"),
        *[F.col(c) for c in rest],
    )
    grouped = cut.groupBy(*group).agg(F.array_sort(F.collect_list(item)).alias("_boxes"))
    empty = F.filter(F.col("_boxes"), lambda b: F.lit(False))
    kept = F.aggregate(
        F.col("_boxes"),
        empty,
        lambda acc, b: F.when(F.exists(acc, lambda k: iou(k, b) > iou_limit), acc).otherwise(
            F.concat(acc, F.array(b))
        ),
    )
    return grouped.select(*group, F.explode(kept).alias("_b")).select(*group, "_b.*").drop("neg_conf")


def _grid_cells(nodes: DataFrame) -> DataFrame:
    """One row per cell of grid level ``_level`` that a box touches."""
    side = F.lit(PAIR_CELL) * F.pow(F.lit(2.0), F.col("_level"))
    touched = lambda lo, hi: F.explode(F.sequence(F.floor(F.col(lo) / side), F.floor(F.col(hi) / side)))
    return nodes.withColumn("_cx", touched("x1", "x2")).withColumn("_cy", touched("y1", "y2"))


def _cells_and_reach(nodes: DataFrame, iou_limit: float, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The cells of the boxes' own grid levels (b_key, b), and those of the levels where larger boxes wait (a_key, a).

    Every box has a grid level whose cells are at least as large as itself, so it touches four cells at most. Boxes whose
    IoU exceeds the limit differ little in size; the smaller one therefore also enters the next few levels, and meets the
    larger one there. Boxes without an area or without finite corners overlap nothing and enter no cell.
    """
    corners = [F.col(c) for c in ("x1", "y1", "x2", "y2")]
    width, height = corners[2] - corners[0], corners[3] - corners[1]
    finite = reduce(and_, [F.abs(c) < F.lit(float("inf")) for c in corners])
    sized = nodes.where(finite & (width > 0) & (height > 0)).withColumn(
        "_level", F.greatest(F.ceil(F.log2(F.greatest(width, height) / PAIR_CELL)), F.lit(0)).cast("int")
    )
    # Above the limit, the larger side of one box is at most 1 / limit times that of the other.
    steps = math.ceil(math.log2(1 / max(iou_limit, 2.0**-60))) + 1
    box = F.struct("x1", "y1", "x2", "y2")
    own = _grid_cells(sized).select(*columns, F.col("_key").alias("b_key"), box.alias("b"))
    levels = F.explode(F.sequence(F.col("_level"), F.col("_level") + steps))
    reach = _grid_cells(sized.withColumn("_own", F.col("_level")).withColumn("_level", levels))
    return own, reach.select(*columns, "_own", F.col("_key").alias("a_key"), box.alias("a"))


def _overlapping(reach: DataFrame, own: DataFrame, iou_limit: float, columns: list[str]) -> DataFrame:
    """Pairs with IoU above the limit, each only in the cell that holds the top-left corner of its intersection."""
    side = F.lit(PAIR_CELL) * F.pow(F.lit(2.0), F.col("_level"))
    return reach.join(own, columns).where(
        (F.col("_cx") == F.floor(F.greatest(F.col("a.x1"), F.col("b.x1")) / side))
        & (F.col("_cy") == F.floor(F.greatest(F.col("a.y1"), F.col("b.y1")) / side))
        & (iou(F.col("a"), F.col("b")) > iou_limit)
    )


def overlap_edges(nodes: DataFrame, iou_limit: float, group: list[str]) -> DataFrame:
    """Directed pairs (hi, lo) of one group with IoU above the limit, hi ahead of lo in suppression order."""
    columns = [*group, "_level", "_cx", "_cy"]
    own, reach = _cells_and_reach(nodes, iou_limit, columns)
    j = _overlapping(reach, own, iou_limit, columns).where(
        (F.col("_own") < F.col("_level")) | (F.col("a_key") < F.col("b_key"))
    )
    node = lambda key: F.struct(*group, key.alias("_key"))
    return j.select(
        node(F.least("a_key", "b_key")).alias("hi"), node(F.greatest("a_key", "b_key")).alias("lo")
    )


def overlapped_by(kept: DataFrame, rest: DataFrame, iou_limit: float, group: list[str]) -> DataFrame:
    """(id) of the boxes of ``rest`` whose IoU with a box of ``kept`` is above the limit."""
    columns = [*group, "_level", "_cx", "_cy"]
    kept_own, kept_reach = _cells_and_reach(kept, iou_limit, columns)
    rest_own, rest_reach = _cells_and_reach(rest, iou_limit, columns)
    larger = _overlapping(kept_reach, rest_own, iou_limit, columns).select(*group, F.col("b_key").alias("_key"))
    smaller = _overlapping(rest_reach, kept_own, iou_limit, columns).select(*group, F.col("a_key").alias("_key"))
    return larger.union(smaller).select(F.struct(*group, "_key").alias("id")).distinct()


def _confidence_blocks(nodes: DataFrame, group: list[str], block_rows: int) -> DataFrame:
    """``nodes`` with ``_block``: 0 for about the first ``block_rows`` boxes of a group, then blocks of doubling size.

    The limits are boxes of a bounded random sample per group, so no task has to order a whole group.
    """
    slot = F.pmod(F.xxhash64("_key"), F.lit(BLOCK_SAMPLE))
    sample = nodes.groupBy(*group, slot.alias("_slot")).agg(
        F.min_by("_key", F.xxhash64(F.lit(1), "_key")).alias("_limit"), F.count(F.lit(1)).alias("_n")
    )
    sample = sample.groupBy(*group).agg(F.array_sort(F.collect_list("_limit")).alias("_sample"), F.sum("_n").alias("_n"))
    first = F.greatest(F.lit(1.0), F.size("_sample") * F.lit(float(block_rows)) / F.col("_n"))
    doublings = F.sequence(F.lit(0), F.lit(BLOCK_SAMPLE.bit_length()))
    places = F.transform(doublings, lambda i: F.floor(first * F.pow(F.lit(2.0), i)).cast("int"))
    places = F.filter(places, lambda place: place < F.size("_sample"))
    limits = sample.select(*group, F.transform(places, lambda place: F.get("_sample", place)).alias("_limits"))
    block = F.size(F.filter("_limits", lambda limit: limit <= F.col("_key")))
    return nodes.join(limits, group).withColumn("_block", block).drop("_limits")


def _suppressed(nodes: DataFrame, iou_limit: float, group: list[str]) -> list[DataFrame]:
    """Frames of the (id) that greedy suppression removes among ``nodes``.

    A box is kept exactly when no kept box ahead of it overlaps it above the limit. Over the graph of overlapping pairs
    this resolves in rounds: boxes with no remaining overlapping box ahead of them are kept, every box they overlap is
    suppressed, and edges touching suppressed boxes are dropped. Each round is a few joins over the remaining edges, with
    a reliable checkpoint in between, and the number of rounds is the longest chain of boxes that would each suppress the
    next.
    """
    edges = overlap_edges(nodes, iou_limit, group).checkpoint(eager=True)
    suppressed = []
    while not edges.isEmpty():
        his = edges.select(F.col("hi").alias("id")).distinct()
        los = edges.select(F.col("lo").alias("id")).distinct()
        roots = his.join(los, "id", "left_anti")
        gone = (
            edges.join(roots.withColumnRenamed("id", "hi"), "hi", "left_semi")
            .select(F.col("lo").alias("id"))
            .distinct()
            .checkpoint(eager=True)
        )
        suppressed.append(gone)
        edges = (
            edges.join(roots.withColumnRenamed("id", "hi"), "hi", "left_anti")
            .join(gone.withColumnRenamed("id", "hi"), "hi", "left_anti")
            .join(gone.withColumnRenamed("id", "lo"), "lo", "left_anti")
            .checkpoint(eager=True)
        )
    return suppressed


def _graph_suppress(
    cut: DataFrame, rest: list[str], iou_limit: float, group: list[str], block_rows: int = FIRST_BLOCK_ROWS
) -> DataFrame:
    """Exact greedy suppression of large groups without gathering a group in one task.

    Blocks of falling confidence are settled one after the other. The boxes that a block keeps first remove what they
    overlap from all later blocks, so boxes stacked on one place are gone before they could form pairs among themselves.
    Identical rows are counted once: a copy of a box with positive area is suppressed by its kept twin, while copies whose
    self-IoU is not above the limit share their twin's fate.
    """
    checkpoint_root(cut.sparkSession)
    box_cols = ["det_id", "x1", "y1", "x2", "y2", "confidence", *rest]
    nodes = (
        cut.groupBy(*group, *box_cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_key", F.struct((-F.col("confidence")).alias("neg_conf"), *box_cols))
        .checkpoint(eager=True)
    )
    left = _confidence_blocks(nodes, group, block_rows).withColumn("id", F.struct(*group, "_key")).checkpoint(eager=True)
    kept = []
    while (block := left.agg(F.min("_block")).first()[0]) is not None:
        now = left.where(F.col("_block") == block)
        suppressed = _suppressed(now, iou_limit, group)
        if suppressed:
            now = now.join(reduce(DataFrame.unionByName, suppressed), "id", "left_anti").checkpoint(eager=True)
        kept.append(now)
        later = left.where(F.col("_block") > block)
        left = later.join(overlapped_by(now, later, iou_limit, group), "id", "left_anti").checkpoint(eager=True)
    settled = reduce(DataFrame.unionByName, kept) if kept else left
    self_iou = iou(F.struct("x1", "y1", "x2", "y2"), F.struct("x1", "y1", "x2", "y2"))
    copies = F.when(self_iou > iou_limit, F.lit(1)).otherwise(F.col("_copies"))
    return settled.withColumn("_rep", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select(
        *group, *box_cols
    )


def suppress_duplicates(
    boxes: DataFrame,
    confidence: float = CONFIDENCE,
    iou_limit: float = IOU_LIMIT,
    group: tuple = ("image_id", "class_name"),
    fold_rows: int = FOLD_GROUP_ROWS,
    block_rows: int = FIRST_BLOCK_ROWS,
) -> DataFrame:
    """Greedy non-maximum suppression per image and class, after the confidence cut.

    Boxes are taken by falling confidence (ties by smaller det_id); a box is kept unless its IoU with a box
    already kept exceeds ``iou_limit``. A suppressed box suppresses nothing, and neither does one without finite corners,
    which is always kept. Groups of at most ``fold_rows`` boxes are folded in one task each; larger groups (one image may
    hold any share of all boxes) are settled in blocks of falling confidence, the first of about ``block_rows`` boxes, which
    gives the same answer.
    """
    group = list(group)
    cut = boxes.where(F.col("confidence") >= confidence)
    rest = [c for c in boxes.columns if c not in {"det_id", "x1", "y1", "x2", "y2", "confidence", *group}]
    sizes = cut.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    large = materialised(sizes.where(F.col("_n") > fold_rows).select(*group), "large-groups")
    if large.isEmpty():
        return _fold_suppress(cut, rest, iou_limit, group)
    small = _fold_suppress(cut.join(large, group, "left_anti"), rest, iou_limit, group)
    big = _graph_suppress(cut.join(large, group, "left_semi"), rest, iou_limit, group, block_rows)
    return small.unionByName(big)


def image_counts(kept: DataFrame, images: DataFrame) -> DataFrame:
    """Per image (empty ones included): kept total, class -> count map and confidences in falling order."""
    per_class = kept.groupBy("image_id", "class_name").agg(F.count(F.lit(1)).alias("n"))
    maps = per_class.groupBy("image_id").agg(
        F.map_from_entries(F.collect_list(F.struct("class_name", "n"))).alias("class_counts"),
        F.sum("n").alias("total"),
    )
    confs = kept.groupBy("image_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct((-F.col("confidence")).alias("k"), F.col("det_id"), "confidence"))),
            lambda s: s["confidence"],
        ).alias("confidences")
    )
    empty_map = F.create_map().cast(T.MapType(T.StringType(), T.LongType()))
    empty_arr = F.array().cast(T.ArrayType(T.DoubleType()))
    return (
        images.join(maps, "image_id", "left")
        .join(confs, "image_id", "left")
        .select(
            "image_id",
            F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
            F.coalesce(F.col("class_counts"), empty_map).alias("class_counts"),
            F.coalesce(F.col("confidences"), empty_arr).alias("confidences"),
        )
    )


def raw_detection_stats(boxes: DataFrame, images: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Per image of ``images`` (empty ones kept): boxes above the cut in total and per class, mean confidence."""
    cls = F.replace(F.col("class_name"), F.lit("-"), F.lit("_"))
    agg = (
        boxes.where(F.col("confidence") >= confidence)
        .groupBy("image_id")
        .agg(
            F.count(F.lit(1)).alias("total"),
            *[F.count_if(cls == c).alias(c) for c in CLASSES],
            F.avg("confidence").alias("mean_confidence"),
        )
    )
    return images.select("image_id", "location", "year").join(agg, "image_id", "left").select(
        "image_id",
        "location",
        "year",
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in CLASSES],
        "mean_confidence",
    )


# ---------------------------------------------------------------------------------------------------------------
# Batch inference over tiles

SCORED_BOX_SCHEMA = (
    "image_id string, tile_row int, tile_col int, class_id int, class_name string, confidence double, "
    "x1 double, y1 double, x2 double, y2 double"
)

SCORED_BOXES = pa.schema(
    [(name, {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}[kind])
     for name, kind in (field.split() for field in SCORED_BOX_SCHEMA.split(", "))]
)

Detector = Callable[[np.ndarray], list[tuple[int, float, float, float, float, float]]]

TILE = ["image_id", "tile_row", "tile_col", "x0", "y0"]
TILE_FRAGMENTS = "image_id string, tile_row int, tile_col int, x0 int, y0 int, y binary, x binary, gray binary"


def packed_tiles(tile_pixels: DataFrame) -> DataFrame:
    """One row per tile with its pixels as binary ``fragments``, from one row per pixel and tile (see ``pixels_by_tile``).

    Every task packs the pixels that it reads, so the shuffle moves a few binary rows per tile instead of its pixels. A row
    is bounded by the tile size.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (*key, *[own[c].to_numpy("<i4").tobytes() for c in ("y", "x", "gray")])
                for key, own in batch.groupby(TILE, sort=False)
            ]
            if rows:
                yield pd.DataFrame(rows, columns=[*TILE, "y", "x", "gray"])

    fragments = tile_pixels.select(*TILE, "y", "x", "gray").mapInPandas(pack, TILE_FRAGMENTS)
    return fragments.groupBy(*TILE).agg(F.collect_list(F.struct("y", "x", "gray")).alias("fragments"))


def tile_array(fragments: list[dict], x0: int, y0: int) -> np.ndarray:
    """The tile as a 2-D array; pixels that no fragment holds are 0."""
    y, x, gray = (np.concatenate([np.frombuffer(f[c], "<i4") for f in fragments]) for c in ("y", "x", "gray"))
    tile = np.zeros((y.max() - y0 + 1, x.max() - x0 + 1))
    tile[y - y0, x - x0] = gray
    return tile


def score_tiles(
    tiles: DataFrame,
    detector_factory: Callable[[], Detector],
    class_names: list[str],
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Run a detector over every row of ``packed_tiles`` and return boxes in image coordinates above ``confidence``.

    The detector is built once per task and called with each tile as a 2-D array; it returns
    (class_id, confidence, x1, y1, x2, y2) in tile coordinates.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detector = detector_factory()
        for batch in batches:
            boxes = []
            for tile in batch.to_pylist():
                x0, y0 = tile["x0"], tile["y0"]
                for class_id, found, x1, y1, x2, y2 in detector(tile_array(tile["fragments"], x0, y0)):
                    if found >= confidence:
                        place = dict(x1=float(x1 + x0), y1=float(y1 + y0), x2=float(x2 + x0), y2=float(y2 + y0))
                        kind = dict(class_id=int(class_id), class_name=class_names[int(class_id)], confidence=float(found))
                        boxes.append({c: tile[c] for c in TILE[:3]} | kind | place)
            yield pa.RecordBatch.from_pylist(boxes, SCORED_BOXES)

    return tiles.mapInArrow(run, SCORED_BOX_SCHEMA)


def bright_spot_detector(threshold: float = 200.0, min_pixels: int = 2) -> Detector:
    """A simple detector for tests and examples: boxes around 8-connected pixels brighter than ``threshold``.

    Confidence is the mean brightness of the region over 255. Real deployments pass a trained model instead.
    """

    def detect(tile: np.ndarray):
        mask = tile > threshold
        seen = np.zeros_like(mask, dtype=bool)
        out = []
        h, w = mask.shape
        for sy, sx in zip(*np.nonzero(mask)):
            if seen[sy, sx]:
                continue
            stack = [(sy, sx)]
            seen[sy, sx] = True
            pts = []
            while stack:
                cy, cx = stack.pop()
                pts.append((cy, cx))
                for dy in (-1, 0, 1):
                    for dx in (-1, 0, 1):
                        ny, nx = cy + dy, cx + dx
                        if 0 <= ny < h and 0 <= nx < w and mask[ny, nx] and not seen[ny, nx]:
                            seen[ny, nx] = True
                            stack.append((ny, nx))
            if len(pts) >= min_pixels:
                ys = [p[0] for p in pts]
                xs = [p[1] for p in pts]
                conf = float(np.mean([tile[p] for p in pts]) / 255.0)
                out.append((0, min(conf, 1.0), min(xs), min(ys), max(xs) + 1, max(ys) + 1))
        return out

    return detect


def pixels_by_tile(
    pixels: DataFrame, images: DataFrame, size: int = TILE_SIZE, overlap: int = TILE_OVERLAP, broadcast_rows: int = 100_000
) -> DataFrame:
    """Attach each pixel to every distinct tile that holds it (repeated tiles are skipped).

    The per-image axis origins are joined to the pixels (broadcast when the image table is small enough), and
    each pixel finds its tiles among the few origins of its axes, so no pixel is paired with unrelated tiles.
    """
    axes = images.select(
        "image_id",
        F.col("width").alias("_w"),
        F.col("height").alias("_h"),
        axis_starts(F.col("height"), size, overlap).alias("_ys"),
        axis_starts(F.col("width"), size, overlap).alias("_xs"),
    )
    n_images = axes.count()
    p = pixels.join(F.broadcast(axes) if n_images <= broadcast_rows else axes, "image_id")

    def holding(starts: str, extent: str, coord: str) -> Column:
        idx = F.sequence(F.lit(0), F.size(starts) - 1)
        return F.filter(
            idx,
            lambda i: (F.array_position(starts, F.element_at(starts, i + 1)) == i + 1)
            & (F.element_at(starts, i + 1) <= F.col(coord))
            & (F.col(coord) < F.element_at(starts, i + 1) + F.least(F.lit(size), F.col(extent) - F.element_at(starts, i + 1))),
        )

    p = p.withColumn("tile_row", F.explode(holding("_ys", "_h", "y"))).withColumn(
        "tile_col", F.explode(holding("_xs", "_w", "x"))
    )
    return p.select(
        "image_id",
        F.col("tile_row").cast("int").alias("tile_row"),
        F.col("tile_col").cast("int").alias("tile_col"),
        F.element_at("_xs", F.col("tile_col") + 1).alias("x0"),
        F.element_at("_ys", F.col("tile_row") + 1).alias("y0"),
        "y",
        "x",
        "gray",
    )
