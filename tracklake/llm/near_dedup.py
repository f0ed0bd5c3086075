"""Cluster near-duplicates with banded min-max hashing (LSH), verifying edges on full shingle sets.

Documents with identical shingle sets become one *node*. Buckets are never self-joined:

1. Each member is compared with the bucket's *pivot*, its most central member. This resolves a
   cluster of close copies of any size in linear time.
2. Bucket members not yet known to be connected are compared in tiles of bounded size. Compact
   bitmaps prefilter the members that could still match. Only those are joined to their full
   shingle sets, and each tile emits at most a spanning forest.

The resulting clusters are identical to those from an all-pairs comparison within every bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from tracklake.llm import fuse, minhash
from tracklake.llm.arrays import make_text_udf, to_struct
from tracklake.llm.components import connected_components
from tracklake.llm.documents import filter_by_row_keys, select_keyed_texts
from tracklake.llm.membership import ShardedFilter, shard_count
from tracklake.llm.minhash import SimilarityConfig
from tracklake.operators.frames import derive, union_by_name, summarise
from tracklake.operators.joins import skew_safe_join
from tracklake.operators.ranking import first_per_key
from tracklake.scratch import Workspace, materialise

# A block holds about this many shingles or this many members, whichever is reached first.
BLOCK_SHINGLES = 2 << 20
BLOCK_MEMBERS = 1024


def _decode_shingles(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, np.uint64)


def _compute_signatures(rule: SimilarityConfig, texts: pa.Array) -> pa.Array:
    sets = minhash.compute_shingle_sets(texts, rule.shingle_words)
    return to_struct(
        set_digest=[xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
        n_shingles=[len(shingles) for shingles in sets],
        buckets=minhash.compute_lsh_buckets(sets, rule),
    )


def _encode_shingles(rule: SimilarityConfig, texts: pa.Array) -> pa.Array:
    sets = minhash.compute_shingle_sets(texts, rule.shingle_words)
    return to_struct(
        shingles=[shingles.tobytes() for shingles in sets],
        bitmap=[minhash.parity_bitmap(shingles) for shingles in sets],
    )


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes with shared LSH ``buckets``; ``centrality`` is the total size of those buckets."""
    node_buckets = nodes.selectExpr("node", "explode(buckets) AS bucket")
    shared_buckets = summarise(node_buckets, ["bucket"], members="count(*)").filter(
        "members > 1"
    )
    candidates = summarise(
        skew_safe_join(node_buckets, shared_buckets, ["bucket"], "inner"),
        ["node"],
        buckets="collect_list(bucket)",
        centrality="sum(members)",
    )
    return candidates.join(nodes.select("node", "row_key", "n_shingles"), "node")


def _build_candidate_shingles(
    texts: DataFrame,
    candidates: DataFrame,
    rule: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Compute each candidate's ``shingles`` and ``bitmap``, prefiltering to reduce the shuffle."""
    n_shards = shard_count(texts.sparkSession, candidates.count())
    filter_shards = workspace.store(
        fuse.build_shards(candidates.select(xxhash64("row_key")), n_shards)
    )
    prefiltered = ShardedFilter(filter_shards, n_shards, fuse.contains).screen(
        derive(texts, probe="xxhash64(row_key)"), "probe"
    )
    candidate_texts = prefiltered.dropDuplicates(["row_key"]).join(
        candidates, "row_key"
    )
    shingles_udf = make_text_udf(
        lambda: partial(_encode_shingles, rule), "shingles binary, bitmap binary"
    )
    return candidate_texts.select("node", shingles_udf("text").alias("set")).select(
        "node", "set.*"
    )


def _with_pivots(candidates: DataFrame) -> DataFrame:
    """Return one row per bucket and non-pivot member, with the bucket's ``pivot``."""
    members = candidates.selectExpr(
        "node", "n_shingles", "centrality", "explode(buckets) AS bucket"
    )
    pivots = summarise(
        members, ["bucket"], best="max(struct(centrality, node))"
    ).selectExpr("bucket", "best.node AS pivot", "best.centrality AS pivot_centrality")
    return skew_safe_join(
        members.drop("centrality"), pivots, ["bucket"], "inner"
    ).filter("node != pivot")


def _find_pivot_links(
    members: DataFrame, sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    threshold = rule.ratio

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = (
            (_decode_shingles(a.as_py()), _decode_shingles(b.as_py()))
            for a, b in zip(left, right)
        )
        return pa.array(
            [minhash.meets_jaccard_threshold(*pair, threshold) for pair in pairs],
            pa.bool_(),
        )

    pairs = (
        members.select("node", "pivot", "pivot_centrality")
        .distinct()
        .join(sets, "node")
    )
    pivot_sets = sets.selectExpr("node AS pivot", "shingles AS pivot_shingles")
    shingle_pairs = skew_safe_join(pairs, pivot_sets, ["pivot"], "inner")
    return shingle_pairs.filter(is_similar("shingles", "pivot_shingles")).select(
        "node", "pivot", "pivot_centrality"
    )


def _assign_tiles(members: DataFrame, pivot_links: DataFrame) -> DataFrame:
    """Assign nodes to tiles so that bucket members with a different ``label`` share a ``tile``.

    Members with the same label are already connected. Those with the label that has the bucket's
    largest load form its core, and core blocks do not need to be compared with each other.
    """
    labels = summarise(
        pivot_links, ["node"], label="max(struct(pivot_centrality, pivot)).pivot"
    )
    labelled = members.join(labels, "node", "left").selectExpr(
        "bucket", "node", "n_shingles", "coalesce(label, node) AS label"
    )
    load_expr = f"sum(greatest(n_shingles, {BLOCK_SHINGLES // BLOCK_MEMBERS}))"
    buckets = summarise(
        summarise(labelled, ["bucket", "label"], load=load_expr),
        ["bucket"],
        core="max(struct(load, label))",
        load="sum(load)",
    )
    unresolved_buckets = buckets.filter("load > core.load").selectExpr(
        "bucket",
        "core.label AS core",
        f"ceil((load - core.load) / {BLOCK_SHINGLES}) AS loose_blocks",
        f"ceil(core.load / {BLOCK_SHINGLES}) AS core_blocks",
    )
    # Core blocks are numbered from -1 downwards, and the others from 0 upwards.
    block_pairs = derive(
        skew_safe_join(labelled, unresolved_buckets, ["bucket"], "inner"),
        block="IF(label = core, -1 - pmod(xxhash64(node), core_blocks), "
        "pmod(xxhash64(node), loose_blocks))",
        other="explode(sequence(IF(label = core, 0, -core_blocks), loose_blocks - 1))",
    )
    return block_pairs.filter("block != other").selectExpr(
        "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
        "node",
        "label",
        "n_shingles",
    )


def _tile_links(tiles: DataFrame, sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    threshold = rule.ratio

    def find_tile_pairs(tile: pa.Table, labels: np.ndarray):
        sizes = tile["n_shingles"].to_numpy()
        bitmaps = tile["bitmap"].to_pylist()
        return minhash.find_candidate_pairs(sizes, bitmaps, labels, threshold)

    def filter_candidates(tile: pa.Table) -> pa.Table:
        tile, is_candidate = tile.sort_by("n_shingles"), np.zeros(len(tile), bool)
        for i, candidate_indices in find_tile_pairs(tile, tile["label"].to_numpy()):
            is_candidate[i] = is_candidate[candidate_indices] = True
        return tile.filter(is_candidate)

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("n_shingles")
        endpoint_indices = []
        labels = tile["label"].to_numpy().copy()
        shingle_sets = list(map(_decode_shingles, tile["shingles"].to_pylist()))
        for i, candidate_indices in find_tile_pairs(tile, labels):
            for j in candidate_indices:
                disconnected = labels[i] != labels[j]
                if disconnected and minhash.meets_jaccard_threshold(
                    shingle_sets[i], shingle_sets[j], threshold
                ):
                    labels[labels == labels[j]] = labels[i]
                    endpoint_indices += [i, j]
        endpoints = tile["node"].to_numpy()[endpoint_indices]
        return pa.table({"source": endpoints[::2], "target": endpoints[1::2]})

    with_bitmaps = tiles.join(sets.select("node", "bitmap"), "node")
    candidates = with_bitmaps.groupBy("tile").applyInArrow(
        filter_candidates, with_bitmaps.schema.toNullable()
    )
    with_shingles = candidates.join(sets.select("node", "shingles"), "node")
    return with_shingles.groupBy("tile").applyInArrow(
        build_spanning_forest, "source bigint, target bigint"
    )


def _find_components(
    docs: DataFrame, rule: SimilarityConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the row signatures, and the nodes with their connected component ``label``."""
    texts = select_keyed_texts(docs)
    signature_udf = make_text_udf(
        lambda: partial(_compute_signatures, rule),
        "set_digest binary, n_shingles bigint, buckets array<bigint>",
    )
    signatures = texts.select("row_key", signature_udf("text").alias("signature"))
    signatures = workspace.store(signatures.select("row_key", "signature.*"))
    distinct_signatures = first_per_key(
        signatures.filter("n_shingles > 0"),
        ["set_digest"],
        ["row_key.doc_id IS NULL", "row_key"],
    )
    nodes = workspace.store(
        derive(distinct_signatures, node="monotonically_increasing_id()")
    )

    candidates = workspace.store(_find_candidates(nodes))
    sets = workspace.store(
        _build_candidate_shingles(texts, candidates, rule, workspace)
    )
    members = workspace.store(_with_pivots(candidates))
    pivot_links = workspace.store(_find_pivot_links(members, sets, rule))
    tile_links = _tile_links(_assign_tiles(members, pivot_links), sets, rule)
    links = union_by_name(
        [pivot_links.selectExpr("node AS source", "pivot AS target"), tile_links]
    )

    labelled = nodes.join(connected_components(links, workspace), "node", "left")
    return signatures, derive(labelled, label="coalesce(label, node)")


def _select_representatives(labelled: DataFrame) -> DataFrame:
    """Return the row key of the document to keep for each ``label``."""
    return summarise(
        labelled, ["label"], head="min(struct(row_key.doc_id IS NULL, row_key)).row_key"
    )


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the smallest id in the document's connected component, and the document with
    that id is ``kept``. Null ids sort last, and ties are broken by a hash of the text.

    Null texts and texts without words match nothing and are kept. Duplicate rows get the same
    result. Other columns are ignored, and empty input produces an empty result.
    """
    with Workspace(docs.sparkSession) as workspace:
        signatures, labelled = _find_components(docs, rule, workspace)
        representatives = skew_safe_join(
            labelled, _select_representatives(labelled), ["label"], "inner"
        ).select("set_digest", "head")
        rows = derive(
            skew_safe_join(signatures, representatives, ["set_digest"]),
            head="coalesce(head, row_key)",
        )
        result = rows.selectExpr(
            "row_key.doc_id",
            "n_shingles",
            "head.doc_id AS component_id",
            "row_key = head AS kept",
        )
        return materialise(result)


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, deduplicated and with all columns."""
    with Workspace(docs.sparkSession) as workspace:
        signatures, labelled = _find_components(docs, rule, workspace)
        representative_keys = _select_representatives(labelled).selectExpr(
            "head AS row_key"
        )
        empty_doc_keys = signatures.filter("n_shingles = 0").select("row_key")
        return filter_by_row_keys(
            docs, materialise(union_by_name([representative_keys, empty_doc_keys]))
        )
