"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute one sketch per text. Identical shingle sets collapse into one node, so exact duplicates add no further cost.
2. Assign nodes whose sketches match in a band to the same LSH bucket. Only nodes that share a bucket are compared.
3. Compare each node with its most frequent bucket head (the smallest node in a bucket). This connects nearly all of
   a near-duplicate group, however large, with one comparison per member.
4. Prune hot buckets. Boilerplate shared by many documents creates huge buckets of dissimilar texts. Shingle counts
   identify the members with too many unique shingles to match any other member, and those are removed.
5. Search buckets that still span multiple components in tiles of bounded size. An upper bound on similarity filters
   out most pairs with no false negatives, and each node emits its top candidates. Repeat with a growing candidate
   limit until no node's candidate list is truncated.

Every edge is verified against the two full shingle sets. The resulting components are the same as for an all-pairs
comparison within every bucket, but pairs that are already connected are never generated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    monotonically_increasing_id,
    xxhash64,
)

from orderlens.frames import skew_safe_join, count_by_key
from orderlens.llm import shingles
from orderlens.llm.batches import (
    add_columns,
    map_batches,
    sizes_to_offsets,
    slice_batches,
)
from orderlens.llm.relational import (
    broadcast_if_small,
    column,
    join_documents,
    unpack_row,
)
from orderlens.operators.components import connected_components
from orderlens.session import materialize

# Step 3 is only an optimization, so it skips nodes that share just one bucket with a head, as most are unrelated.
_MIN_VOTES = 2

# The candidate limit per node and tile in the first pass, and its growth factor for each subsequent pass.
_FIRST_ALLOWANCE, _ALLOWANCE_GROWTH = 1, 256

# For buckets wider than this many tiles, searching costs more than counting shingles to prune them.
_HOT_BUCKET_TILES = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose ``shingle_words``-word shingles have Jaccard similarity >= ``percent`` / 100.

    A pair with similarity s shares no bucket with probability (1 - s^band_size)^bands. With the defaults, that is one
    in two million at 0.8, and one in a billion from 0.84 up. A lower ``percent`` needs smaller bands. Each task
    compares about ``tile_nodes`` by ``tile_nodes`` nodes at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_size: int = 6
    tile_nodes: int = 512


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest key in the connected component, and the document with that key is kept. Texts
    that are null or have no words never match. Rows are matched on text alone, regardless of their keys, and
    duplicate input rows produce duplicate output rows. Null keys sort last.
    """
    labelled = _assign_duplicate_groups(docs, settings, key, text).withColumn(
        "component_id", coalesce("first.doc_id", "doc_id")
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest key, even if that row is duplicated.

    Rows with no words are always kept.
    """
    duplicates = materialize(
        _assign_duplicate_groups(docs, settings, key, text).filter("first IS NOT NULL")
    )
    singletons = join_documents(
        docs, duplicates.select("doc_id", "text_hash"), "left_anti", key, text
    )
    canonical = join_documents(
        docs, materialize(duplicates.select("first.*").distinct()), "inner", key, text
    )
    return unpack_row(singletons).union(
        unpack_row(canonical.dropDuplicates(["doc_id", "text_hash"]))
    )


def _assign_duplicate_groups(
    docs: DataFrame, settings: SimilarityConfig, key: str, text: str
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles`` and ``first`` for each row.

    ``first`` identifies the group's canonical row, and is null for rows with no duplicates.
    """
    texts = docs.select(column(key), column(text)).toDF("doc_id", "text")
    signatures = materialize(
        add_columns(
            texts.withColumn("text_hash", xxhash64("text")),
            "text",
            "n_shingles long, digest binary, buckets array<long>",
            partial(_compute_signatures, settings),
            keep=["doc_id", "text_hash"],
        )
    )
    distinct_sets = signatures.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    distinct_sets = distinct_sets.agg(
        expr("min(struct(doc_id IS NULL AS has_no_id, doc_id, text_hash)) AS first"),
        F.count("*").alias("rows"),
        first("buckets").alias("buckets"),
    )
    nodes = materialize(distinct_sets.withColumn("node", monotonically_increasing_id()))
    members = materialize(
        _shared_buckets(nodes.select("node", explode("buckets").alias("bucket")))
    )
    candidates = _materialize_candidates(texts, nodes, members, settings)
    roots = _components(
        _prune_hot_buckets(members, candidates, settings), candidates, settings
    )

    labelled = nodes.join(broadcast_if_small(roots), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    groups = (
        labelled.groupBy("root")
        .agg(F.min("first").alias("first"), F.sum("rows").alias("rows"))
        .filter("rows > 1")
    )
    canonical_by_digest = skew_safe_join(
        labelled.select("digest", "root"), groups, "root"
    )
    return signatures.join(canonical_by_digest, "digest", "left").select(
        "doc_id", "text_hash", "n_shingles", "first"
    )


def _shared_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node, along with each bucket's ``head`` and ``size``."""
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("head"), F.count("*").alias("size")
    )
    return skew_safe_join(members, bucket_stats.filter("size > 1"), "bucket")


def _materialize_candidates(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, settings: SimilarityConfig
) -> DataFrame:
    """Materialize nodes that share a bucket, with ``text``, ``parity`` map, ``buckets`` and ``favourite`` head."""
    head_counts = members.repartition("node").groupBy("node", "head").count()
    top_head = f"max_by(head, struct(count, -head)) FILTER (WHERE head != node AND count >= {_MIN_VOTES}) AS favourite"
    candidates = head_counts.groupBy("node").agg(expr(top_head)).join(nodes, "node")
    candidates = materialize(
        candidates.select("node", "favourite", "n_shingles", "first.*")
    )
    with_text = join_documents(texts, candidates, "inner", "doc_id", "text")
    deduped = with_text.select("node", "favourite", "n_shingles", "row.text").distinct()
    return materialize(
        add_columns(
            deduped,
            "text",
            "parity binary, buckets array<long>",
            partial(_summaries, settings),
        )
    )


def _prune_hot_buckets(
    members: DataFrame, suspects: DataFrame, settings: SimilarityConfig
) -> DataFrame:
    """Return ``bucket`` and ``node`` for all members except those that provably have no match in their hot bucket.

    ``own`` counts a node's unique shingles, which occur in no other node of any hot bucket. They never contribute to
    an intersection there, while the unique shingles of both nodes always contribute to the union.
    """
    is_hot = col("size") > _HOT_BUCKET_TILES * settings.tile_nodes
    hot_members = members.filter(is_hot)
    if hot_members.isEmpty():
        return members.select("bucket", "node")
    hot_nodes = suspects.join(
        broadcast_if_small(materialize(hot_members.select("node").distinct())), "node"
    )
    sets = add_columns(
        hot_nodes,
        "text",
        "shingles array<long>",
        partial(_shingle_lists, settings),
        keep=["node"],
    )
    by_shingle = sets.select("node", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    ).filter("holders = 1")
    sizes = (
        hot_nodes.select("node", "n_shingles")
        .join(count_by_key(unique, "node", name="own"), "node", "left")
        .fillna(0)
    )

    hot_members = materialize(hot_members.join(sizes, "node"))
    min_unique_counts = hot_members.groupBy("bucket").agg(F.min("own").alias("fewest"))
    can_match = (
        f"100 * (n_shingles - own) >= {settings.percent} * (n_shingles + fewest)"
    )
    retained = (
        skew_safe_join(hot_members, min_unique_counts, "bucket")
        .filter(can_match)
        .select("bucket", "node")
    )
    return materialize(members.filter(~is_hot).select("bucket", "node").union(retained))


def _components(
    members: DataFrame, suspects: DataFrame, settings: SimilarityConfig
) -> DataFrame:
    """Return the connected component ``root`` of each ``node`` that shares a bucket."""
    pairs = suspects.selectExpr(
        "node", "favourite AS partner", "node AS root", "favourite AS other_root"
    ).dropna()
    roots = _linked(
        suspects.selectExpr("node", "node AS root"), pairs, suspects, settings
    )
    for iteration in count():
        labelled = members.join(broadcast_if_small(roots), "node")
        buckets = materialize(_unresolved_buckets(labelled))
        if buckets.isEmpty():
            return roots
        unresolved = labelled.join(broadcast_if_small(buckets), "bucket")
        pairs = materialize(
            _generate_candidate_pairs(
                unresolved,
                suspects,
                _FIRST_ALLOWANCE * _ALLOWANCE_GROWTH**iteration,
                settings,
            )
        )
        roots = _linked(roots, pairs, suspects, settings)
        if pairs.filter("has_more").isEmpty():
            return roots


def _unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return buckets that span multiple components. ``outsiders`` counts the members outside the ``largest`` one."""
    buckets = members.groupBy("bucket", "root").count().groupBy("bucket")
    buckets = buckets.agg(
        expr("max_by(root, struct(count, root)) AS largest"),
        expr("sum(count) AS size"),
        expr("sum(count) - max(count) AS outsiders"),
    )
    return buckets.filter("outsiders > 0")


def _generate_candidate_pairs(
    members: DataFrame, suspects: DataFrame, allowance: int, settings: SimilarityConfig
) -> DataFrame:
    """Split each bucket's ``outsiders`` by ``size`` comparison matrix into tiles and return their candidate pairs."""
    row_tiles = "if(root = largest, array(), transform(sequence(0, n_columns - 1), j -> struct(own_row AS i, j AS j)))"
    column_tiles = (
        "transform(sequence(0, n_rows - 1), i -> struct(i AS i, own_column AS j))"
    )
    tile_members = (
        members.join(suspects.select("node", "n_shingles", "parity", "buckets"), "node")
        .withColumn("n_rows", ceil(col("outsiders") / settings.tile_nodes))
        .withColumn("n_columns", ceil(col("size") / settings.tile_nodes))
        .withColumn("own_row", expr("pmod(xxhash64(node), n_rows)"))
        .withColumn("own_column", expr("pmod(xxhash64(node), n_columns)"))
        .selectExpr("*", f"inline(array_distinct(concat({row_tiles}, {column_tiles})))")
    )
    role_flags = "root != largest AND i = own_row AS asks, j = own_column AS answers"
    earlier_buckets = (
        "slice(buckets, 1, int(array_position(buckets, bucket)) - 1) AS earlier_buckets"
    )
    entry = f"struct(node, root, n_shingles, parity, {role_flags}, {earlier_buckets})"
    tiles = (
        tile_members.groupBy("bucket", "i", "j")
        .agg(expr(f"collect_list({entry}) AS tile"))
        .select("tile")
    )
    schema = "node long, partner long, root long, other_root long, has_more boolean"
    pairs = map_batches(tiles, partial(_search_tiles, settings, allowance), schema)
    return pairs.groupBy("node", "partner", "root", "other_root").agg(
        bool_or("has_more").alias("has_more")
    )


def _linked(
    roots: DataFrame, pairs: DataFrame, suspects: DataFrame, settings: SimilarityConfig
) -> DataFrame:
    """Return ``roots`` with ``root`` merged into the smaller ``other_root`` wherever ``node`` matches ``partner``."""
    if pairs.isEmpty():
        return roots
    pairs = broadcast_if_small(pairs)
    texts = suspects.select("node", "text")
    partners = texts.toDF("partner", "other_text").join(pairs, "partner", "left_semi")
    text_pairs = (
        texts.join(pairs, "node")
        .join(partners, "partner")
        .select("text", "other_text", "root", "other_root")
    )
    edges = materialize(
        map_batches(
            text_pairs, partial(_verify_pairs, settings), "node long, root long"
        )
    )
    if edges.isEmpty():
        return roots
    merged = broadcast_if_small(
        connected_components(edges).filter("node != root").toDF("root", "merged")
    )
    return materialize(
        roots.join(merged, "root", "left").selectExpr(
            "node", "coalesce(merged, root) AS root"
        )
    )


def _compute_signatures(settings: SimilarityConfig, texts: pa.Array) -> list:
    sets = shingles.shingle_sets(texts, settings.shingle_words)
    digests = [xxhash.xxh3_128_digest(shingle_set.tobytes()) for shingle_set in sets]
    return [list(map(len, sets)), digests, _lsh_buckets(sets, settings)]


def _shingle_lists(settings: SimilarityConfig, texts: pa.Array) -> list:
    return [
        [
            shingle_set.view(np.int64)
            for shingle_set in shingles.shingle_sets(texts, settings.shingle_words)
        ]
    ]


def _summaries(settings: SimilarityConfig, texts: pa.Array) -> list:
    sets = shingles.shingle_sets(texts, settings.shingle_words)
    return [list(map(shingles.parity_map, sets)), _lsh_buckets(sets, settings)]


def _lsh_buckets(
    sets: list[np.ndarray], settings: SimilarityConfig
) -> list[np.ndarray]:
    return list(
        shingles.band_hashes(
            shingles.fast_sketches(sets, settings.bands * settings.band_size),
            settings.bands,
        )
    )


def _verify_pairs(
    settings: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        left, right = (
            shingles.shingle_sets(batch[side], settings.shingle_words)
            for side in ("text", "other_text")
        )
        intersection = np.array(list(map(shingles.overlap, left, right)))
        union = (
            np.array(
                [
                    len(left_set) + len(right_set)
                    for left_set, right_set in zip(left, right)
                ]
            )
            - intersection
        )
        edges = pa.record_batch({"node": batch["root"], "root": batch["other_root"]})
        yield edges.filter(100 * intersection >= settings.percent * union)


def _search_tiles(
    settings: SimilarityConfig, allowance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch["tile"].flatten()
        fields = {
            field.name: entries.field(field.name).to_numpy(zero_copy_only=False)
            for field in entries.type
        }
        for start, end in pairwise(
            sizes_to_offsets(batch["tile"].value_lengths().to_numpy()).tolist()
        ):
            tile = {name: values[start:end] for name, values in fields.items()}
            if len(pairs := _top_candidate_pairs(tile, allowance, settings.percent)):
                yield pairs


def _top_candidate_pairs(tile: dict, allowance: int, percent: int) -> pa.RecordBatch:
    """Return the top ``allowance`` candidate pairs for each query node in a tile.

    Nodes whose candidate list is not truncated emit a pair only in the first bucket the two nodes share.
    """
    queries = np.flatnonzero(tile["asks"])
    targets = np.flatnonzero(tile["answers"])
    upper_bound = _similarity_upper_bound(tile, queries, targets, percent)
    top_k = np.argsort(-upper_bound, axis=1)[:, :allowance]
    rows, ranks = np.nonzero(np.take_along_axis(upper_bound, top_k, axis=1))
    pairs = np.stack([queries[rows], targets[top_k[rows, ranks]]])
    has_more = np.count_nonzero(upper_bound, axis=1)[rows] > allowance
    in_earlier_bucket = np.array(
        [(left == right).any() for left, right in zip(*tile["earlier_buckets"][pairs])],
        bool,
    )
    pairs, has_more = (
        pairs[:, has_more | ~in_earlier_bucket],
        has_more[has_more | ~in_earlier_bucket],
    )
    (node, partner), (other_root, root) = tile["node"][pairs], np.sort(
        tile["root"][pairs], axis=0
    )
    return pa.record_batch(
        dict(
            node=node,
            partner=partner,
            root=root,
            other_root=other_root,
            has_more=has_more,
        )
    )


def _similarity_upper_bound(
    tile: dict, queries: np.ndarray, targets: np.ndarray, percent: int
) -> np.ndarray:
    """Return each pair's Jaccard upper bound, or 0 if it is below the threshold or the pair is already connected."""
    sizes = tile["n_shingles"]
    parity_maps = tile["parity"]
    total = sizes[queries, None] + sizes[targets]
    min_distance = np.abs(sizes[queries, None] - sizes[targets])
    is_candidate = tile["root"][queries, None] != tile["root"][targets]
    is_candidate &= 100 * (total - min_distance) >= percent * (total + min_distance)

    map_sizes = np.array(list(map(len, parity_maps)))
    fold_size = np.minimum(map_sizes[queries, None], map_sizes[targets]) * is_candidate
    for size in set(map_sizes.tolist()):
        rows, columns = np.flatnonzero((fold_size == size).any(axis=1)), np.flatnonzero(
            (fold_size == size).any(axis=0)
        )
        if len(rows):
            target_maps = shingles.fold_parity_maps(parity_maps[targets[columns]], size)
            hamming = [
                np.bitwise_count(target_maps ^ query_map).sum(axis=1)
                for query_map in shingles.fold_parity_maps(
                    parity_maps[queries[rows]], size
                )
            ]
            grid = np.ix_(rows, columns)
            min_distance[grid] = np.maximum(
                min_distance[grid], np.array(hamming, np.int64)
            )
    is_candidate &= 100 * (total - min_distance) >= percent * (total + min_distance)
    return is_candidate * (total - min_distance) / (total + min_distance)
