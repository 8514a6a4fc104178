"""Near-duplicate document clustering using b-bit MinHash LSH with exact verification.

Candidates are narrowed in four stages to avoid enumerating all pairs in a large cluster:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Compare each document in a shared LSH bucket with a single pivot. This connects most of a
   duplicate cluster with one comparison per document.
3. Prune large buckets, which boilerplate can fill with unrelated documents. A document is removed
   if it shares too few shingles with other components to reach the similarity threshold.
4. Partition buckets that still span multiple components into bounded-size tiles, then screen
   cross-component pairs by signature and verify them on the full sets. No candidate is skipped, so
   the result is the same as verifying every pair in every bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    size,
    struct,
    xxhash64,
)

from fraudmart.llm.batches import lengths_to_offsets, ranges
from fraudmart.llm.expressions import unique_column_name
from fraudmart.llm.minhash import MinHash
from fraudmart.operators.graph import connected_components
from fraudmart.operators.joins import skew_join
from fraudmart.operators.ranking import top_per_key
from fraudmart.scratch import materialize

# Shingles per unit of tile_side, so that long documents use more of a tile's capacity.
_SHINGLES_PER_PLACE = 1000
_TILE_KEYS = ["bucket", "tile_row", "tile_column"]
_TILE_FIELDS = "bucket bigint, tile_row bigint, tile_column bigint"


def find_near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_side: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Null
    texts and texts without words match nothing; a text shorter than a shingle is a single shingle.
    Texts are never truncated. Rows are deduplicated by id, keeping the text with the lowest hash.
    Rows with a null id are dropped, and other columns are ignored. ``tile_side`` bounds per-task
    memory and does not affect the result.
    """
    texts = documents.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), "text"
    )
    sketched = texts.select(
        "doc_id", xxhash64("text").alias("hash"), minhash.sketch("text")
    )
    sketches = materialize(
        _deduplicate_by_id(
            sketched.toDF("doc_id", "hash", "sketch"), col("hash")
        ).select("doc_id", "sketch.*")
    )
    distinct_sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            *(first(name).alias(name) for name in ("n_shingles", "signature", "bands")),
        )
    )
    members = materialize(_find_shared_buckets(distinct_sets))
    candidates = materialize(_with_shingle_sets(distinct_sets, members, texts, minhash))

    pivot_groups = connected_components(_find_pivot_edges(members, candidates, minhash))
    cross_edges = _find_cross_component_edges(
        members, candidates, pivot_groups, minhash, tile_side
    )
    groups = connected_components(
        pivot_groups.toDF("node", "neighbour").unionByName(cross_edges)
    )

    component_by_digest = _with_component(distinct_sets, groups).select(
        "digest", "component"
    )
    return skew_join(sketches, component_by_digest, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component, doc_id) = doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one document per near-duplicate group, preserving all columns.

    Rows with a null id and documents without words are always kept.
    """
    drop_ids = (
        find_near_duplicate_groups(documents, minhash)
        .filter("NOT kept")
        .select("doc_id")
    )
    deduped = _deduplicate_by_id(
        documents.filter("doc_id IS NOT NULL"), xxhash64("text")
    )
    return documents.filter("doc_id IS NULL").unionByName(
        deduped.join(drop_ids, "doc_id", "anti")
    )


def _deduplicate_by_id(df: DataFrame, text_hash) -> DataFrame:
    rank_col = unique_column_name(df, "place")
    return top_per_key(df, ["doc_id"], [text_hash], 1, rank_col).drop(rank_col)


def _with_component(df: DataFrame, groups: DataFrame) -> DataFrame:
    joined = df.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _find_shared_buckets(distinct_sets: DataFrame) -> DataFrame:
    """Return members of multi-document buckets, with each bucket's smallest id as ``pivot``."""
    banded = distinct_sets.select("doc_id", explode("bands").alias("bucket"))
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    return skew_join(banded, shared_buckets, "bucket")


def _with_shingle_sets(
    distinct_sets: DataFrame, members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Add full shingle sets for bucket members only, as the sets are larger than the texts."""
    candidates = distinct_sets.drop("digest").join(
        members.select("doc_id").distinct(), "doc_id"
    )
    with_text = _deduplicate_by_id(
        skew_join(texts, candidates, "doc_id"), xxhash64("text")
    )
    return with_text.withColumn("shingles", minhash.shingle_set("text")).drop("text")


def _find_pivot_edges(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges from each member to the pivot it shares the most buckets with."""
    pairs = (
        members.filter("doc_id <> pivot")
        .groupBy("doc_id", "pivot")
        .count()
        .groupBy(col("doc_id").alias("node"))
        .agg(expr("min_by(pivot, struct(-count, pivot)) AS neighbour"))
    )
    for key, side in (("node", "a"), ("neighbour", "b")):
        features = struct("signature", "n_shingles", "shingles").alias(side)
        pairs = skew_join(
            pairs, candidates.select(col("doc_id").alias(key), features), key
        )
    a, b = col("a"), col("b")
    is_candidate = (
        minhash.estimate(a["signature"], b["signature"]) >= minhash.least_estimate()
    )
    overlap = size(array_intersect(a["shingles"], b["shingles"])).cast("long")
    is_match = minhash.is_link(overlap, a["n_shingles"], b["n_shingles"])
    return pairs.filter(is_candidate & is_match).select("node", "neighbour")


def _find_cross_component_edges(
    members: DataFrame,
    candidates: DataFrame,
    groups: DataFrame,
    minhash: MinHash,
    tile_side: int,
) -> DataFrame:
    """Find edges between components, sending tiles only the sets of pairs that pass screening."""
    labelled = _with_component(candidates, groups).selectExpr(
        "doc_id", "component", f"ceil(n_shingles / {_SHINGLES_PER_PLACE}) AS places"
    )
    members = materialize(members.drop("pivot").join(labelled, "doc_id"))
    tiles = _tiles(
        _prune_large_buckets(members, candidates, minhash, tile_side), tile_side
    )
    screen = partial(_screen_tile, minhash, minhash.least_estimate())
    return (
        tiles.join(candidates.select("doc_id", "signature", "bands"), "doc_id")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: screen(tile),
            f"{_TILE_FIELDS}, doc_id bigint, component bigint, partners array<bigint>",
        )
        .join(candidates.select("doc_id", "shingles"), "doc_id")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(
            lambda tile: _verify_tile(minhash, tile), "node bigint, neighbour bigint"
        )
    )


def _prune_large_buckets(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, tile_side: int
) -> DataFrame:
    """Prune buckets that need multiple tile rows, in time linear in their text size.

    Shingles that occur in multiple components give an upper bound on a document's overlap with any
    other component. The document is kept only if it would match a set of exactly those shingles.
    """
    large_buckets = materialize(
        _compute_tile_grids(members, tile_side).filter("height > 1").select("bucket")
    )
    if large_buckets.isEmpty():
        return members
    to_check = skew_join(members, large_buckets, "bucket", "semi")
    postings = candidates.join(
        to_check.select("doc_id", "component").distinct(), "doc_id"
    ).select("doc_id", "component", "n_shingles", explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(expr("min(component) < max(component) AS is_common"))
        .filter("is_common")
        .select("shingle")
    )
    eligible = (
        skew_join(postings, shared_shingles, "shingle", "semi")
        .groupBy("doc_id", "n_shingles")
        .count()
        .filter(minhash.is_link(col("count"), col("n_shingles"), col("count")))
    )
    small_bucket_members = skew_join(members, large_buckets, "bucket", "anti")
    return materialize(
        small_bucket_members.unionByName(to_check.join(eligible, "doc_id", "semi"))
    )


def _compute_tile_grids(members: DataFrame, tile_side: int) -> DataFrame:
    """Compute the grid ``height`` and ``width``, in tiles, of each multi-component bucket."""
    return (
        members.groupBy("bucket", "component")
        .agg(F.sum("places").alias("places"))
        .groupBy("bucket")
        .agg(
            expr("max_by(component, struct(places, component)) AS largest"),
            expr(f"ceil((sum(places) - max(places)) / {tile_side}) AS height"),
            expr(f"ceil(sum(places) / {tile_side}) AS width"),
        )
        .filter("height > 0")
    )


def _tiles(members: DataFrame, tile_side: int) -> DataFrame:
    """Partition each multi-component bucket into a grid and replicate members to their tiles.

    All members are targets, hash-partitioned across the columns. Members outside the bucket's
    largest component are also probes, hash-partitioned across the rows. A bucket with a million
    already-connected duplicates and a few unmatched documents therefore needs only one tile row.
    """
    return (
        skew_join(members, _compute_tile_grids(members, tile_side), "bucket")
        .selectExpr(
            "*",
            "if(component = largest, -1, pmod(xxhash64(doc_id), height)) AS own_row",
            "pmod(xxhash64(doc_id), width) AS own_column",
        )
        .selectExpr("*", "explode(sequence(0, height - 1)) AS tile_row")
        .selectExpr(
            "*",
            "explode(if(tile_row = own_row, sequence(0, width - 1), array(own_column)))"
            " AS tile_column",
        )
        .selectExpr(
            *_TILE_KEYS,
            "doc_id",
            "component",
            "own_row < 0 AS is_settled",
            "tile_row = own_row AS is_probe",
            "tile_column = own_column AS is_target",
        )
    )


def _screen_tile(minhash: MinHash, least_estimate: float, tile: pa.Table) -> pa.Table:
    """Return members of pairs that pass signature screening, with each probe's ``partners``.

    A pair that shares multiple buckets is emitted only for the first one.
    """
    ids, components, in_largest_component, is_probe, is_target = (
        tile[name].to_numpy()
        for name in ("doc_id", "component", "is_settled", "is_probe", "is_target")
    )
    signatures, bands = (
        tile[name].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        for name in ("signature", "bands")
    )
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(is_target)
    rows, columns = np.nonzero(
        (minhash.estimates(signatures[probes], signatures[targets]) >= least_estimate)
        & (components[probes, None] != components[targets])
        & (in_largest_component[targets] | (ids[probes, None] < ids[targets]))
    )
    probes, targets = probes[rows], targets[columns]
    for earlier_band in bands.T[: np.argmax(bands[0] == tile["bucket"][0].as_py())]:
        if not len(probes):
            break
        band_differs = earlier_band[probes] != earlier_band[targets]
        probes = probes[band_differs]
        targets = targets[band_differs]

    partner_counts = np.bincount(probes, minlength=len(tile))
    partners = pa.ListArray.from_arrays(
        lengths_to_offsets(partner_counts), ids[targets]
    )
    screened = tile.select([*_TILE_KEYS, "doc_id", "component"]).append_column(
        "partners", partners
    )
    return screened.take(np.union1d(probes, targets))


def _verify_tile(minhash: MinHash, tile: pa.Table) -> pa.Table:
    """Verify candidate pairs on their full shingle sets, emitting at most one edge per component."""
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    components = tile["component"].to_numpy()
    sets = tile["shingles"].combine_chunks()
    partners = tile["partners"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    shingles = sets.flatten().dictionary_encode().indices.to_numpy()
    in_probe = np.zeros(len(shingles), bool)

    merged = components.copy()
    for probe in np.flatnonzero(partners.value_lengths().to_numpy()):
        targets = np.searchsorted(ids, partners[probe].values.to_numpy())
        targets = targets[merged[targets] != merged[probe]]
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_shingles] = True
        hits = in_probe[shingles[ranges(offsets[targets], sizes[targets])]]
        in_probe[probe_shingles] = False
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(sizes[targets])[:-1], dtype=np.int64
        )
        linked = merged[
            [probe, *targets[minhash.is_link(overlap, sizes[probe], sizes[targets])]]
        ]
        merged[np.isin(merged, linked)] = linked.min()

    is_relabelled = merged != components
    nodes, first_indices = np.unique(components[is_relabelled], return_index=True)
    return pa.table({"node": nodes, "neighbour": merged[is_relabelled][first_indices]})
