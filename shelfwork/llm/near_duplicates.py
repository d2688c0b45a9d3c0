"""Group near-duplicate documents into connected components.

1. Documents with identical shingle sets are linked to the smallest id, which represents them all.
2. An LSH forest generates a few candidate pairs per representative. Verifying them on the full
   shingle sets connects almost every component at a cost linear in its size.
3. Regions (LSH buckets) that still span multiple components are compared exactly, so limiting the
   candidates loses no recall: near-duplicates that share a region end up in the same component.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.columns import apply_text_udf, text_key, text_or_empty
from shelfwork.llm.lsh_forest import (
    PATHS_SCHEMA,
    LshForestConfig,
    generate_candidate_pairs,
    get_region_members,
)
from shelfwork.llm.shingles import ShingleConfig
from shelfwork.operators.components import (
    connected_components,
    connected_groups,
    find_component_roots,
)
from shelfwork.operators.frames import materialize_as_parquet, union_all
from shelfwork.operators.ranking import top_n_per_group
from shelfwork.operators.skew import salted_join

BLOCK_BYTES = 2 << 20

# Per-row overhead added when sizing blocks, to limit the row count of a block of short texts.
_BYTES_PER_ROW = 2_000


def find_near_duplicate_groups(
    documents: DataFrame,
    shingling: ShingleConfig = ShingleConfig(),
    forest: LshForestConfig = LshForestConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` flags that
    document. Null texts and texts without words never match. Rows that share a ``doc_id`` are one
    document with multiple texts, any of which can match. A row with a null ``doc_id`` never
    matches, has a null ``component_id`` and is kept. Other columns are ignored.
    """
    documents = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    sketch = _compute_sketch(shingling, forest).alias("sketch")
    sketches = materialize_as_parquet(
        documents.select("doc_id", sketch).select("doc_id", "sketch.*")
    )

    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    representatives = _deduplicate_sketches(valid_sketches)
    members = get_region_members(representatives)
    texts = materialize_as_parquet(
        documents.join(members.select("doc_id").distinct(), "doc_id").distinct()
    )

    verified_pairs = materialize_as_parquet(
        _verify_pairs(generate_candidate_pairs(members, forest), texts, shingling)
    )
    edges = union_all([_copies(valid_sketches, representatives), verified_pairs])
    components = connected_components(edges)
    cross_edges = _find_cross_component_edges(
        _with_component_id(members, components), texts, shingling, block_bytes
    )
    if not cross_edges.isEmpty():
        components = connected_components(union_all([edges, cross_edges]))
    labelled = _with_component_id(sketches.select("doc_id", "n_shingles"), components)
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingling: ShingleConfig = ShingleConfig(),
    forest: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Keep one row per component and all rows with a null ``doc_id``, preserving all columns."""
    kept_ids = (
        find_near_duplicate_groups(documents, shingling, forest)
        .filter("kept")
        .select("doc_id")
    )
    rows = documents.select(
        F.col("doc_id").cast("long"), text_key(), F.struct("*").alias("row")
    )
    deduplicated = top_n_per_group(
        rows.join(kept_ids, "doc_id", "left_semi"), ["doc_id"], ["text_key"], 1
    )
    return deduplicated.select("row.*").union(
        documents.filter(F.col("doc_id").isNull())
    )


def _compute_sketch(shingling: ShingleConfig, forest: LshForestConfig) -> Column:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = shingling.sets(texts)
        digests = pa.array(
            [hashlib.sha256(shingles).hexdigest()[:32] for shingles in shingle_sets]
        )
        return pa.StructArray.from_arrays(
            [shingle_sets.lengths, digests, forest.paths(shingle_sets)],
            ["n_shingles", "digest", "paths"],
        )

    return apply_text_udf(
        sketch_batch, f"struct<n_shingles: long, digest: string, paths: {PATHS_SCHEMA}>"
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one row per ``digest`` with its ``paths``, min ``doc_id`` and max id (``last``).

    Sketches are wide, so this is their only shuffle, and duplicates are combined map-side first.
    """
    return materialize_as_parquet(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.max("doc_id").alias("last"),
            F.first("paths").alias("paths"),
        )
    )


def _copies(sketches: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return an edge from each ``node`` to ``other``, the smallest id with the same shingle set."""
    duplicate_digests = representatives.filter("doc_id < last").select(
        "digest", F.col("doc_id").alias("other")
    )
    digests = sketches.select("digest", F.col("doc_id").alias("node"))
    edges = salted_join(digests, duplicate_digests, "digest", by="node")
    return materialize_as_parquet(edges.filter("other < node").select("node", "other"))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, shingling: ShingleConfig
) -> DataFrame:
    with_node_text = salted_join(pairs, texts.toDF("node", "text"), "node", by="other")
    with_both_texts = salted_join(
        with_node_text,
        texts.toDF("other", "other_text"),
        "other",
        by="node",
        like=pairs,
    )
    return with_both_texts.filter(shingling.links("text", "other_text")).select(
        "node", "other"
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    labels = components.select(
        F.col("node").alias("doc_id"), F.col("group_id").alias("component_id")
    )
    labelled = df.join(labels, "doc_id", "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _find_cross_component_edges(
    members: DataFrame, texts: DataFrame, shingling: ShingleConfig, block_bytes: int
) -> DataFrame:
    """Return edges that connect all components with near-duplicates in a shared region.

    A text can only match another component if at least ``min_percent`` of its shingles occur in
    it. This prunes the many texts that only share boilerplate, without pairwise comparison. The
    rest are grouped into *areas* of overlapping regions, which are compared block by block.
    """
    members = materialize_as_parquet(_filter_multi_component_groups(members, "region"))
    candidates = materialize_as_parquet(
        texts.join(members.select("doc_id", "component_id").distinct(), "doc_id")
    )
    shingle_sets = candidates.select(
        "doc_id", text_key(), "component_id", shingling.of_text().alias("set")
    )
    shingles = materialize_as_parquet(
        shingle_sets.withColumns(
            {"size": F.size("set"), "shingle": F.explode("set")}
        ).drop("set")
    )
    high_overlap_docs = (
        _filter_multi_component_groups(shingles, "shingle")
        .groupBy("doc_id", "text_key", "size")
        .count()
        .filter(
            100 * F.col("count") >= shingling.min_percent * F.col("size").cast("long")
        )
    )
    members = materialize_as_parquet(
        members.join(high_overlap_docs, "doc_id", "left_semi")
    )
    areas = connected_groups(
        _filter_multi_component_groups(members, "region"), "doc_id", "region"
    )
    with_area = candidates.join(
        areas.select("doc_id", F.col("group_id").alias("area")), "doc_id"
    )
    return materialize_as_parquet(
        _assign_tiles(materialize_as_parquet(with_area), block_bytes)
        .groupBy("area", "left", "right")
        .applyInArrow(
            lambda tile: _find_tile_edges(tile, shingling), "node long, other long"
        )
    )


def _filter_multi_component_groups(df: DataFrame, key: str) -> DataFrame:
    multi_component_keys = (
        df.groupBy(key)
        .agg((F.min("component_id") < F.max("component_id")).alias("is_mixed"))
        .filter("is_mixed")
    )
    return salted_join(
        df, materialize_as_parquet(multi_component_keys), key, "left_semi", by="doc_id"
    )


def _assign_tiles(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Replicate each text to every tile (``left`` and ``right`` block pair) it is compared in.

    An area's largest component fills the last blocks, which are never compared with each other.
    This keeps the cost linear when an area has one huge component and a few other documents.
    """
    component_sizes = texts.groupBy("area", "component_id").agg(
        F.sum(F.octet_length("text") + _BYTES_PER_ROW).alias("bytes")
    )
    layout = component_sizes.groupBy("area").agg(
        F.max(F.struct("bytes", "component_id"))["component_id"].alias("largest"),
        F.ceil((F.sum("bytes") - F.max("bytes")) / block_bytes).alias("outer"),
        F.ceil(F.max("bytes") / block_bytes).alias("inner"),
    )
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    block = F.col("block")
    doc_hash = F.xxhash64("doc_id")
    is_inner = F.col("component_id") == F.col("largest")
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    block_id = F.when(is_inner, n_outer + F.pmod(doc_hash, n_inner)).otherwise(
        F.pmod(doc_hash, n_outer)
    )
    return (
        salted_join(texts, layout, "area", by="doc_id")
        .withColumns({"block": block_id, "partner": F.explode(partner_blocks)})
        .select(
            "area",
            F.least(block, "partner").alias("left"),
            F.greatest(block, "partner").alias("right"),
            "block",
            "component_id",
            "text",
        )
    )


def _find_tile_edges(tile: pa.Table, shingling: ShingleConfig) -> pa.Table:
    """Return a minimal set of edges connecting the components that match within one tile."""
    sides = [
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("left", "right")
    ]
    adjacency = shingling.link_matrix(
        *(side["text"].combine_chunks() for side in sides)
    )
    components = np.unique(tile["component_id"].to_numpy())
    left, right = (
        np.searchsorted(components, side["component_id"].to_numpy()) for side in sides
    )
    rows, columns = np.nonzero(adjacency & (left[:, None] != right))
    roots = components[
        find_component_roots(left[rows], right[columns], len(components))
    ]
    is_merged = roots != components
    return pa.table({"node": components[is_merged], "other": roots[is_merged]})
