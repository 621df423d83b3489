"""Near-duplicate detection using min-max hash LSH, verified by exact Jaccard similarity.

1. Compute a signature for every document in one scan. Documents with identical shingle sets are
   deduplicated to one representative.
2. Bucket the representatives by signature band. Overlapping buckets are merged into a candidate
   group (the `family` column), so each text is shuffled once or twice rather than once per band.
3. Compare documents exactly within each tile (at most two blocks of a group). Tasks return only
   local connected components, never document pairs.
4. Merge the local components with a global connected components pass.

Groups can be heavily skewed: one may hold a third of the corpus. Each block is first compared with
block 0, which connects most of a duplicate cluster (the core) in linear time. Most documents
outside the core are then pruned because they have too many unique shingles to match anything. Only
the remainder is compared with the other blocks. Group sizes are not capped, so a matching pair is
missed only if it shares no band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode_outer,
    expr,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from ourives.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    repartition_for_compute,
)
from ourives.llm.minmax import (
    band_keys,
    pairwise_intersection_sizes,
    shingle_sets,
    compute_signatures,
)
from ourives.llm.ragged import RaggedArray
from ourives.llm.text import apply_text_udf, make_struct_array, slice_batches
from ourives.operators.components import connected_components
from ourives.operators.frames import summarize
from ourives.operators.joins import join_parent
from ourives.storage.scratch import materialize

_SKETCH_SCHEMA = "doc_id bigint, digest bigint, n_shingles bigint, content binary, bands array<bigint>"
_LOCAL_COMPONENT_SCHEMA = "family bigint, member struct<doc_id bigint, digest bigint>, root bigint, in_core boolean"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH and blocking settings for near-duplicate detection.

    Attributes:
        percent: Minimum Jaccard similarity for two sets of `shingle_words`-word shingles to match.
        permutations: Number of hash permutations. Each yields two signature values, which are
            grouped into bands of `band_size`. With the defaults, the false negative rate is 2e-6
            at exactly 75% similarity and 5e-9 at 80%.
        block_documents: Target documents per block, unless `block_shingles` is reached first.
    """

    shingle_words: int = 5
    percent: int = 75
    permutations: int = 120
    band_size: int = 5
    block_documents: int = 1024
    block_shingles: int = 2**19

    @property
    def load(self) -> str:
        """SQL expression for the fraction of a block's capacity that a document uses."""
        by_size = f"n_shingles / {self.block_shingles}"
        by_count = f"1 / {self.block_documents}"
        return f"least(greatest({by_size}, {by_count}), 1)"


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign every row to a cluster of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster) and `kept`.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle counts
    as a single shingle. Null or blank text has no shingles and never matches. Rows that share an id
    are treated as one document that can match on any of their texts, and each gets a result row. A
    row with a null id never matches, has a null component and is kept. Other columns are ignored.
    """
    texts = select_id_and_text(docs).withColumn("digest", xxhash64("text"))
    sketches = materialize(_compute_sketches(texts, config))
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    representative_expr = "min(struct(doc_id, digest, n_shingles, bands)) AS least"
    representatives = summarize(
        valid_sketches, ["content"], representative_expr
    ).select("least.*")

    members = _join_texts(_build_candidate_groups(representatives, config), texts)
    local_components = materialize(
        _find_tile_components(_build_first_block_tiles(members), config)
    )
    if not (large_groups := members.where("blocks > 2")).isEmpty():
        local_components = local_components.union(
            _find_tile_components(
                _build_remaining_tiles(large_groups, local_components, config), config
            )
        )

    exact_links = valid_sketches.selectExpr("doc_id AS node", "content AS link")
    near_links = local_components.selectExpr(
        "member.doc_id AS node", "binary(string(root)) AS link"
    )
    roots = connected_components(exact_links.union(near_links)).withColumnRenamed(
        "node", "doc_id"
    )
    return sketches.join(roots, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def remove_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Deduplicate `docs` to one unmodified row per cluster, keeping all rows with a null id.

    Keeps the document with the smallest id. If it has several rows, keeps the one with the
    smallest hash.
    """
    decisions = clusters.where("doc_id IS NOT NULL")
    decisions = summarize(
        decisions, ["doc_id"], "bool_and(kept) AS kept", "count(*) AS rows"
    )
    decisions = materialize(decisions.where("NOT kept OR rows > 1"))
    affected_ids = broadcast_if_small(decisions.select("doc_id"))
    unaffected_docs = docs.join(
        affected_ids, docs["doc_id"] == affected_ids["doc_id"], "left_anti"
    )
    repeated_ids = decisions.where("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unaffected_docs
    versions = docs.select("doc_id", struct("*").alias("row"))
    versions = versions.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
    deduplicated = summarize(
        versions, ["doc_id"], "min_by(row, xxhash64(string(row))) AS row"
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], config.shingle_words)
            keys = band_keys(
                compute_signatures(sets, config.permutations), config.band_size
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "n_shingles": sets.lengths,
                    "content": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "bands": RaggedArray.of_matrix(keys).to_lists(),
                }
            )

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _build_candidate_groups(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Merge shared LSH buckets into candidate groups.

    Returns one row per `member` and group (`family`), with the group's number of `blocks`. Each
    bucket is assigned in full to the group of the lowest-numbered document that shares a bucket
    with any of its members.
    """
    sketches = materialize(sketches.withColumn("number", monotonically_increasing_id()))
    entries = sketches.selectExpr("number", "explode(bands) AS bucket")
    shared_buckets = summarize(
        entries, ["bucket"], "min(number) AS hub", "count(*) AS size"
    )
    shared_buckets = materialize(shared_buckets.where("size > 1").drop("size"))
    entries = join_parent(
        entries, shared_buckets, ["bucket"], "inner", spread_by="number"
    )

    entries = summarize(
        entries, ["number"], "min(hub) AS hub", "collect_list(bucket) AS buckets"
    )
    entries = materialize(
        entries.selectExpr("number", "hub", "explode(buckets) AS bucket")
    )
    bucket_groups = summarize(entries, ["bucket"], "min(hub) AS family")
    members = join_parent(
        entries, bucket_groups, ["bucket"], "inner", spread_by="number"
    )
    members = (
        members.select("number", "family")
        .distinct()
        .join(sketches.drop("bands"), "number")
    )
    members = materialize(members)

    block_counts = summarize(
        members, ["family"], f"int(ceil(sum({config.load}))) AS blocks"
    )
    return join_parent(
        members, block_counts, ["family"], "inner", spread_by="number"
    ).selectExpr("struct(doc_id, digest) AS member", "n_shingles", "family", "blocks")


def _join_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    texts = texts.selectExpr("struct(doc_id, digest) AS member", "text")
    joined = texts.join(broadcast_if_small(materialize(members)), "member")
    joined = joined.withColumn("block", expr("int(pmod(xxhash64(member), blocks))"))
    return materialize(joined.distinct())


def _build_first_block_tiles(members: DataFrame) -> DataFrame:
    """Build the tiles (0, j) for each group. These fully cover groups of one or two blocks."""
    second_blocks_expr = (
        "IF(block > 0, array(block), sequence(least(1, blocks - 1), blocks - 1))"
    )
    return members.selectExpr(
        "*", "0 AS first", f"explode({second_blocks_expr}) AS second"
    )


def _build_remaining_tiles(
    members: DataFrame, local_components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build tiles covering every pair that could still merge two components of a large group.

    Core members are already connected, and block 0 has been compared with every block. Non-core
    members are assigned to new blocks numbered from 1, and core members to negative blocks.
    """
    core_flags = summarize(
        local_components, ["family", "member"], "bool_or(in_core) AS in_core"
    )
    members = _with_max_match_size(members.where("block > 0"), config).join(
        core_flags, ["family", "member"]
    )
    members = materialize(
        members.where(f"100 * reach >= {config.percent} * n_shingles")
    )

    min_sizes = summarize(members, ["family"], "min(n_shingles) AS smallest")
    members = join_parent(members, min_sizes, ["family"], "inner", spread_by="member")
    members = members.where("reach >= smallest")
    block_counts = summarize(
        members,
        ["family"],
        f"int(ceil(sum(IF(in_core, {config.load}, 0)))) AS cores",
        f"int(ceil(sum(IF(in_core, 0, {config.load})))) AS rests",
    )
    block_counts = materialize(block_counts.where("rests > 0"))
    members = join_parent(
        members, block_counts, ["family"], "inner", spread_by="member"
    ).withColumn(
        "block",
        expr(
            "int(IF(in_core, -1 - pmod(hash(member), cores), 1 + pmod(hash(member), rests)))"
        ),
    )
    partners_expr = (
        "explode(array_remove(sequence(IF(in_core, 1, -cores), rests), 0)) AS partner"
    )
    return members.selectExpr("*", partners_expr).selectExpr(
        "*", "least(block, partner) AS first", "greatest(block, partner) AS second"
    )


def _with_max_match_size(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add `reach`, the largest set size a member could match given its shared shingle count."""
    shingles = apply_text_udf(
        lambda texts: shingle_sets(texts, config.shingle_words).to_lists(),
        pa.list_(pa.int64()),
    )
    member_shingles = members.select(
        "family", "member.*", explode_outer(shingles).alias("shingle")
    )
    member_expr = "struct(min(doc_id) AS doc_id, min(digest) AS digest) AS member"
    doc_frequencies = summarize(
        member_shingles, ["family", "shingle"], member_expr, "count(*) AS holders"
    )
    unique_counts = summarize(
        doc_frequencies.where("holders = 1"),
        ["family", "member"],
        "count(*) AS private",
    )
    shared_count_expr = "(n_shingles - coalesce(private, 0))"
    percent = config.percent
    return members.join(unique_counts, ["family", "member"], "left").selectExpr(
        "*",
        f"{shared_count_expr} * {100 + percent} DIV {percent} - n_shingles AS reach",
    )


def _find_tile_components(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Label each tile member with the smallest id in its local component and an `in_core` flag.

    The core is everything connected to the largest component within block 0 alone, so it is
    consistent across all tiles of a group.
    """

    def label_tile(tile: pa.Table) -> pa.Table:
        tile = tile.flatten().sort_by("member.digest").sort_by("member.doc_id")
        ids = tile["member.doc_id"].to_numpy()
        digests = tile["member.digest"].to_numpy()
        sets = shingle_sets(tile["text"].combine_chunks(), config.shingle_words)
        scaled_sizes = config.percent * sets.lengths
        adjacency = (
            pairwise_intersection_sizes(sets) * np.int64(100 + config.percent)
            >= scaled_sizes[:, None] + scaled_sizes
        )
        roots = _label_components(adjacency)

        in_core = np.zeros(len(tile), bool)
        if len(first_block_rows := np.flatnonzero(tile["block"].to_numpy() == 0)):
            first_block_roots = _label_components(
                adjacency[np.ix_(first_block_rows, first_block_rows)]
            )
            in_core = (
                roots
                == roots[first_block_rows[np.bincount(first_block_roots).argmax()]]
            )
        return pa.table(
            {
                "family": tile["family"],
                "member": make_struct_array(doc_id=ids, digest=digests),
                "root": ids[roots],
                "in_core": in_core,
            }
        )

    tile_key = ["family", "first", "second"]
    tiles = repartition_for_compute(
        tiles.select(*tile_key, "member", "block", "text"), *tile_key
    )
    return tiles.groupBy(*tile_key).applyInArrow(label_tile, _LOCAL_COMPONENT_SCHEMA)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
