"""Near-duplicate detection: MinHash LSH finds candidate pairs, odd sketches filter them, exact Jaccard confirms them.

Candidate pairs are never materialized as rows. Documents with identical shingle sets are deduplicated first. Each LSH
bucket is then assigned a leader, and buckets with the same leader form a *candidate group*, so a document is shuffled
once per leader rather than once per band. Groups are split into blocks that fit in a task. A task compares a *tile* (a
block against itself or another block) and emits only enough links to preserve the connected components it finds.

1. Each block is searched together with its leader. Members connected to the leader are *resolved*: they are also
   connected to each other, so a large cluster of near duplicates takes linear time.
2. The *unresolved* members of a large group (the ``stray`` column) may have a match in another block. These groups are
   split by prefix filtering, which loses no links and prunes most unresolved members, then searched as in step 1.
3. Members that are still unresolved in a large group are compared against every block of that group.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tracemill.llm.arrays import lengths_to_offsets, flatten_lists, make_list_array
from tracemill.llm.odd_sketch import (
    Screen,
    estimate_similarity,
    compute_minhashes,
    build_odd_sketches,
    build_shingle_sets,
)
from tracemill.llm.tasks import with_computed_columns
from tracemill.operators.graph import find_local_components, find_component_roots
from tracemill.operators.skew import broadcast_if_small, lookup_join
from tracemill.sources.scratch import materialize, materialize_counted

# Upper bounds on the average block size.
BLOCK_DOCUMENTS = 128
BLOCK_BYTES = 2 << 20

_SHINGLES_PER_BATCH = 4096
_SIGNATURE_SCHEMA = (
    "n_shingles long, digest binary, bands array<long>, sketch array<long>"
)
_LINK_SCHEMA = "leader long, doc_id long, root long"


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least `threshold`.

    The full ``text`` is split into words on ASCII whitespace, with A-Z lowercased. Returns one row per ``doc_id`` with
    its ``n_shingles``, the smallest id in its connected component as ``component_id``, whether that is its own id
    (``kept``), and its row count in `docs` as ``n_rows``.

    Text that is null or has no words has no shingles and no links. For duplicate ids, the row with the largest text
    hash is used. Rows with a null id and any other columns are ignored. Empty input returns an empty result.
    """
    signatures = materialize(
        _compute_signatures(docs, threshold, shingle_size), "signatures"
    )
    non_empty = signatures.filter("n_shingles > 0")
    digest_groups = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("n")
    )
    duplicates = lookup_join(
        non_empty.select("doc_id", "digest"),
        digest_groups.filter("n > 1").drop("n"),
        ["digest"],
    )
    duplicates = broadcast_if_small(
        duplicates.filter("doc_id != original").drop("digest")
    )
    links = _find_links(
        docs, non_empty.join(duplicates, "doc_id", "left_anti"), threshold, shingle_size
    )
    roots = find_component_roots(
        links.selectExpr("doc_id AS source", "root AS destination")
    )

    doc_nodes = signatures.join(duplicates, "doc_id", "left").select(
        "doc_id", "n_shingles", "n_rows", coalesce("original", "doc_id").alias("node")
    )
    component = coalesce("component", "node")
    return lookup_join(doc_nodes, roots, ["node"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Keep one row for the smallest id in each cluster, plus all rows with a null id. Columns are unchanged."""
    clusters = cluster_near_duplicates(docs, threshold, shingle_size)
    affected = materialize(clusters.filter("NOT kept OR n_rows > 1"), "affected")
    unaffected_docs = docs.join(
        broadcast_if_small(affected.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_id_docs = docs.join(
        broadcast_if_small(affected.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return unaffected_docs.union(duplicate_id_docs.dropDuplicates(["doc_id"])).to(
        docs.schema.toNullable()
    )


def _select_docs_with_id(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
    )
    return texts.filter("doc_id IS NOT NULL")


def _to_list_array(rows: list[np.ndarray] | np.ndarray) -> pa.ListArray:
    return make_list_array(
        np.concatenate(rows).view(np.int64), lengths_to_offsets(list(map(len, rows)))
    )


def _compute_signatures(
    docs: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    screen = Screen.for_threshold(threshold)

    def compute_batch_signatures(texts: pa.Array) -> tuple:
        shingle_sets = build_shingle_sets(texts, shingle_size)
        minhashes = compute_minhashes(shingle_sets)
        digests = list(map(xxhash.xxh3_128_digest, shingle_sets))
        return (
            list(map(len, shingle_sets)),
            digests,
            _to_list_array(screen.band_keys(minhashes)),
            _to_list_array(build_odd_sketches(minhashes)),
        )

    hashed_docs = with_computed_columns(
        _select_docs_with_id(docs),
        ["text"],
        compute_batch_signatures,
        _SIGNATURE_SCHEMA,
    )
    signature = struct(
        "text_hash",
        octet_length("text").alias("bytes"),
        "n_shingles",
        "digest",
        "bands",
        "sketch",
    )
    deduplicated = hashed_docs.groupBy("doc_id").agg(
        count("*").alias("n_rows"), F.max(signature).alias("signature")
    )
    return deduplicated.select("doc_id", "n_rows", "signature.*")


def _find_links(
    docs: DataFrame, unique_signatures: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Return ``doc_id`` to ``root`` links with the same connected components as the full similarity graph."""
    screen = Screen.for_threshold(threshold)
    members = _build_candidate_groups(
        unique_signatures.selectExpr(
            "doc_id", "bytes", "true AS stray", "explode(bands) AS bucket"
        )
    )
    candidates = _with_texts(docs, unique_signatures, members)

    def search_tiles(assignments: DataFrame) -> DataFrame:
        tile_rows = (
            assignments.join(candidates, "doc_id")
            .select("*", inline("tiles"))
            .drop("tiles")
        )
        tiles = tile_rows.groupBy("leader", "low", "high")
        links = tiles.applyInArrow(
            lambda tile: _link_within_tile(tile, threshold, shingle_size, screen),
            _LINK_SCHEMA,
        )
        return materialize(links, "links")

    links = search_tiles(_assign_initial_tiles(members))
    unresolved_groups = _find_unresolved_members(members, links)
    if unresolved_groups.isEmpty():
        return links
    members = _build_candidate_groups(
        _select_prefix_shingles(unresolved_groups, candidates, threshold, shingle_size)
    )
    prefix_links = search_tiles(_assign_initial_tiles(members))
    unresolved_groups = _find_unresolved_members(members, prefix_links)
    return links.union(
        prefix_links
        if unresolved_groups.isEmpty()
        else prefix_links.union(search_tiles(_last_seats(unresolved_groups)))
    )


def _build_candidate_groups(buckets: DataFrame) -> DataFrame:
    """Pair each ``leader``, the member with the largest total bucket size, with every other ``doc_id`` in its buckets.

    A ``bucket`` is used only if it has an unresolved (``stray``) member and at least one other member.
    """
    bucket_sizes = buckets.groupBy("bucket").agg(
        count("*").alias("size"), bool_or("stray").alias("open")
    )
    shared_buckets = lookup_join(
        buckets, bucket_sizes.filter("size > 1 AND open").drop("open"), ["bucket"]
    )
    members = materialize(
        shared_buckets.withColumn(
            "popularity", F.sum("size").over(Window.partitionBy("doc_id"))
        ),
        "buckets",
    )
    leaders = members.groupBy("bucket").agg(
        min_by("doc_id", struct(-col("popularity"), "doc_id")).alias("leader")
    )
    non_leaders = lookup_join(members, leaders, ["bucket"]).filter("doc_id != leader")
    return materialize(
        non_leaders.select("leader", "doc_id", "bytes").distinct(), "crowds"
    )


def _with_texts(
    docs: DataFrame, unique_signatures: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the text, bands and sketch of every document in a candidate group."""
    ids = broadcast_if_small(
        members.select(explode(array("leader", "doc_id")).alias("doc_id")).distinct()
    )
    texts = (
        _select_docs_with_id(docs)
        .join(ids, "doc_id", "left_semi")
        .dropDuplicates(["doc_id", "text_hash"])
    )
    candidates = texts.join(
        unique_signatures.join(ids, "doc_id", "left_semi"), ["doc_id", "text_hash"]
    )
    return materialize(
        candidates.select("doc_id", "bands", "sketch", "text"), "suspects"
    )


def _select_prefix_shingles(
    unresolved_groups: DataFrame,
    candidates: DataFrame,
    threshold: float,
    shingle_size: int,
) -> DataFrame:
    """For each ``doc_id``, return as ``bucket`` the shingles that could be the rarest one it shares with a match.

    This is positional prefix filtering (Xiao, Wang, Lin and Yu, 2008). Two sets can overlap only in their rarest shared
    shingle and the more frequent ones of either set, which puts an upper bound (``reach``) on the other set's size.
    """

    def compute_shingles(texts: pa.Array) -> list:
        return [_to_list_array(build_shingle_sets(texts, shingle_size))]

    doc_flags = unresolved_groups.groupBy("doc_id", "bytes").agg(
        bool_or("stray").alias("stray")
    )
    shingle_sets = with_computed_columns(
        doc_flags.join(candidates, "doc_id"),
        ["text"],
        compute_shingles,
        "shingles array<long>",
    )
    shingle_sets = materialize(
        shingle_sets.select(*doc_flags.columns, "shingles"), "sets"
    )
    doc_shingles = shingle_sets.select(
        *doc_flags.columns,
        F.size("shingles").alias("n"),
        explode("shingles").alias("bucket"),
    )
    shared_shingles = lookup_join(
        doc_shingles,
        doc_shingles.groupBy("bucket").count().filter("count > 1"),
        ["bucket"],
    )
    max_overlap = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("count"), "bucket")
    )
    max_match_size = max_overlap * (1 + 1 / threshold + 1e-9) - col("n")
    prefixes = materialize(
        shared_shingles.withColumn("reach", max_match_size).filter(
            col("reach") >= threshold * col("n")
        ),
        "rare",
    )
    size_bounds = prefixes.groupBy("bucket").agg(
        F.min("n").alias("smallest"), F.max("reach").alias("widest")
    )
    eligible_prefixes = lookup_join(prefixes, size_bounds, ["bucket"]).filter(
        "reach >= smallest AND n <= widest"
    )
    return eligible_prefixes.select(*doc_flags.columns, "bucket")


def _required_block_count(condition: Column) -> Column:
    blocks_by_bytes = F.sum(when(condition, col("bytes"))) / BLOCK_BYTES
    return ceil(greatest(count_if(condition) / BLOCK_DOCUMENTS, blocks_by_bytes))


def _make_tile_assignment(
    low_block: Column, high_block: Column, member_block: Column
) -> Column:
    """Assign a member of `member_block` to the tile that compares `low_block` with `high_block` in its group."""
    return struct(
        low_block.alias("low"), high_block.alias("high"), member_block.alias("side")
    )


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Create one tile per block, replicating the group's leader to each tile."""
    block_counts = members.groupBy("leader").agg(
        _required_block_count(lit(True)).alias("blocks")
    )
    block_counts, size = materialize_counted(block_counts, "blocks")
    member_blocks = array(pmod(xxhash64("doc_id"), col("blocks")))
    non_leaders = lookup_join(members, block_counts, ["leader"], size=size).select(
        "leader", "doc_id", member_blocks.alias("blocks")
    )
    leaders = block_counts.select(
        "leader", "leader", sequence(lit(0), col("blocks") - 1)
    )
    tiles = transform(
        "blocks", lambda block: _make_tile_assignment(block, block, block)
    )
    return non_leaders.union(leaders).select("leader", "doc_id", tiles.alias("tiles"))


def _find_unresolved_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return all members of multi-block groups with an unresolved member, plus unresolved and resolved block counts."""
    resolved = links.filter("root = leader").select(
        "leader", "doc_id", lit(False).alias("stray")
    )
    members = materialize(
        members.join(resolved, ["leader", "doc_id"], "left").fillna(True, "stray"),
        "strays",
    )
    block_counts = members.groupBy("leader").agg(
        _required_block_count(lit(True)).alias("first_blocks"),
        _required_block_count(col("stray")).alias("stray_blocks"),
        _required_block_count(~col("stray")).alias("settled_blocks"),
    )
    return lookup_join(
        members,
        block_counts.filter("first_blocks > 1 AND stray_blocks > 0"),
        ["leader"],
    )


def _last_seats(unresolved_groups: DataFrame) -> DataFrame:
    """Assign final tiles: re-block each group, unresolved members first, and pair their blocks with every block."""
    is_unresolved = col("stray")
    n_unresolved_blocks = col("stray_blocks")
    n_resolved_blocks = col("settled_blocks")
    block = when(
        is_unresolved, pmod(xxhash64("doc_id"), n_unresolved_blocks)
    ).otherwise(n_unresolved_blocks + pmod(xxhash64("doc_id"), n_resolved_blocks))
    paired_blocks = sequence(
        lit(0),
        when(is_unresolved, n_unresolved_blocks + n_resolved_blocks).otherwise(
            n_unresolved_blocks
        )
        - 1,
    )
    tiles = transform(
        paired_blocks,
        lambda other: _make_tile_assignment(
            least(block, other), greatest(block, other), block
        ),
    )
    return unresolved_groups.select("leader", "doc_id", tiles.alias("tiles"))


def _link_within_tile(
    tile: pa.Table, threshold: float, shingle_size: int, screen: Screen
) -> pa.Table:
    """Link each document to the ``root`` of its component in the tile: the leader if present, else the smallest id."""
    leader, low_block, high_block = (
        tile[name][0].as_py() for name in ("leader", "low", "high")
    )
    doc_ids = tile["doc_id"].to_numpy()
    tile = (
        tile.take(np.lexsort((doc_ids, doc_ids != leader)))
        .combine_chunks()
        .to_batches()[0]
    )
    doc_ids = tile["doc_id"].to_numpy()
    block_ids = tile["side"].to_numpy()
    bands, sketches = (
        flatten_lists(tile[name])[0].view(np.uint64).reshape(len(tile), -1)
        for name in ("bands", "sketch")
    )

    low_indices = np.flatnonzero(block_ids == low_block)
    high_indices = np.flatnonzero(block_ids == high_block)
    shares_bucket = (bands[low_indices, None] == bands[high_indices]).any(axis=2)
    rows, columns = np.nonzero(
        np.triu(shares_bucket, 1) if low_block == high_block else shares_bucket
    )
    left = low_indices[rows]
    right = high_indices[columns]
    passes_screen = (
        estimate_similarity(sketches[left], sketches[right]) >= screen.least_estimate
    )
    left = left[passes_screen]
    right = right[passes_screen]
    if len(left):
        candidate_indices, pair_indices = np.unique([left, right], return_inverse=True)
        is_match = _meets_jaccard_threshold(
            build_shingle_sets(tile["text"].take(candidate_indices), shingle_size),
            *pair_indices.reshape(2, -1),
            threshold,
        )
        left, right = left[is_match], right[is_match]

    roots = doc_ids[find_local_components(len(tile), left, right)]
    is_non_root = roots != doc_ids
    return pa.table(
        {
            "leader": np.full(is_non_root.sum(), leader),
            "doc_id": doc_ids[is_non_root],
            "root": roots[is_non_root],
        }
    )


def _meets_jaccard_threshold(
    shingle_sets: list[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Test each pair's exact Jaccard similarity against `threshold`, counting overlaps with binary matrix products."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    is_repeat = np.append(False, shingles[order[1:]] == shingles[order[:-1]])
    is_shared = is_repeat | np.append(is_repeat[1:], False)
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    overlaps = np.zeros(len(left), np.int64)
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, _SHINGLES_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_BATCH]))
        matrix = np.zeros(
            (len(shingle_sets), min(n_columns - start, _SHINGLES_PER_BATCH)), np.float32
        )
        matrix[set_indices[batch], columns[batch] - start] = 1
        overlaps += (matrix @ matrix.T)[left, right].astype(np.int64)
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    return (
        overlaps * ratio.denominator
        >= (sizes[left] + sizes[right] - overlaps) * ratio.numerator
    )
