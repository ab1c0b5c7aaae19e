"""An exact Jaccard self-join on word shingles, reported as connected components or link counts.

Texts are deduplicated, then :mod:`riskframe.llm.prefixes` computes their signatures. Texts that
share a signature are grouped under one of them, the leader, so that a text is shuffled once per
leader rather than once per candidate pair. Within a candidate group, pairs are verified on their
full shingle sets, skipping those already known to be connected. Pairs are never materialized as
rows.

A group too large for one task is split into chunks, which are first compared in a ring. That
connects a large cluster of near duplicates at linear cost. Only the residual members outside the
group's largest component are then compared with every chunk, so no link is missed.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.copies import (
    digests,
    deduplicate_by_digest,
    row_key,
    lookup_texts,
    drop_skewed_duplicates,
)
from riskframe.llm.joins import filter_by_keys, join_lookup
from riskframe.llm.prefixes import BATCH_BYTES, Similarity, compute_prefix_signatures
from riskframe.llm.tiles import Tile
from riskframe.llm.workers import arrow_schema
from riskframe.sources.files import ScratchSpace, materialize

CHUNK_TEXTS = 500
CHUNK_SHINGLES = 250_000

_EDGE_SCHEMA = "one long, other long"
_LINKED_COPIES_SCHEMA = "digest binary, linked long"


def _group_texts_by_tile(tiles: DataFrame, texts: DataFrame) -> GroupedData:
    return texts.join(tiles.hint("shuffle_hash"), "member").groupBy(
        "leader", "row", "column"
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges between labels that span the connected components within each tile."""
    schema = arrow_schema(_EDGE_SCHEMA)

    def find_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        merged = Tile(tile, similarity).merged_labels()
        return pa.table(
            [labels[labels != merged], merged[labels != merged]], schema=schema
        )

    grouped = _group_texts_by_tile(
        tiles.withColumnRenamed("gathered", "signatures"), texts
    )
    return grouped.applyInArrow(find_edges, _EDGE_SCHEMA)


def _chunk_count() -> Column:
    """Return an aggregate expression for the number of chunks that a group of texts needs."""
    return F.ceil(
        F.greatest(F.count("*") / CHUNK_TEXTS, F.sum("n_shingles") / CHUNK_SHINGLES)
    )


def _assign_chunk(chunk_count_col: str) -> Column:
    return F.pmod(F.xxhash64("leader", "member"), F.col(chunk_count_col))


def _explode_chunks(chunk_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(chunk_count_col) - 1))


def _assign_to_tiles(
    members: DataFrame,
    row: Column,
    column: Column,
    probe: Column | bool,
    target: Column | bool,
) -> DataFrame:
    return members.select(
        "leader",
        "member",
        "label",
        "gathered",
        row.alias("row"),
        column.alias("column"),
        F.lit(probe).alias("is_probe"),
        F.lit(target).alias("is_target"),
    )


def _build_candidate_groups(signatures: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return one row per ``leader`` and ``member``.

    ``gathered`` holds the signatures that put the member in the group, and ``chunks`` is the
    group's chunk count.
    """
    postings = signatures.select(
        row_key().alias("member"),
        F.col("doc_id").alias("label"),
        "n_shingles",
        F.explode("signatures").alias("signature"),
    )
    leaders = postings.groupBy("signature").agg(
        F.min("member").alias("leader"), F.count("*").alias("n")
    )
    leaders = scratch.table(leaders.filter("n > 1"))
    with_leaders = join_lookup(
        postings, leaders, "signature", weight="n", spread="member"
    )
    members = with_leaders.groupBy("leader", "member", "label", "n_shingles")
    members = scratch.table(members.agg(F.collect_set("signature").alias("gathered")))
    # A tile holds two chunks, so groups of up to two chunks do not need to be split.
    n_chunks = F.when(_chunk_count() > 2, _chunk_count()).otherwise(1)
    group_sizes = members.groupBy("leader").agg(
        F.count("*").alias("n"), n_chunks.alias("chunks")
    )
    return join_lookup(
        members, scratch.table(group_sizes), "leader", weight="n", spread="member"
    )


def _build_ring_tiles(members: DataFrame) -> DataFrame:
    chunk = _assign_chunk("chunks")
    chunk_and_next = F.array_distinct(F.array(chunk, (chunk + 1) % F.col("chunks")))
    return _assign_to_tiles(
        members, F.explode(chunk_and_next), F.lit(0), probe=True, target=True
    )


def _build_residual_tiles(
    members: DataFrame, roots: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Build tiles that compare members outside a group's largest component with all members."""
    with_roots = members.join(roots, F.col("label") == F.col("node"), "left")
    members = scratch.table(with_roots.withColumn("label", F.coalesce("root", "label")))
    chunk_fraction = F.greatest(
        F.lit(1 / CHUNK_TEXTS), F.col("n_shingles") / CHUNK_SHINGLES
    )
    components = members.groupBy("leader", "n", "label").agg(
        F.sum(chunk_fraction).alias("load")
    )
    group_stats = components.groupBy("leader", "n").agg(
        F.max(F.struct("load", "label"))["label"].alias("main"),
        F.ceil(F.sum("load") - F.max("load")).alias("stray_chunks"),
    )
    group_stats = scratch.table(group_stats.filter("stray_chunks > 0"))
    members = join_lookup(
        members.drop("n"), group_stats, "leader", weight="n", spread="member"
    )
    residuals = members.filter("label != main")
    probes = _assign_to_tiles(
        residuals,
        _assign_chunk("stray_chunks"),
        _explode_chunks("chunks"),
        probe=True,
        target=False,
    )
    targets = _assign_to_tiles(
        members,
        _explode_chunks("stray_chunks"),
        _assign_chunk("chunks"),
        probe=False,
        target=True,
    )
    return probes.unionByName(targets)


def _signed(prefixes: DataFrame) -> DataFrame:
    return prefixes.filter("size(signatures) > 0 AND doc_id IS NOT NULL")


def _materialize_signatures(
    docs: DataFrame, texts: DataFrame, similarity: Similarity, scratch: ScratchSpace
) -> DataFrame:
    """Compute the signatures of the distinct ``texts`` and write them to a scratch table."""
    (total_bytes,) = texts.agg(F.sum("n_bytes")).first()
    filtered_docs = drop_skewed_duplicates(docs, texts, BATCH_BYTES // 4)
    return scratch.table(
        compute_prefix_signatures(filtered_docs, total_bytes or 0, similarity)
    )


def _find_component_roots(
    docs: DataFrame, prefixes: DataFrame, similarity: Similarity, scratch: ScratchSpace
) -> DataFrame:
    signatures = _signed(prefixes)
    members = _build_candidate_groups(signatures, scratch)
    texts = lookup_texts(docs, signatures).select(row_key().alias("member"), "text")
    roots = connected_components(
        _verify_candidates(_build_ring_tiles(members), texts, similarity), scratch
    )
    # A ring of up to three chunks already compares every pair of chunks.
    large_groups = members.filter("chunks > 3")
    if (
        large_groups.isEmpty()
        or (tiles := _build_residual_tiles(large_groups, roots, scratch)).isEmpty()
    ):
        return roots
    return connected_components(
        roots.union(_verify_candidates(tiles, texts, similarity)), scratch
    )


def find_near_duplicate_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's lowest id).

    Words are split on ASCII whitespace, with A-Z lower-cased; a text shorter than a shingle is one
    shingle. Full texts are compared, using 64-bit hashes of their shingles.

    A text that is null or has no words has no shingles and no links. Every input row produces an
    output row. Rows that share an id form one node with the links of all their texts. A row with a
    null id is not a node: it gets the component of an exact duplicate, or null if there is none.
    Other columns are ignored. Empty input produces empty output.
    """
    doc_digests = materialize(digests(docs), "digests")
    with ScratchSpace(docs.sparkSession, "jaccard") as scratch:
        texts = scratch.table(deduplicate_by_digest(doc_digests))
        prefixes = _materialize_signatures(docs, texts, similarity, scratch)
        roots = _find_component_roots(docs, prefixes, similarity, scratch)
        with_sizes = texts.join(prefixes.select("digest", "n_shingles"), "digest")
        components = with_sizes.join(
            roots, F.col("doc_id") == F.col("node"), "left"
        ).select(
            "digest", "copies", "n_shingles", F.coalesce("root", "doc_id").alias("root")
        )
        components = materialize(components, "components")
    component_id = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(
        F.col("doc_id")
    )
    joined = join_lookup(
        doc_digests, components, "digest", weight="copies", spread="doc_id"
    )
    return joined.select("doc_id", "n_shingles", component_id.alias("component_id"))


def _build_all_pairs_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover each pair of members in a candidate group exactly once."""
    chunk_pairs = members.select(
        "*",
        _assign_chunk("chunks").alias("own"),
        _explode_chunks("chunks").alias("other"),
    )
    own, other = F.col("own"), F.col("other")
    return _assign_to_tiles(
        chunk_pairs,
        F.least(own, other),
        F.greatest(own, other),
        own <= other,
        own >= other,
    )


def count_links(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows directly similar to it.

    Exact duplicates are counted without comparison. Every link between distinct texts must be
    verified, so unlike :func:`find_near_duplicate_components` the cost is quadratic in the size of
    a near-duplicate cluster, though tile sizes stay bounded. Edge cases are handled as in that
    function, except that rows which share an id count as separate documents.
    """
    doc_digests = materialize(digests(docs), "digests")
    schema = arrow_schema(_LINKED_COPIES_SCHEMA)

    def count_tile_links(tile: pa.Table) -> pa.Table:
        return pa.table(
            [tile["digest"], Tile(tile, similarity).linked_copies()], schema=schema
        )

    with ScratchSpace(docs.sparkSession, "jaccard") as scratch:
        texts = scratch.table(deduplicate_by_digest(doc_digests))
        prefixes = _materialize_signatures(docs, texts, similarity, scratch)
        with_counts = prefixes.join(texts.select("digest", "copies"), "digest")
        signatures = _signed(prefixes)
        members = (
            lookup_texts(docs, signatures)
            .distinct()
            .join(_signed(with_counts), ["doc_id", "digest"])
        )
        tiles = _build_all_pairs_tiles(_build_candidate_groups(signatures, scratch))
        grouped = _group_texts_by_tile(tiles, members.withColumn("member", row_key()))
        exact_links = with_counts.selectExpr(
            "digest", "if(n_shingles > 0, copies - 1, 0) AS linked"
        )
        all_links = exact_links.union(
            grouped.applyInArrow(count_tile_links, _LINKED_COPIES_SCHEMA)
        )
        totals = all_links.groupBy("digest").agg(F.sum("linked").alias("n_links"))
        totals = materialize(
            totals.join(texts.select("digest", "copies"), "digest"), "links"
        )
    joined = join_lookup(
        doc_digests, totals, "digest", weight="copies", spread="doc_id"
    )
    return joined.select("doc_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the documents with the lowest id in their component, preserving the input schema.

    Rows that share such an id are deduplicated by text. All rows with a null id are kept.
    """
    components = find_near_duplicate_components(docs, similarity).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = components.groupBy("doc_id").agg(
        (F.min("component_id") == F.col("doc_id")).alias("stays"),
        F.count("*").alias("n"),
    )
    duplicate_ids = materialize(
        id_stats.filter("NOT stays OR n > 1"), "near-duplicates"
    )
    unique_docs = filter_by_keys(docs, duplicate_ids, F.col("doc_id"), "left_anti")
    if (shared_ids := duplicate_ids.filter("stays")).isEmpty():
        return unique_docs
    rows = filter_by_keys(docs, shared_ids, F.col("doc_id")).select(
        "doc_id", F.struct("*").alias("row")
    )
    min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string")))
    deduplicated = rows.groupBy("doc_id", F.xxhash64("row.text")).agg(
        min_hash_row.alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
