"""An exact Jaccard self-join, as a blocked sparse product of the document-by-shingle matrix.

1. Documents with identical shingle sets are deduplicated into one row of the matrix.
2. Prefix filtering: a set's size bounds how many of its shingles a match may lack, so linked rows
   must share one of their rarest shingles. Rows connected by such shingles form a block on the
   product's diagonal. Pairs outside these blocks are below the threshold and are never computed.
3. Each block is partitioned into strips of similar set size and bounded weight. Two strips whose
   sizes allow a link form a tile, for which one task computes the exact overlap counts.
4. Each tile returns a spanning forest and link counts instead of the matching pairs.
5. A block with many strips is first compared against only a few of them. Rows connected in that
   pass need no tiles among themselves, so a large cluster of near-duplicates takes linear time.
6. If many rows remain unconnected, e.g. due to boilerplate, the block is split again using the
   frequencies of all its shingles. That costs more per row than step 2, but prunes far more pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.kernels import label_components
from matchlake.llm.batches import from_list_array, map_texts, to_list_array
from matchlake.llm.rows import doc_key, select_keyed_texts, materialize_compact
from matchlake.llm.shingles import count_overlaps, build_shingle_sets
from matchlake.operators.graphs import connected_components
from matchlake.operators.lookups import join_lookups
from matchlake.operators.reuse import broadcast_if_small, release_materialized

# Target number of shingles per strip. Each row adds a fixed overhead, which also caps the row count.
STRIP_WEIGHT = 2**19
_ROW_WEIGHT = 384

# Number of strips per size band that every row of a block is compared against in the first pass.
FIRST_LANES = 8
_ALL_LANES = 2**62

# A block is split again if more than this many strips lie outside its largest component.
CROWDED_STRIPS = 16


@dataclass(frozen=True)
class _SizeBounds:
    """Prefix-filter bounds derived from a set's size at a similarity threshold of ``percent``."""

    percent: int

    def _least_overlap(self, size: int) -> int:
        return -(-size * self.percent // 100)

    def _margin(self, size: int) -> int:
        return min(size // 10 + 1, self._least_overlap(size))

    def prefix(self, size: int) -> int:
        """Return the prefix length that covers the first ``_margin`` shingles shared with a match."""
        return size - self._least_overlap(size) + self._margin(size)

    def meetings(self, size: int) -> int:
        """Return the minimum overlap between this set's prefix and the prefix of any match."""
        return self._margin(self._least_overlap(size))


def _build_set_profiles(texts: DataFrame, width: int, bounds: _SizeBounds) -> DataFrame:
    """Return each row's ``node`` id and its set's ``size``, ``digest``, ``prefix``, ``meetings``."""

    def profile_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(batch, width)
        fields = {
            "size": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "prefix": to_list_array(
                [shingles[: bounds.prefix(len(shingles))] for shingles in shingle_sets]
            ),
            "meetings": [bounds.meetings(len(shingles)) for shingles in shingle_sets],
        }
        return pa.record_batch(fields).to_struct_array()

    profile_col = map_texts(
        profile_batch,
        "size bigint, digest binary, prefix array<bigint>, meetings bigint",
    )
    profiles = texts.select("doc", profile_col.alias("set")).select("doc", "set.*")
    return materialize_compact(
        profiles.withColumn("node", F.monotonically_increasing_id())
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Keep one profile per non-empty set, with its number of ``copies`` and their ``first_doc``."""
    representative = F.first(
        F.struct("node", "doc", "size", "prefix", "meetings")
    ).alias("one")
    duplicate_aggs = F.count("*").alias("copies"), F.min("doc").alias("first_doc")
    grouped = (
        profiles.filter("size > 0")
        .groupBy("digest")
        .agg(representative, *duplicate_aggs)
    )
    return materialize_compact(grouped.select("digest", "one.*", "copies", "first_doc"))


def _with_shingles(texts: DataFrame, members: DataFrame, width: int) -> DataFrame:
    shingles = map_texts(
        lambda batch: to_list_array(build_shingle_sets(batch, width)), "array<bigint>"
    )
    return (
        texts.dropDuplicates(["doc"])
        .join(members, "doc")
        .withColumn("shingles", shingles)
    )


def _select_prefix_shingles(sets: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return each ``node`` with every ``shingle`` that could be the rarest it shares with a match.

    Matching sets share at least ``meetings`` of their ``shingles``, so one of those remains after
    each drops its ``meetings - 1`` most frequent. This filters out boilerplate and common phrases.
    The SQL ``extra_exprs`` can reference ``n_shared`` (how many of the node's shingles also occur
    in other rows), ``place`` (the shingle's rarity rank among them) and ``overlaps`` (the sum of
    their frequencies).
    """
    exploded = sets.select("node", "meetings", F.explode("shingles").alias("shingle"))
    # Materializing makes this side shuffle too, which lets Spark split the join on a skewed shingle.
    shingle_counts = materialize_compact(
        exploded.groupBy("shingle").count().filter("count > 1")
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias(
        "shared"
    )
    prefix_expr = "slice(shared.shingle, 1, n_shared - meetings + 1)"
    prefix_shingles = materialize_compact(
        exploded.join(shingle_counts, "shingle")
        .groupBy("node", "meetings")
        .agg(by_rarity, F.sum("count").alias("overlaps"))
        .withColumn("n_shared", F.size("shared"))
        .filter("n_shared >= meetings")
        .selectExpr("*", f"posexplode({prefix_expr}) AS (place, shingle)")
        .selectExpr("node", "shingle", *extra_exprs)
    )
    release_materialized(shingle_counts)
    return prefix_shingles


def _blocks(hub_edges: DataFrame) -> DataFrame:
    """Assign a ``block`` to each ``node`` that is connected to another through ``hub`` edges."""
    return connected_components(hub_edges.selectExpr("node AS a", "hub AS b")).toDF(
        "node", "block"
    )


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Assign a ``block`` to each ``node`` that passes the prefix filter. No link crosses blocks."""
    prefix_shingles = _select_prefix_shingles(
        sets.withColumnRenamed("prefix", "shingles")
    )
    hubs = materialize_compact(
        prefix_shingles.groupBy("shingle").agg(F.min("node").alias("hub"))
    )
    blocks = _blocks(prefix_shingles.join(hubs, "shingle"))
    release_materialized(prefix_shingles, hubs)
    return blocks


def _refine_blocks(
    texts: DataFrame, members: DataFrame, width: int, percent: int
) -> DataFrame:
    """Reassign ``members`` to finer blocks using their full sets, dropping rows that cannot link.

    Applies positional filtering (Xiao et al., 2008): the overlap of two rows is bounded by the
    shingles each has remaining (``ahead``) from their rarest common shingle on. A shingle therefore
    connects rows only if one of them has enough remaining to match a set of its own size, and it
    connects only those that have enough remaining to match the smallest such row.

    The block id is the node id of its most central row, which is often the original of the others.
    """
    nodes = members.drop("block")
    min_overlap_expr = f"(size * {percent} + 99) div 100 AS meetings"
    sets = materialize_compact(
        _with_shingles(texts, nodes, width).selectExpr(
            "node", min_overlap_expr, "shingles"
        )
    )
    prefix_shingles = _select_prefix_shingles(
        sets, "overlaps", "n_shared - place AS ahead"
    )
    with_sizes = prefix_shingles.join(nodes.select("node", "size"), "node")
    positional_filter = f"ahead * {100 + percent}L >= {percent} * (size + {{}})".format
    by_shingle = with_sizes.filter(positional_filter("size")).groupBy("shingle")
    hubs = materialize_compact(
        by_shingle.agg(F.min("node").alias("hub"), F.min("size").alias("smallest"))
    )
    blocks = _blocks(
        with_sizes.join(hubs, "shingle").filter(positional_filter("smallest"))
    )
    overlaps = prefix_shingles.select("node", "overlaps").distinct()
    refined = materialize_compact(nodes.join(blocks, "node").join(overlaps, "node"))
    release_materialized(sets, prefix_shingles, hubs)
    central_node = F.expr("max_by(node, overlaps / sqrt(size)) AS centre")
    with_centres = join_lookups(
        refined,
        ["node"],
        {"block": materialize_compact(refined.groupBy("block").agg(central_node))},
    )
    return with_centres.selectExpr(*nodes.columns, "centre AS block")


def _with_partner_strips(
    members: DataFrame, percent: int, first_lanes: int
) -> DataFrame:
    """Add each row's ``strip`` and the ``partners`` strips that may contain its matches.

    Rows in each size band are hash-partitioned into lanes; the row whose node id is the block id
    always goes to lane 0. Two strips are paired only if at least one is among the ``first_lanes``
    and at least one holds rows that are not already ``joined``.
    """
    # Bands are slightly wider than the maximum size ratio of a match, so links span at most two.
    members = members.withColumn(
        "band", F.floor(F.log("size") / math.log(100 / percent + 0.01))
    )
    band_stats = broadcast_if_small(
        members.groupBy("block", "band", "joined").agg(
            F.ceil(F.sum(F.col("size") + _ROW_WEIGHT) / STRIP_WEIGHT).alias("lanes"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
    )
    member_cols = ["doc", "node", "size", "copies", "block"]
    lane_expr = "if(node = block, 0, pmod(xxhash64(node), lanes))"
    strip_expr = f"struct(band, joined, {lane_expr} AS lane) AS strip"
    partner_lanes_expr = f"sequence(0, if(strip.lane < {first_lanes}, lanes, least(lanes, {first_lanes})) - 1)"
    partner_strips_expr = (
        f"transform({partner_lanes_expr}, lane -> struct(band, joined, lane AS lane))"
    )
    return materialize_compact(
        members.join(band_stats, ["block", "band", "joined"])
        .selectExpr(
            *member_cols, strip_expr, "explode(array(band - 1, band, band + 1)) AS band"
        )
        .join(band_stats, ["block", "band"])
        .filter(
            f"100 * size >= {percent} * smallest AND 100 * largest >= {percent} * size"
        )
        .filter("NOT (joined AND strip.joined)")
        .groupBy(*member_cols, "strip")
        .agg(F.expr(f"flatten(collect_list({partner_strips_expr})) AS partners"))
    )


def _tile_links(
    texts: DataFrame, members: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return each linked ``node`` per tile, with its component ``leader`` and ``links`` count."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        sets = from_list_array(tile["shingles"].combine_chunks())
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        left_rows, right_rows = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
        )
        left_sets = [sets[row] for row in left_rows]
        is_diagonal = np.array_equal(left_rows, right_rows)
        src = dst = np.zeros(0, int)
        if len(left_rows) and len(right_rows):
            overlaps = count_overlaps(
                left_sets,
                left_sets if is_diagonal else [sets[row] for row in right_rows],
            )
            scaled_sizes = percent * np.array([len(shingles) for shingles in sets])
            is_match = (
                overlaps * (100 + percent)
                >= scaled_sizes[left_rows, None] + scaled_sizes[right_rows]
            )
            src, dst = np.nonzero(np.triu(is_match, 1) if is_diagonal else is_match)
            src, dst = left_rows[src], right_rows[dst]
        link_counts = np.bincount(src, copies[dst], len(sets)) + np.bincount(
            dst, copies[src], len(sets)
        )
        roots = nodes[label_components(src, dst, len(sets))]
        forest = pa.table(
            {"node": nodes, "leader": roots, "links": link_counts.astype(np.int64)}
        )
        return forest.filter(link_counts > 0)

    exploded = _with_shingles(texts, members, width).selectExpr(
        "node", "copies", "block", "strip", "shingles", "explode(partners) AS other"
    )
    tile_rows = exploded.selectExpr(
        "node",
        "copies",
        "shingles",
        "struct(block, least(strip, other) AS low, greatest(strip, other) AS high) AS tile",
        "strip <= other AS is_left",
        "strip >= other AS is_right",
    )
    return materialize_compact(
        tile_rows.groupBy("tile").applyInArrow(
            compare_tile, "node bigint, leader bigint, links bigint"
        )
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.selectExpr("node AS a", "leader AS b"))


def _with_component_flags(members: DataFrame, links: DataFrame) -> DataFrame:
    """Flag rows in their block's largest component as ``joined``, and flag ``crowded`` blocks."""
    labelled = materialize_compact(
        members.join(_find_components(links), "node", "left")
    )
    component_weights = labelled.groupBy("block", "label").agg(
        F.expr(f"sum(size + {_ROW_WEIGHT}) AS weight")
    )
    linked_weight_expr = "if(label IS NULL, 0, weight)"
    block_stats = component_weights.groupBy("block").agg(
        F.expr(f"max_by(label, {linked_weight_expr}) AS main"),
        F.expr(
            f"sum(weight) - max({linked_weight_expr}) > {CROWDED_STRIPS * STRIP_WEIGHT} AS crowded"
        ),
    )
    flagged = labelled.join(broadcast_if_small(block_stats), "block")
    return flagged.withColumn("joined", F.expr("(label = main) IS TRUE"))


def _find_block_links(
    texts: DataFrame,
    members: DataFrame,
    width: int,
    percent: int,
    first_lanes: int,
    allow_refinement: bool = True,
) -> DataFrame:
    """Run ``_tile_links`` on enough tiles to connect all matching rows in every block."""
    with_strips = _with_partner_strips(
        members.withColumn("joined", F.lit(False)), percent, first_lanes
    )
    links = _tile_links(texts, with_strips, width, percent)
    remaining = with_strips.filter(F.col("strip.lane") >= first_lanes).select(
        members.columns
    )
    if remaining.isEmpty():
        return links
    remaining = _with_component_flags(remaining, links)
    to_refine = remaining.filter("crowded").select(members.columns)
    if allow_refinement and not to_refine.isEmpty():
        refined = _refine_blocks(texts, to_refine, width, percent)
        links = links.union(
            _find_block_links(texts, refined, width, percent, first_lanes, False)
        )
        remaining = remaining.filter("NOT crowded")
    with_strips = _with_partner_strips(remaining, percent, _ALL_LANES)
    return (
        links
        if with_strips.isEmpty()
        else links.union(_tile_links(texts, with_strips, width, percent))
    )


def cluster_by_jaccard(
    docs: DataFrame, width: int = 5, percent: int = 80, count_links: bool = False
) -> DataFrame:
    """Cluster documents by linking those with a shingle Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words
    is a single shingle; a null or blank text has no shingles and matches nothing. For each row,
    returns its ``doc`` key (see ``doc_key``), ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in its connected component, including its own) and ``is_first``, which is true for
    the smallest ``doc`` in each component. ``count_links`` adds ``n_links``, the number of other
    rows linked directly. This requires every tile of a block, so it takes time quadratic in the
    number of distinct texts in a cluster.

    Duplicate rows are linked to each other. A row with a null id is linked like any other, but
    never supplies the component id. Other columns are ignored, and empty input gives empty output.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity is from 1 to 100"
        )
    texts = select_keyed_texts(docs)
    profiles = _build_set_profiles(texts, width, _SizeBounds(percent))
    doc_digests = materialize_compact(profiles.select("node", "doc", "size", "digest"))
    distinct_sets = _deduplicate_sets(profiles)
    release_materialized(profiles)
    block_members = distinct_sets.select("node", "doc", "size", "copies").join(
        _assign_blocks(distinct_sets), "node"
    )
    first_lanes = _ALL_LANES if count_links else FIRST_LANES
    links = _find_block_links(
        texts, materialize_compact(block_members), width, percent, first_lanes
    )

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_sets = materialize_compact(
        distinct_sets.join(_find_components(links), "node", "left")
        .filter("label IS NOT NULL OR copies > 1")
        .join(degrees, "node", "left")
        .selectExpr(
            "digest",
            "first_doc",
            "ifnull(label, node) AS label",
            "ifnull(links, 0) + copies - 1 AS links",
        )
    )
    representatives = materialize_compact(
        linked_sets.groupBy("label").agg(F.min("first_doc").alias("first"))
    )
    clusters = materialize_compact(
        join_lookups(linked_sets, ["digest"], {"label": representatives}).select(
            "digest", "first", "links"
        )
    )
    release_materialized(distinct_sets, links, linked_sets, representatives)
    return join_lookups(doc_digests, ["node"], {"digest": clusters}).selectExpr(
        "doc",
        "doc.id AS doc_id",
        "size AS n_shingles",
        "ifnull(first, doc).id AS component_id",
        "ifnull(first, doc) = doc AS is_first",
        *(["ifnull(links, 0) AS n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the full row with the smallest id from each ``cluster_by_jaccard`` component.

    Null and blank texts match nothing, so they are kept, once per distinct id and text.
    """
    representatives = (
        cluster_by_jaccard(docs, width, percent)
        .filter("is_first")
        .select("doc")
        .distinct()
    )
    keyed_docs = docs.select(doc_key().alias("doc"), F.struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["doc"])
        .join(representatives, "doc", "left_semi")
        .select("row.*")
    )
