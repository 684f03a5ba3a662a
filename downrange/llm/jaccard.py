"""An exact Jaccard self-join on word shingles, with prefix filtering under several global orderings.

Two sets can only match if their prefixes overlap, and that holds under every shingle ordering.
Each additional ordering is an independent filter (Rong et al., "Efficient and Scalable Processing
of String Similarity Join", 2013). A matching pair is called a link. The steps:

1. Prefilter: drop documents with too many exclusive shingles to reach the similarity threshold.
2. Deduplicate the remaining documents into distinct texts (nodes) and count shingle frequencies.
3. Generate candidates from prefixes ordered rarest shingle first. Frequent lines and passages
   sort last, so they generate no candidates.
4. Group nodes into cells around a pivot node (``home``). A node also probes each larger cell with
   which it shares a prefix shingle early enough to match. All probes of a cell go into one probe
   cell, so a large cell is not shuffled again for each of its many small neighbours.
5. Split all cells into blocks of bounded size; a pair of blocks is a tile. Within a tile,
   intersect the filters of all orderings and verify the remaining candidates.

Grouping does not need every link. Nodes that match their pivot are already connected and are not
compared with each other, so a cluster of near duplicates costs one comparison per member.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downrange.llm.arrays import duplicate_masks
from downrange.llm.blocks import (
    BLOCKS,
    SHUFFLE_CHUNK_BYTES,
    bucket_count,
    assign_buckets,
    encode_buffered_blocks,
    reduce_buckets,
)
from downrange.llm.frames import (
    Columns,
    add_columns,
    join_lookup,
    map_chunks,
    map_groups,
    unique_column_name,
)
from downrange.llm.shingles import SimilarityRule, TileLinks, link_tile
from downrange.operators.graph import connected_components
from downrange.operators.skew import salted_join
from downrange.workspace import materialize, materialize_and_clean_up

_NO_OWNER = -1
_SCREENED_PREFIXES = 3
_LEAST_SCREENED_PERCENT = 10

# Target number of shingles per block, with each node counting as at least a thousand.
BLOCK_SHINGLES = 400_000
_LEAST_NODE_SHINGLES = 1_000

# Against a single pivot text, small blocks add no cost and spread a large cell over more tasks.
_VISITS_PER_BLOCK = 5

# Offset from a cell's id to the id of its probe cell.
_LOBBY = 2


def near_duplicate_groups(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Materialize :meth:`JaccardJoin.groups` and remove intermediate tables from the shared folder."""
    return materialize_and_clean_up(
        documents.sparkSession, lambda: JaccardJoin(documents, rule).groups()
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each group, unchanged.

    Exact duplicates of that row are dropped. Rows without words match nothing and are all kept.
    """
    keep_one_col = unique_column_name(documents, "_stays")
    digest_col = unique_column_name(documents, "_digest")
    duplicates = materialize_and_clean_up(
        documents.sparkSession, lambda: JaccardJoin(documents, rule).surplus()
    ).withColumnRenamed("stays_once", keep_one_col)
    join_keys = {"doc_id": F.col("doc_id"), "digest": F.col(digest_col)}
    flagged = join_lookup(
        documents.withColumn(digest_col, _digest()),
        duplicates,
        join_keys,
        fact_bytes=80,
    )
    deduplicated = flagged.where(F.col(keep_one_col).isNull())
    if not duplicates.where(keep_one_col).isEmpty():
        deduplicated = deduplicated.union(
            flagged.where(keep_one_col).dropDuplicates(["doc_id", digest_col])
        )
    return deduplicated.drop(keep_one_col, digest_col)


class JaccardJoin:
    """A similarity self-join that reads only the integer ``doc_id`` and ``text`` columns.

    Rows are compared by text alone, so duplicate rows match each other, and sharing an id does
    not make rows match. The constructor materializes the candidates in the shared folder; each
    method then verifies only the candidates it needs.
    """

    def __init__(
        self,
        documents: DataFrame,
        rule: SimilarityRule = SimilarityRule(),
        block_shingles: int = BLOCK_SHINGLES,
    ):
        self._rule = rule
        self._block_shingles = block_shingles
        documents = documents.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string")
        )
        with_sizes = add_columns(
            documents, "n_shingles long", lambda texts: [rule.sets(texts).sizes]
        )
        self._rows = materialize(
            with_sizes.select("doc_id", _digest().alias("digest"), "n_shingles")
        )
        self._nodes = materialize(
            _deduplicate_texts(_prefilter_documents(documents, self._rows, rule))
        )
        self._prefixes = materialize(
            _candidate_prefixes(_build_prefix_index(self._nodes, rule), rule)
        )
        self._seats = materialize(_seats(self._prefixes, self._nodes))

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        The component id is the smallest id in the row's connected component, including its own.
        It is null only if all those ids are null.
        """
        component_id = F.coalesce("first.doc_id", "doc_id").alias("component_id")
        return self._with_firsts(self._rows, "left").select(
            "doc_id", "n_shingles", component_id
        )

    def surplus(self) -> DataFrame:
        """Return each ``doc_id`` and text ``digest`` to drop; ``stays_once`` means keep one row."""
        is_representative = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
            F.col("digest") == F.col("first.digest")
        )
        return (
            self._with_firsts(self._rows.groupBy("doc_id", "digest").count(), "inner")
            .where(~is_representative | (F.col("count") > 1))
            .select("doc_id", "digest", is_representative.alias("stays_once"))
        )

    def link_counts(self) -> DataFrame:
        """Return ``doc_id``, ``representative_id`` and ``n_links`` for each input row.

        The representative is the smallest id with the same text; ``n_links`` counts the other
        matching rows. Unlike :meth:`groups`, this verifies every candidate, so its cost is
        quadratic in the number of distinct texts in a group.
        """

        def count_matches(tile, links):
            copies = tile["copies"].to_numpy()
            num_nodes = len(links.nodes)
            directions = (links.left, links.right), (links.right, links.left)
            match_counts = sum(
                np.bincount(source, copies[target], num_nodes)
                for source, target in directions
            )
            return links.nodes, match_counts.astype(np.int64)

        match_counts = self._compare_all("node long, partners long", count_matches)
        totals = match_counts.groupBy("node").agg(F.sum("partners").alias("partners"))
        per_text = self._nodes.join(totals, "node", "left").select(
            "digest",
            "first_id",
            (F.zeroifnull("partners") + F.col("copies") - 1).alias("n_links"),
        )
        return salted_join(self._rows, per_text, "digest", "left").select(
            "doc_id",
            F.coalesce("first_id", "doc_id").alias("representative_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` for each matching pair of distinct texts.

        The ids are the representatives from :meth:`link_counts`, with the smaller one on the left.
        """

        def extract_pairs(tile, links):
            ids = tile["first_id"].combine_chunks()
            return ids.take(links.left), ids.take(links.right), links.jaccard

        ids = F.sort_array(F.array("one", "other"))
        return self._compare_all(
            "one long, other long, jaccard double", extract_pairs
        ).select(ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard")

    def _with_firsts(self, df: DataFrame, how: str) -> DataFrame:
        """Add ``first``, a struct with the id and digest of each component's representative."""
        components = connected_components(self._spanning_links())
        sort_key = F.struct(
            F.col("first_id").isNull(), F.col("first_id").alias("doc_id"), "digest"
        )
        members = materialize(
            self._nodes.join(components, "node", "left").select(
                "digest", "first_id", F.coalesce("component", "node").alias("component")
            )
        )
        representatives = members.groupBy("component").agg(
            F.min(sort_key).alias("first")
        )
        by_text = salted_join(members, representatives, "component").select(
            "digest", "first"
        )
        return salted_join(df, by_text, "digest", how, sized_by=self._rows)

    def _spanning_links(self) -> DataFrame:
        """Return enough ``source``-``target`` edges to preserve all connected components."""
        edge_schema = "source long, target long"
        pivot_ids = self._seats.select(F.col("home").alias("node")).distinct()
        pivots = self._seats.join(pivot_ids, "node").withColumn(
            "cell", _cell_id("node", True)
        )
        members = self._seats.where("node <> home").withColumn(
            "cell", _cell_id("home", False)
        )
        pivot_cell_pairs = pivot_ids.select(
            _cell_id("node", False), _cell_id("node", True)
        )
        pivot_edges = materialize(
            self._compare(
                members.unionByName(pivots),
                pivot_cell_pairs,
                edge_schema,
                _all_edges,
                _VISITS_PER_BLOCK,
            )
        )

        is_connected = F.col("target").isNotNull() | (F.col("node") == F.col("home"))
        assignments = (
            self._seats.join(
                pivot_edges.withColumnRenamed("source", "node"), "node", "left"
            )
            .withColumn("cell", _cell_id("home", is_connected))
            .drop("target")
        )
        assignments, cell_pairs = self._meetings(assignments)
        needs_comparison = (F.col("left") != F.col("right")) | (F.col("left") % 2 == 0)
        return pivot_edges.union(
            self._compare(
                assignments,
                cell_pairs.where(needs_comparison),
                edge_schema,
                _spanning_edges,
            )
        )

    def _compare_all(
        self, schema: str, output_fn: Callable[[pa.Table, TileLinks], Columns]
    ):
        assignments = self._seats.withColumn("cell", _cell_id("home", False))
        return self._compare(*self._meetings(assignments), schema, output_fn)

    def _meetings(self, assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the assignments with probes added, and the cell pairs ``left`` <= ``right``.

        A cell is compared only with itself and its probe cell. Each candidate pair occurs once.
        """
        cells = assignments.select("node", "cell")
        cells = salted_join(
            cells, cells.groupBy("cell").agg(F.count("*").alias("crowd")), "cell"
        )
        max_match_size = self._rule.largest_partner(
            F.col("position"), F.col("size")
        ).alias("reach")
        entries = materialize(
            self._prefixes.join(cells, "node").select(
                "shingle",
                "node",
                "size",
                max_match_size,
                F.struct("crowd", "cell").alias("rank"),
            )
        )
        cell_stats = entries.groupBy("shingle", F.col("rank").alias("host")).agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.count("*").alias("nodes"),
        )
        probes = materialize(
            salted_join(entries, cell_stats, "shingle")
            .where("rank < host AND least_size <= reach AND size <= most_reach")
            .select("node", (F.col("host.cell") + _LOBBY).alias("cell"))
            .distinct()
        )
        probe_pairs = probes.select(F.col("cell") - _LOBBY, "cell")
        self_join_cells = cell_stats.where("nodes > 1 AND least_size <= most_reach")
        cell_pairs = probe_pairs.union(
            self_join_cells.select("host.cell", "host.cell")
        ).toDF("left", "right")
        return (
            assignments.unionByName(assignments.drop("cell").join(probes, "node")),
            cell_pairs.distinct(),
        )

    def _compare(
        self,
        assignments: DataFrame,
        cell_pairs: DataFrame,
        schema: str,
        output_fn: Callable[[pa.Table, TileLinks], Columns],
        split_factor: int = 1,
    ) -> DataFrame:
        """Split each cell pair into tiles of two blocks and apply ``output_fn`` to each tile's links."""
        weight = F.sum(F.greatest("size", F.lit(_LEAST_NODE_SHINGLES)))
        num_blocks = F.least(
            F.ceil(split_factor * weight / self._block_shingles), F.count("*")
        )
        block_counts = materialize(
            assignments.groupBy("cell").agg(num_blocks.alias("blocks"))
        )

        tiles = cell_pairs.toDF("left", "right")
        for side in ("left", "right"):
            block_indices = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
            tiles = tiles.join(
                block_counts.select("cell", block_indices).toDF(side, f"{side}_block"),
                side,
            )
        left, right = (
            F.struct(F.col(side).alias("cell"), F.col(f"{side}_block").alias("number"))
            for side in ("left", "right")
        )
        tile_key = ["left", "left_block", "right", "right_block"]
        tile_blocks = tiles.where(left <= right).select(
            *tile_key,
            (left == right).alias("diagonal"),
            F.explode(F.array_distinct(F.array(left, right))).alias("block"),
        )

        block = F.struct(
            "cell", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("number")
        )
        members = salted_join(assignments, block_counts, "cell").withColumn(
            "block", block
        )
        tile_rows = members.join(tile_blocks, "block").withColumn(
            "on_right", F.col("block") != left
        )
        # Repartition explicitly, or Spark may leave all tiles of a cell pair in one partition.
        tile_rows = tile_rows.drop("block").repartition(*tile_key)
        rule = self._rule
        return map_groups(
            tile_rows,
            tile_key,
            schema,
            lambda tile: output_fn(tile, link_tile(tile, rule)),
        )


def _prefilter_documents(
    documents: DataFrame, shingle_counts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the non-blank documents that may have a match, possibly with false positives."""
    total = shingle_counts.agg(F.sum("n_shingles")).first()[0] or 0
    is_candidate = (F.col("rows") > 1) | rule.in_prefix(
        F.zeroifnull("own"), F.col("size")
    )
    candidates = materialize(
        shingle_counts.where("n_shingles > 0")
        .groupBy("doc_id")
        .agg(F.count("*").alias("rows"), F.max("n_shingles").alias("size"))
        .join(_count_exclusive_shingles(documents, rule, total), "doc_id", "left")
        .where(is_candidate)
        .select("doc_id", F.lit(True).alias("suspect"))
    )
    flagged = join_lookup(documents, candidates, {"doc_id": F.col("doc_id")})
    return flagged.where(
        F.when(F.col("suspect"), F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    )


def _count_exclusive_shingles(
    documents: DataFrame, rule: SimilarityRule, total: int
) -> DataFrame:
    """Return ``own``, a lower bound on the number of shingles exclusive to each ``doc_id``.

    Sampling a hash range three times the prefix fraction is enough to rule out most documents.
    Collisions between truncated keys can only lower the bound, as can an id equal to ``_NO_OWNER``.
    """
    sample_percent = np.clip(
        _SCREENED_PREFIXES * (100 - rule.percent), _LEAST_SCREENED_PERCENT, 100
    )
    max_hash = (2**64 - 1) * int(sample_percent) // 100
    num_buckets = bucket_count(total * sample_percent / 100)

    def sample_distinct_shingles(chunks):
        for chunk in chunks:
            shingle_sets = rule.sets(chunk["text"])
            sampled = shingle_sets.where(shingle_sets.values <= max_hash)
            is_duplicate, seen_before = duplicate_masks(sampled.values)
            doc_ids = chunk["doc_id"].fill_null(_NO_OWNER).to_numpy()[sampled.owners]
            doc_ids[is_duplicate] = _NO_OWNER
            distinct_indices = np.append(
                np.flatnonzero(~is_duplicate),
                np.flatnonzero(is_duplicate & ~seen_before),
            )
            keys = sampled.values[distinct_indices]
            yield assign_buckets(keys, num_buckets), keys.astype(np.uint32), doc_ids[
                distinct_indices
            ]

    def encode_partition(chunks):
        return encode_buffered_blocks(sample_distinct_shingles(chunks), num_buckets)

    def count_exclusive(_, keys, doc_ids):
        is_duplicate, _ = duplicate_masks(keys)
        return np.unique(
            doc_ids[~is_duplicate & (doc_ids != _NO_OWNER)], return_counts=True
        )

    blocks = map_chunks(documents, BLOCKS, encode_partition, SHUFFLE_CHUNK_BYTES)
    counts = reduce_buckets(
        blocks, (np.uint32, np.int64), "doc_id long, own long", count_exclusive
    )
    return counts.groupBy("doc_id").agg(F.sum("own").alias("own"))


def _deduplicate_texts(documents: DataFrame) -> DataFrame:
    return (
        documents.groupBy("text")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns({"digest": _digest(), "node": F.monotonically_increasing_id()})
    )


def _build_prefix_index(nodes: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each ``node`` and its ``size`` with the ``position`` of each shared prefix ``shingle``."""

    def explode_shingles(chunks):
        for chunk in chunks:
            shingle_sets = rule.sets(chunk["text"])
            row_indices = shingle_sets.owners
            yield chunk["node"].take(row_indices), shingle_sets.sizes[
                row_indices
            ], shingle_sets.values.view(np.int64)

    schema = "node long, size long, shingle long"
    postings = map_chunks(nodes.select("node", "text"), schema, explode_shingles)
    shared_shingles = postings.groupBy("shingle").count().where("count > 1")
    # A node's exclusive shingles sort first and are omitted, so count positions from the end.
    descending_window = Window.partitionBy("node").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    position = F.col("size") - F.row_number().over(descending_window)
    return materialize(
        salted_join(postings, shared_shingles, "shingle")
        .select("node", "size", "shingle", position.alias("position"))
        .where(rule.in_prefix(F.col("position"), F.col("size")))
    )


def _candidate_prefixes(prefixes: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the prefix entries that can form a candidate pair, each with its shingle's ``leader``.

    The leader has the fewest rarer shingles, so it is the least modified of a set of near
    duplicates. Leaders of longer posting lists sort first.
    """
    in_short_prefix = rule.in_short_prefix(F.col("position"), F.col("size"))
    best_entry = F.min(F.struct("position", -F.col("size"), "node"))
    leader = F.struct(
        (-F.floor(F.log2(F.count("*")))).alias("crowd"), best_entry.alias("entry")
    )
    leaders = (
        prefixes.groupBy("shingle")
        .agg(
            leader.alias("leader"),
            ((F.count("*") > 1) & F.bool_or(in_short_prefix)).alias("meets"),
        )
        .where("meets")
    )
    return salted_join(prefixes, leaders.drop("meets"), "shingle")


def _seats(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each candidate node with its text, ``prefix`` and pivot (``home``, its first leader)."""
    pivot = F.min("leader")["entry"]["node"].alias("home")
    return (
        prefixes.groupBy("node")
        .agg(
            F.max("size").alias("size"),
            pivot,
            F.collect_list("shingle").alias("prefix"),
        )
        .join(nodes.drop("digest"), "node")
    )


def _cell_id(pivot_col: str, is_connected: Column | bool) -> Column:
    """Return a pivot's cell id: odd for nodes known to be connected to it, even otherwise."""
    return 2 * _LOBBY * F.col(pivot_col) + F.lit(is_connected).cast("long")


def _all_edges(_: pa.Table, links: TileLinks) -> Columns:
    return links.nodes[links.left], links.nodes[links.right]


def _spanning_edges(_: pa.Table, links: TileLinks) -> Columns:
    roots = links.nodes[links.roots()]
    return links.nodes[roots != links.nodes], roots[roots != links.nodes]


def _digest() -> Column:
    return F.unhex(F.sha2(F.col("text").cast("string"), 256))
