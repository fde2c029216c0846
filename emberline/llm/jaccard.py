"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

1. A prefilter drops documents with too many unshared shingles, and identical sets are deduplicated.
2. Prefix filtering: if a set needs an overlap of T, its prefix is its ``size - T + 1`` rarest shingles, and the prefixes
   of any two similar sets intersect. Each shingle maps to a *neighbourhood*, keyed by the first set that contains it
   (the anchor), and a set is assigned to the neighbourhoods of its prefix. Near duplicates map to the same few
   anchors, so a set is shuffled a few times rather than once per shingle.
3. Each neighbourhood is searched with DivideSkip. A large one is split into overlapping blocks, which connects its near
   duplicates at linear cost. Then only the sets outside its largest component are searched against all of its blocks.

Pairs are never enumerated: a block returns at most one edge per set. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from emberline.llm.arrays import flatten_list_array
from emberline.llm.components import connected_components
from emberline.llm.corpus import (
    Materializer,
    broadcast_if_small,
    temp_column_name,
    in_few_files,
    intermediate_tables,
    join_document_records,
)
from emberline.llm.divide_skip import merge_similar_sets
from emberline.llm.shingles import find_duplicate_candidates, shingle_sets
from emberline.session import get_shuffle_partitions
from emberline.storage import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BLOCK_SHINGLES = 250_000
# Each search also scans every other set in its block, so blocks are capped at about this many sets, however small.
_BLOCK_SETS = 128
_CUTS = 2


def near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per row, labelling each connected component by its smallest id.

    Text is split on ASCII whitespace, with A to Z lower-cased. A document's set consists of its distinct shingles of
    ``width`` words, or its whole text if that is shorter. Two documents match if their Jaccard similarity is at least
    ``percent`` percent. ``block_shingles`` limits the memory used per search and does not affect the result.

    A null or blank text has an empty set and matches nothing. Duplicate rows match each other and each gets an output
    row. Rows with a null id are matched as usual; ``component_id`` is null if no member has an id.
    """
    with _self_join(docs, width, percent, block_shingles) as join:
        components = join.keep(
            join.leaders().select(
                "fingerprint", col("first.doc_id").alias("component_id")
            )
        )
    joined = shingle_sets(docs, width).join(components, "fingerprint", "left")
    return joined.select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each group from :func:`near_duplicate_groups`.

    Duplicate rows are reduced to one. Null and blank texts match nothing, so all are kept. Null ids sort last.
    """
    with _self_join(docs, width, percent, block_shingles) as join:
        members = join.suspects.join(join.store(join.leaders()), "fingerprint")
        decisions = members.groupBy(
            "doc_id", "text_hash", (_document_sort_key() == col("first")).alias("stays")
        ).count()
        affected = join.keep(decisions.filter("NOT stays OR count > 1").drop("count"))
    decision_col = temp_column_name()
    annotated = join_document_records(docs, broadcast_if_small(affected), decision_col)
    deduplicated = annotated.filter(col(decision_col).isNull())
    if not affected.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            annotated.filter(col(decision_col)["stays"]).dropDuplicates([decision_col])
        )
    return deduplicated.drop(decision_col)


def _document_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


@contextmanager
def _self_join(
    docs: DataFrame, width: int, percent: int, block_shingles: int
) -> Iterator["_SelfJoin"]:
    """Yield a self-join over the rows that pass the prefilter. Its intermediate tables are deleted on exit."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent between 1 and 100")
    with intermediate_tables(docs.sparkSession) as store:
        candidates = shingle_sets(
            find_duplicate_candidates(docs, width, percent), width
        )
        candidates = store(candidates.withColumn("node", monotonically_increasing_id()))
        with_compaction = partial(in_few_files, n_rows=candidates.count())
        yield _SelfJoin(
            candidates,
            percent,
            block_shingles,
            store,
            with_compaction(store),
            with_compaction(materialize),
        )


@dataclass(frozen=True)
class _SelfJoin:
    """Stages of a similarity self-join. Aggregates are materialized before joining so Spark can split skewed keys.

    ``store_large`` materializes shingle-level tables, ``store`` set-level tables, and ``keep`` final results.
    """

    suspects: DataFrame
    percent: int
    block_shingles: int
    store_large: Materializer
    store: Materializer
    keep: Materializer

    def leaders(self) -> DataFrame:
        """Map each set's ``fingerprint`` to ``first``, the sort key of its component's canonical document."""
        distinct = self.suspects.groupBy("fingerprint").agg(
            F.min("node").alias("node"), F.min(_document_sort_key()).alias("first")
        )
        nodes = self.store(distinct)
        sets = self.suspects.join(
            broadcast_if_small(nodes.select("node")), "node", "semi"
        )

        nodes = self.store(
            _with_root(nodes, self._components(sets.select("node", "size", "shingles")))
        )
        canonical_docs = self.store(
            nodes.groupBy("root").agg(F.min("first").alias("first"))
        )
        return (
            nodes.select("fingerprint", "root")
            .join(canonical_docs, "root")
            .drop("root")
        )

    def _components(self, sets: DataFrame) -> DataFrame:
        members = self._neighbourhoods(sets)
        total_load = F.sum("load")
        layouts = members.groupBy("anchor").agg(
            when(total_load > self.block_shingles, self._blocks(_CUTS * total_load))
            .otherwise(1)
            .alias("blocks"),
            max_by("node", "typicality").alias("hub"),
            count("*").alias("sets"),
        )
        layouts = self.store(layouts.filter("sets > 1").drop("sets"))

        # Independent hash partitionings give overlapping blocks, which connects mutual near duplicates. The most typical
        # set (the hub) is replicated to every block to connect sets that are similar only to a common original.
        is_hub = col("node") == col("hub")
        block_ids = array_distinct(
            array(
                *(pmod(xxhash64("node", lit(seed)), "blocks") for seed in range(_CUTS))
            )
        )
        tile = explode(
            when(is_hub, sequence(lit(0), col("blocks") - 1)).otherwise(block_ids)
        ).alias("tile")
        blocks = members.join(layouts, "anchor").select(
            "anchor",
            tile,
            "node",
            col("node").alias("root"),
            lit(0).alias("side"),
            is_hub.alias("leads"),
        )
        roots = connected_components(self._search(blocks, sets), self.store)

        split_anchors = layouts.filter("blocks > 1")
        if split_anchors.isEmpty():
            return roots
        tiles = self._stray_tiles(
            self.store(_with_root(members.join(split_anchors, "anchor", "semi"), roots))
        )
        new_edges = self.store(self._search(tiles, sets))
        return (
            roots
            if new_edges.isEmpty()
            else connected_components(roots.union(new_edges), self.store)
        )

    def _blocks(self, load: Column) -> Column:
        return ceil(load / self.block_shingles)

    def _neighbourhoods(self, sets: DataFrame) -> DataFrame:
        """Return ``(anchor, node, load, typicality)`` rows such that any two similar sets share an anchor."""
        postings = sets.select("node", "size", explode("shingles").alias("shingle"))
        shingle_stats = postings.groupBy("shingle").agg(
            count("*").alias("holders"), F.min("node").alias("anchor")
        )
        shared_postings = postings.join(
            self.store_large(shingle_stats.filter("holders > 1")), "shingle"
        )
        frequency_window = Window.partitionBy("node").orderBy(
            desc("holders"), desc("anchor")
        )
        counts = shared_postings.groupBy("node", "size", "holders", "anchor").count()
        typicality = F.sum(col("holders") * col("count")).over(
            Window.partitionBy("node")
        ) / col("size")
        cumulative = counts.withColumns(
            {"covered": F.sum("count").over(frequency_window), "typicality": typicality}
        )
        prefixes = cumulative.filter(100 * col("covered") >= self.percent * col("size"))
        load = greatest("size", lit(self.block_shingles // _BLOCK_SETS))
        return self.store(
            prefixes.select(
                "anchor", "node", load.alias("load"), "typicality"
            ).distinct()
        )

    def _stray_tiles(self, members: DataFrame) -> DataFrame:
        """Pair each block of residual sets (those outside the largest component) with every block in its neighbourhood."""
        components = members.groupBy("anchor", "root").agg(F.sum("load").alias("load"))
        layouts = components.groupBy("anchor").agg(
            F.max(struct("load", "root"))["root"].alias("main_root"),
            self._blocks(F.max("load")).alias("main_blocks"),
            self._blocks(F.sum("load") - F.max("load")).alias("stray_blocks"),
        )
        n_residual = col("stray_blocks")
        n_main = col("main_blocks")
        is_residual = col("root") != col("main_root")
        node_hash = xxhash64("node")
        side = when(is_residual, pmod(node_hash, n_residual)).otherwise(
            n_residual + pmod(node_hash, n_main)
        )
        paired_blocks = sequence(
            lit(0), when(is_residual, n_residual + n_main).otherwise(n_residual) - 1
        )
        assignments = members.join(
            self.store(layouts.filter(n_residual > 0)), "anchor"
        ).select(
            "anchor",
            "node",
            "root",
            side.alias("side"),
            (~is_residual).alias("leads"),
            explode(paired_blocks).alias("other"),
        )
        tile = shiftleft(least("side", "other"), 32) + greatest("side", "other")
        return assignments.select(
            "anchor", tile.alias("tile"), "node", "root", "side", "leads"
        )

    def _search(self, tiles: DataFrame, sets: DataFrame) -> DataFrame:
        """Find edges between the roots of similar sets per ``(anchor, tile)``, trying sets flagged ``leads`` first."""
        percent = self.percent

        def find_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by(
                [("leads", "descending"), ("side", "ascending"), ("node", "ascending")]
            )
            old_roots = tile["root"].to_numpy()
            new_roots = merge_similar_sets(
                *flatten_list_array(tile["shingles"]),
                old_roots,
                tile["side"].to_numpy(),
                percent,
            )
            return pa.table(
                {
                    "node": old_roots[old_roots != new_roots],
                    "root": new_roots[old_roots != new_roots],
                }
            )

        tiled_sets = sets.select("node", "shingles").join(
            broadcast_if_small(self.store(tiles)), "node"
        )
        # Assign a neighbourhood's blocks to consecutive partitions, since hashing them would cause skew.
        n_partitions = get_shuffle_partitions(sets.sparkSession)
        partition_key = F.hash("anchor", shiftright("tile", 32)) + col("tile")
        partitioned = tiled_sets.withColumn(
            "task", pmod(partition_key, lit(n_partitions)).cast("int")
        ).repartitionById(n_partitions, "task")
        return partitioned.groupBy("task", "anchor", "tile").applyInArrow(
            find_edges, "node long, root long"
        )
