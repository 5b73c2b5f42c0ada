"""An exact self-join on the Jaccard similarity of word shingles, using T-occurrence search.

1. Exact duplicates are removed, and each text is converted to a set of shingles, rarest first.
2. Prefix filtering: two similar sets must share a shingle in their prefixes. Each prefix shingle
   maps to a *block* keyed by its smallest document id, and a set is sent once to each block that
   its prefix maps to. A cluster of near duplicates maps to the same few blocks.
3. Within a block, DivideSkip finds the sets that reach the required overlap.

A block that is too large for one task is split into tiles. To find classes (connected components),
each of its sets is first assigned to just two tiles, which connects a cluster of any size in linear
time. The sets outside the block's largest class are then compared against every tile, so that no
link between classes is missed.

If a block holds several large classes, each of their sets is first compared with the union of every
other large class. Sets below the required overlap with every union skip comparison with each other.
"""

from collections.abc import Callable
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr

from tapeline.llm.exact_dedup import drop_exact_duplicates, find_duplicates, text_key
from tapeline.llm.overlap_search import OverlapSearch
from tapeline.llm.selection import anti_join
from tapeline.llm.shingles import build_ordered_sets
from tapeline.operators.components import connected_components
from tapeline.operators.joins import join_lookup, join_salted
from tapeline.session import materialize

# For tile sizing, a set counts as one extra document per this many shingles.
_SHINGLES_PER_PLACE = 2048
# Per-document overhead in a task, excluding the text.
_BYTES_PER_ROW = 100


class JaccardJoin:
    """Links documents whose shingle sets have at least the given Jaccard similarity.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than a
    shingle forms a single shingle. A text that is null or has no words is never linked. The
    threshold is inclusive. Rows with a null id are dropped, since no link could reference them.
    Rows that share an id are each reported, and belong to the same class.
    """

    def __init__(
        self,
        docs: DataFrame,
        words_per_shingle: int = 5,
        similarity: float = 0.75,
        tile_size: int = 128,
    ):
        if not 0 < similarity <= 1 or min(words_per_shingle, tile_size) < 1:
            raise ValueError("similarity must be in (0, 1], and both sizes positive")
        self._similarity = Fraction(similarity).limit_denominator(10**6)
        self._tile_size = tile_size

        docs = docs.select(col("doc_id").cast("long"), "text").filter(
            "doc_id IS NOT NULL"
        )
        duplicates = materialize(find_duplicates(docs).drop("sha256"))
        bytes_expr = expr(f"nvl(sum(n_bytes + {_BYTES_PER_ROW}), 0)")
        [total_bytes] = duplicates.filter("kept").agg(bytes_expr).first()
        texts = drop_exact_duplicates(docs, duplicates).withColumn("key", text_key())
        sets = materialize(
            build_ordered_sets(texts, total_bytes, words_per_shingle, self._similarity)
        )

        sizes = sets.selectExpr("doc_id AS keep_id", "key", "size")
        self._members = join_salted(duplicates, sizes, ["keep_id", "key"]).selectExpr(
            "doc_id", "size AS n_shingles", "IF(size = 0, doc_id, keep_id) AS text_id"
        )
        self._sets = sets.filter("shared IS NOT NULL").drop("key")
        self._blocks = materialize(self._assign_blocks())

    def members(self) -> DataFrame:
        """Return ``doc_id, n_shingles`` and ``text_id``, the smallest id with the same text."""
        return self._members

    def classes(self) -> DataFrame:
        """Return ``doc_id, n_shingles`` and ``component_id``, the smallest id in the component."""
        tile_counts = materialize(
            self._tile_counts(self._blocks, "block").filter("tiles > 1")
        )
        two_tiles = ", ".join(
            f"pmod(xxhash64(doc_id, {seed}), nvl(tiles, 1))" for seed in (1, 2)
        )
        assignments = join_lookup(
            self._blocks, tile_counts, ["block"], "left"
        ).selectExpr(
            "block",
            "doc_id",
            "doc_id AS label",
            f"explode(array_distinct(array({two_tiles}))) AS cell",
        )
        roots = self._connect(assignments)
        labelled = _relabel(self._members.withColumnRenamed("text_id", "label"), roots)

        tiled = join_lookup(
            self._blocks, tile_counts.select("block"), ["block"], "left_semi"
        )
        tiled = _relabel(tiled.withColumn("label", col("doc_id")), roots)
        assignments = materialize(
            self._meet_all_tiles(self._mark_settled(materialize(tiled)))
        )
        if not assignments.isEmpty():
            labelled = _relabel(labelled, self._connect(assignments))
        return labelled.selectExpr("doc_id", "n_shingles", "label AS component_id")

    def links(self) -> DataFrame:
        """Return ``text_id, other_text_id, n_common, n_union`` per linked pair of distinct texts.

        The smaller id comes first. A cluster of near duplicates has a link for every pair, so
        prefer ``classes`` when clusters can be large.
        """
        similarity = self._similarity
        columns = ["text_id", "other_text_id", "n_common", "n_union"]

        def find_links(sets: pa.Table) -> pa.Table:
            search = OverlapSearch(sets, similarity)
            ids, sizes = search.doc_ids, search.sizes
            rows = [
                (*sorted((ids[a], ids[b])), overlap, sizes[a] + sizes[b] - overlap)
                for a, b, overlap in search.links()
            ]
            return _table(columns, rows)

        candidates = self._blocks.selectExpr("*", "doc_id AS label", "false AS settled")
        # Sets in the same tile are compared only in that tile's diagonal cell.
        label = expr("IF(cell.low = cell.high, doc_id, tile)")
        assignments = self._meet_all_tiles(candidates).withColumn("label", label)
        return (
            self._search(assignments, find_links, columns)
            .filter("text_id < other_text_id")
            .distinct()
        )

    def link_counts(self) -> DataFrame:
        """Return ``doc_id, n_links``: how many other rows each row links to, duplicates included.

        Exact duplicates are counted without generating pairs. Near duplicates cost as much as in
        ``links``. Different texts that share their smallest id count as one text.
        """
        members = materialize(self._members)
        text_counts = members.filter("n_shingles > 0").groupBy("text_id").count()
        edges = self.links().selectExpr(
            "stack(2, text_id, other_text_id, other_text_id, text_id) AS (own_id, text_id)"
        )
        neighbours = join_salted(
            materialize(edges.distinct()), text_counts, ["text_id"]
        )
        totals = (
            neighbours.selectExpr("own_id AS text_id", "count")
            .union(text_counts.selectExpr("text_id", "count - 1"))
            .groupBy("text_id")
            .agg(F.sum("count").alias("n_links"))
        )
        joined = join_salted(members, totals, ["text_id"], "left")
        return joined.selectExpr("doc_id", "IF(n_shingles > 0, n_links, 0) AS n_links")

    def _assign_blocks(self) -> DataFrame:
        """Return ``block, doc_id, places`` such that every pair of similar sets shares a block."""
        num, denom = self._similarity.as_integer_ratio()

        def build_position_filter(other_size: str) -> str:
            """Return SQL checking that enough shingles remain if this is a pair's first match."""
            return f"remaining * {denom + num} >= (size + {other_size}) * {num}"

        prefix_length = (
            f"int(size(shared) + 1 - (size * {num} + {denom - 1}) div {denom})"
        )
        postings = self._sets.selectExpr(
            "doc_id",
            "size",
            "size(shared) AS n_shared",
            f"posexplode(slice(shared, 1, {prefix_length})) AS (place, shingle)",
        ).selectExpr(
            "doc_id", "size", "shingle", "bigint(n_shared - place) AS remaining"
        )
        # The smaller set of a similar pair also passes the filter against a set of its own size.
        can_link = expr(
            f"count(*) > 1 AND any({build_position_filter('size')}) AS can_link"
        )
        blocks = (
            postings.groupBy("shingle")
            .agg(
                expr("min(doc_id) AS block"), expr("min(size) AS least_size"), can_link
            )
            .filter("can_link")
        )
        assigned = join_salted(postings, blocks, ["shingle"]).filter(
            build_position_filter("least_size")
        )
        weight = expr(f"1 + max(size) div {_SHINGLES_PER_PLACE} AS places")
        return assigned.groupBy("block", "doc_id").agg(weight)

    def _tile_counts(self, members: DataFrame, *keys: str) -> DataFrame:
        return members.groupBy(*keys).agg(
            expr(f"ceil(sum(places) / {self._tile_size}) AS tiles")
        )

    def _mark_settled(self, members: DataFrame) -> DataFrame:
        """Add a ``settled`` flag such that no two flagged members of different classes link."""
        weight = F.sum("places").alias("places")
        classes = materialize(members.groupBy("block", "label").agg(weight))
        is_large = col("places") > self._tile_size
        block_stats = classes.groupBy("block").agg(
            expr("max_by(label, struct(places, label)) AS largest"),
            count_if(is_large).alias("n_large"),
        )
        marked = join_lookup(members, block_stats, ["block"])
        is_settled = expr("label = largest")
        if not block_stats.filter("n_large > 1").isEmpty():
            large_classes = classes.filter(is_large).drop("places")
            candidates = join_lookup(
                marked.filter("n_large > 1"), large_classes, ["block", "label"]
            )
            marked = join_lookup(
                marked, self._mark_apart(candidates), ["block", "doc_id"], "left"
            )
            is_settled |= expr("apart <=> true")
        return marked.select(*members.columns, is_settled.alias("settled"))

    def _mark_apart(self, members: DataFrame) -> DataFrame:
        """Return ``block, doc_id, apart`` for the members that cannot link to another class.

        A set's overlap with a class's union is an upper bound on its overlap with any member.
        """
        num, denom = self._similarity.as_integer_ratio()
        members = materialize(members.select("block", "doc_id", "label"))
        postings = members.join(self._sets, "doc_id").selectExpr(
            "block", "doc_id", "label", "size", "explode(shared) AS shingle"
        )
        unions = postings.groupBy("block", "shingle", col("label").alias("rival")).agg(
            F.min("size").alias("rival_size")
        )
        overlap_filter = (
            f"count(*) * {denom + num} >= (min(size) + min(rival_size)) * {num}"
        )
        candidates = (
            join_lookup(postings, unions, ["block", "shingle"])
            .filter("label != rival")
            .groupBy("block", "doc_id", "rival")
            .agg(
                expr(
                    f"{overlap_filter} AND count(*) * {denom} >= min(size) * {num} AS may_link"
                )
            )
            .filter("may_link")
            .select("block", "doc_id")
        )
        isolated = members.join(candidates, ["block", "doc_id"], "left_anti")
        return isolated.selectExpr("block", "doc_id", "true AS apart")

    def _meet_all_tiles(self, members: DataFrame) -> DataFrame:
        """Assign members to cells (tile pairs) so any two share one unless both are ``settled``."""
        counts = (
            self._tile_counts(members, "block", "settled")
            .groupBy("block")
            .agg(
                expr("sum(IF(settled, 0, tiles)) AS open"), expr("sum(tiles) AS tiles")
            )
            .filter("open > 0")
        )
        doc_hash = "xxhash64(doc_id)"
        tile = f"IF(settled, open + pmod({doc_hash}, tiles - open), pmod({doc_hash}, open))"
        cell = "named_struct('low', least(tile, other), 'high', greatest(tile, other))"
        return (
            join_lookup(members, counts, ["block"])
            .withColumn("tile", expr(tile))
            .withColumn(
                "other", expr("explode(sequence(0, IF(settled, open, tiles) - 1))")
            )
            .selectExpr("block", "doc_id", "label", "tile", f"{cell} AS cell")
        )

    def _connect(self, assignments: DataFrame) -> DataFrame:
        """Return ``node, root`` for each label connected to a smaller one by links in the cells."""
        similarity = self._similarity
        columns = ["label", "new_label"]

        def merge_linked_labels(sets: pa.Table) -> pa.Table:
            search = OverlapSearch(sets, similarity)
            old_labels = search.labels
            for index, other, _ in search.links():
                search.unite(index, other)
            changes = {
                (old, new) for old, new in zip(old_labels, search.labels) if old != new
            }
            return _table(columns, sorted(changes))

        return connected_components(
            self._search(assignments, merge_linked_labels, columns)
        )

    def _search(
        self,
        assignments: DataFrame,
        search_fn: Callable[[pa.Table], pa.Table],
        columns: list[str],
    ) -> DataFrame:
        schema = ", ".join(f"{name} long" for name in columns)
        cells = assignments.select("block", "cell", "doc_id", "label").join(
            self._sets, "doc_id"
        )
        return cells.groupBy("block", "cell").applyInArrow(search_fn, schema)


def drop_near_duplicates(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` whose id is null or the smallest in its class, with all columns."""
    duplicate_ids = materialize(
        classes.filter("doc_id != component_id").select("doc_id")
    )
    return anti_join(docs, col("doc_id").cast("long"), duplicate_ids)


def _relabel(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_salted(
        df, roots.withColumnRenamed("node", "label"), ["label"], "left"
    )
    return joined.withColumn("label", coalesce("root", "label")).drop("root")


def _table(column_names: list[str], rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [[] for _ in column_names]
    return pa.table([pa.array(column, pa.int64()) for column in columns], column_names)
