"""An exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Let A be the incidence matrix with one row per distinct shingle set and one column per shingle. The product of A with
its transpose holds all pairwise overlaps. Bounds derived from the set sizes prune most of that product:

1. A column with a single entry contributes to no overlap, and a row that loses too many such columns cannot match.
2. With columns ordered rarest first, two matching rows must share a column in their prefixes
   (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008).
3. Rows with similar prefixes are grouped into tiles of bounded size. Two tiles are multiplied only if they share a
   prefix column at a position where their set sizes still allow a match.
4. In a large group of near duplicates, the rows close to the group's core all match each other. The links in such a
   clique are counted without a product, and its tiles are multiplied only with tiles outside it.

A tile product emits a spanning forest and a link count per row rather than the matching pairs. Shingles are compared
by their 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from orderloom.llm.arrays import (
    ArrowColumn,
    lengths_to_bounds,
    flag_run_starts,
    bounds_to_row_indices,
    row_sums,
    iter_text_chunks,
)
from orderloom.llm.blocks import BLOCK_BYTES, KeyCounter, assign_blocks
from orderloom.llm.cliques import compute_clique_links, find_cliques, find_stars
from orderloom.llm.corpus import row_struct
from orderloom.llm.words import split_words, window_hashes
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import materialize

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.75
TILE_ROWS = 512

_BYTES_PER_WORD = 6
_ENTRIES_PER_TILE_ROW = 256
_PANEL_COLUMNS = 2048
_INCIDENCE_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, home bigint, columns array<bigint>"
_LINKS_SCHEMA = "node bigint, root bigint, links bigint"


def jaccard_components(
    documents: DataFrame,
    *,
    width: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    count_links: bool = True,
    block_bytes: int = BLOCK_BYTES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    A document's shingles are its distinct n-grams of `width` words, with A-Z lowercased; a shorter text is a single
    shingle. Two documents are linked if their Jaccard similarity is at least `threshold`. `component_id` is the
    smallest id in the connected component, and `n_links` counts the other rows that a row links to, including exact
    duplicates. If `count_links` is false, the last column is `is_linked` instead; the components are the same, and
    large groups of near duplicates are much cheaper to process.

    A null or blank text has no shingles and no links. A row with a null id has no links and a null component.
    Duplicate rows link to each other, and different texts that share an id may be treated as one document. Other
    columns are ignored. `block_bytes` and `tile_rows` control task size and do not affect the result.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must lie in (0, 1] and width must be positive")
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    rows = materialize(_build_incidence_rows(texts, width, ratio, block_bytes))
    candidate_sets = materialize(_select_candidate_sets(rows))
    matrix = rows.where("home IS NOT NULL").drop("doc_id")
    assignments = _assign_tiles(
        matrix, candidate_sets.where("home IS NOT NULL"), ratio, tile_rows, count_links
    )
    tile_links = _multiply_tiles(materialize(_build_tiles(matrix, assignments)), ratio)
    links = materialize(
        tile_links.union(compute_clique_links(assignments.where("clique IS NOT NULL")))
    )
    components = connected_components(
        links.select("node", "root").mapInArrow(
            _contract_edges, "node bigint, root bigint"
        )
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    labeled_sets = candidate_sets.join(components, "node", "left").join(
        link_counts, "node", "left"
    )
    n_links_expr = "coalesce(copies - 1, 0) + coalesce(links, 0)"
    return lookup_join(
        rows.select("doc_id", "n_shingles", "digest"),
        materialize(labeled_sets),
        ["digest"],
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, node, doc_id) AS component_id",
        (
            f"{n_links_expr} AS n_links"
            if count_links
            else f"{n_links_expr} > 0 AS is_linked"
        ),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each component of `jaccard_components`, preserving all columns.

    Unlinked rows are always kept, including those with no words or a null id.
    """
    linked = jaccard_components(documents, count_links=False, **options).where(
        "is_linked"
    )
    canonical_counts = linked.groupBy("doc_id").agg(
        F.count_if(F.col("doc_id") == F.col("component_id")).alias("leading_rows")
    )
    rows = documents.select(F.col("doc_id").cast("bigint"), row_struct())
    flagged = lookup_join(
        rows, materialize(canonical_counts.where("leading_rows <> 1")), ["doc_id"]
    )
    deduplicated = flagged.where("leading_rows > 1").dropDuplicates(["doc_id"])
    return (
        flagged.where("leading_rows IS NULL").unionByName(deduplicated).select("row.*")
    )


class _ShingleSets(NamedTuple):
    """A block's shingle sets: each text's set size and digest, and the shingles of the first text per digest."""

    sizes: np.ndarray
    digests: list[bytes | None]
    firsts: np.ndarray
    shingles: np.ndarray


def _build_incidence_rows(
    texts: DataFrame, width: int, ratio: Fraction, block_bytes: int
) -> DataFrame:
    """Compute the size and digest of each document's shingle set.

    For each set that could have a match, one document per block also carries the set's incidence matrix row.
    """
    blocks = assign_blocks(texts, block_bytes)
    counter = KeyCounter.sized_for(blocks.total_bytes // _BYTES_PER_WORD)

    def build_block_rows(block: pa.Table, repeated_shingles: pa.Table) -> pa.Table:
        sets = _deduplicate_sets(block, width)
        frequencies = counter.counts(sets.shingles, repeated_shingles)
        bounds = lengths_to_bounds(sets.sizes[sets.firsts])
        min_overlaps = -(-np.diff(bounds) * ratio.numerator // ratio.denominator)
        home_keys = [None] * len(block)
        columns = [None] * len(block)
        for index in np.flatnonzero(row_sums(frequencies > 1, bounds) >= min_overlaps):
            span = slice(*bounds[index : index + 2])
            row = sets.firsts[index]
            home_keys[row], columns[row] = _build_matrix_row(
                sets.shingles[span], frequencies[span], min_overlaps[index]
            )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sets.sizes,
                "digest": pa.array(sets.digests, pa.binary()),
                "home": pa.array(home_keys, pa.int64()),
                "columns": pa.array(columns, pa.list_(pa.int64())),
            }
        )

    repeated_shingles = counter.repeated(
        blocks, lambda block: _deduplicate_sets(block, width).shingles
    )
    return blocks.apply_with(repeated_shingles, build_block_rows, _INCIDENCE_SCHEMA)


def _iter_shingle_sets(texts: ArrowColumn, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for chunk in iter_text_chunks(texts):
        words = split_words(pc.ascii_lower(chunk))
        word_counts = np.diff(words.bounds)
        pad_lengths = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_lengths), 0)
        shingles, bounds = window_hashes(
            padded, lengths_to_bounds(word_counts + pad_lengths), width
        )
        for start, end in pairwise(bounds.tolist()):
            sorted_hashes = np.sort(shingles[start:end])
            yield sorted_hashes[flag_run_starts(sorted_hashes)]


def _deduplicate_sets(block: pa.Table, width: int) -> _ShingleSets:
    sizes = []
    digests = []
    first_rows = {}
    unique_sets = [np.empty(0, np.uint64)]
    has_id = block["doc_id"].is_valid().to_pylist()
    for row, shingles in enumerate(_iter_shingle_sets(block["text"], width)):
        digest = xxh3_128_digest(shingles) if has_id[row] and len(shingles) else None
        sizes.append(len(shingles))
        digests.append(digest)
        if digest and first_rows.setdefault(digest, row) == row:
            unique_sets.append(shingles)
    return _ShingleSets(
        np.array(sizes),
        digests,
        np.fromiter(first_rows.values(), np.int64),
        np.concatenate(unique_sets),
    )


def _build_matrix_row(
    shingles: np.ndarray, frequencies: np.ndarray, min_overlap: int
) -> tuple[int, np.ndarray]:
    """Return a set's `home` key and its shared columns in the global order: by frequency magnitude, then by hash.

    The `home` key is the first of the most frequent columns in the prefix. Sets whose prefixes overlap heavily tend
    to share this key, so tiling by it keeps their products on the diagonal.
    """
    is_shared = frequencies > 1
    magnitudes = np.frexp(frequencies[is_shared])[1]
    order = np.argsort(magnitudes, kind="stable")
    columns = shingles[is_shared][order].view(np.int64)
    magnitudes = magnitudes[order]
    return int(columns[np.searchsorted(magnitudes, magnitudes[-min_overlap])]), columns


def _select_candidate_sets(rows: DataFrame) -> DataFrame:
    """Return the distinct sets that have duplicates or could match. `load` counts a long matrix row as several rows."""
    return (
        rows.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.max("home").alias("home"),
            F.max(F.ceil(F.array_size("columns") / _ENTRIES_PER_TILE_ROW)).alias(
                "load"
            ),
        )
        .where("copies > 1 OR home IS NOT NULL")
    )


def _assign_tiles(
    matrix: DataFrame,
    sets: DataFrame,
    ratio: Fraction,
    tile_rows: int,
    count_links: bool,
) -> DataFrame:
    """Add each set's `tile` and its `clique`, if any. Salt `home` keys and cliques whose load exceeds `tile_rows`."""

    def find_skewed_keys(df: DataFrame) -> DataFrame:
        tile_counts = df.groupBy("home").agg(
            F.ceil(F.sum("load") / tile_rows).alias("parts")
        )
        return materialize(tile_counts.where("parts > 1"))

    skewed_keys = find_skewed_keys(sets).select("home")
    if skewed_keys.isEmpty():
        return sets.withColumns(
            {"tile": F.col("home"), "clique": F.lit(None).cast("bigint")}
        )
    find_groups = find_cliques if count_links else find_stars
    with_cliques = sets.join(find_groups(matrix, skewed_keys, ratio), "digest", "left")
    rekeyed = materialize(
        with_cliques.withColumn("home", F.nvl2("clique", F.xxhash64("clique"), "home"))
    )
    tile = F.xxhash64("home", F.pmod(F.xxhash64("digest"), "parts"))
    return materialize(
        lookup_join(rekeyed, find_skewed_keys(rekeyed), ["home"]).withColumn(
            "tile", tile
        )
    )


def _build_tiles(matrix: DataFrame, assignments: DataFrame) -> DataFrame:
    """Collect the distinct matrix rows of each `tile` into a `members` array."""
    distinct_rows = (
        matrix.drop("home").dropDuplicates(["digest"]).join(assignments, "digest")
    )
    members = F.collect_list(F.struct("node", "copies", "n_shingles", "columns")).alias(
        "members"
    )
    return distinct_rows.groupBy("tile", "clique").agg(members)


def _tile_pairs(tiles: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the off-diagonal blocks of the product that may contain a link, as (`tile`, `other`) pairs.

    The overlap of two rows is at most the number of columns remaining from their first shared column. This gives an
    upper bound, `reach`, on the size of a matching set first encountered at that column. Cliques are paired before
    their tiles, so tile pairs within a clique are never generated.
    """
    p, q = ratio.numerator, ratio.denominator
    prefix_expr = f"slice(columns, 1, size(columns) + 1 - int((n_shingles * {p} + {q - 1}) div {q}))"
    postings = (
        tiles.selectExpr("tile", "clique", "inline(members)")
        .withColumn("shared", F.size("columns"))
        .selectExpr(
            "tile",
            "clique",
            "n_shingles",
            "shared",
            f"posexplode({prefix_expr}) AS (place, shingle)",
        )
        .groupBy("shingle", "tile", "clique")
        .agg(
            F.min("n_shingles").alias("smallest"),
            F.expr(f"max((shared - place) * {p + q}L div {p} - n_shingles)").alias(
                "reach"
            ),
        )
    )
    right = postings.toDF(
        "shingle", "other", "other_clique", "other_smallest", "other_reach"
    )
    non_clique = postings.join(right.where("other_clique IS NULL"), "shingle")
    right_cliques = (
        right.where("other_clique IS NOT NULL")
        .select("shingle", "other_clique")
        .distinct()
    )
    cross_clique = postings.join(right_cliques, "shingle").where(
        "clique < other_clique"
    )
    pairs = non_clique.where("clique IS NOT NULL OR tile < other").unionByName(
        cross_clique.join(right, right_cliques.columns)
    )
    candidates = pairs.where("smallest <= other_reach AND other_smallest <= reach")
    return candidates.select("tile", "other").distinct()


class _Tile(NamedTuple):
    """Incidence matrix rows in coordinate (COO) format: entry i is at row `rows[i]` and column `columns[i]`."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, members: pa.ListScalar) -> "_Tile":
        *numeric_fields, columns = members.values.flatten()
        rows = bounds_to_row_indices(columns.offsets.to_numpy())
        return cls(
            *(values.to_numpy() for values in numeric_fields),
            rows,
            columns.flatten().to_numpy(),
        )


def _multiply_tiles(tiles: DataFrame, ratio: Fraction) -> DataFrame:
    """Multiply candidate tiles, returning each linked `node`, a `root` it is connected to and a partial `links` count."""

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_links = [
                _compute_tile_links(
                    _Tile.of(left), _Tile.of(right) if right.is_valid else None, ratio
                )
                for left, right in zip(batch["members"], batch["others"])
            ]
            yield pa.record_batch(
                list(np.concatenate(tile_links, axis=1)), ["node", "root", "links"]
            )

    tile_members = tiles.select("tile", "members")
    pairs = (
        _tile_pairs(tiles, ratio)
        .join(tile_members, "tile")
        .join(tile_members.toDF("other", "others"), "other")
    )
    diagonal = tiles.where("clique IS NULL").select("members")
    operands = pairs.select("members", "others").unionByName(
        diagonal, allowMissingColumns=True
    )
    return (
        operands.mapInArrow(multiply_batches, _LINKS_SCHEMA)
        .groupBy("node", "root")
        .agg(F.sum("links").alias("links"))
    )


def _compute_tile_links(
    left: _Tile, other: _Tile | None, ratio: Fraction
) -> np.ndarray:
    """Return the nodes, roots and link counts of one block of the product. `other` is None for a diagonal block."""
    right = other or left
    overlaps = _compute_overlaps(left, right)
    adjacency = (
        overlaps * ratio.denominator
        >= (left.sizes[:, None] + right.sizes - overlaps) * ratio.numerator
    )
    if other:
        nodes = np.append(left.nodes, other.nodes)
        counts = np.append(adjacency @ other.copies, left.copies @ adjacency)
    else:
        np.fill_diagonal(adjacency, False)
        nodes = left.nodes
        counts = adjacency @ left.copies
    rows, columns = np.nonzero(adjacency)
    roots = _find_component_roots(
        len(nodes), rows, columns + len(nodes) - len(right.nodes)
    )
    return np.array([nodes, nodes[roots], counts])[:, counts > 0]


def _compute_overlaps(left: _Tile, right: _Tile) -> np.ndarray:
    """Multiply `left` by the transpose of `right`, accumulating over dense panels of their shared columns."""
    unique_columns, inverse = np.unique(
        np.concatenate([left.columns, right.columns]), return_inverse=True
    )
    column_ids = np.split(inverse, [len(left.columns)])
    is_shared = np.logical_and(
        *(np.bincount(ids, minlength=len(unique_columns)) for ids in column_ids)
    )
    positions = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    width = int(is_shared.sum())
    overlaps = np.zeros((len(left.nodes), len(right.nodes)), np.int64)
    for start in range(0, width, _PANEL_COLUMNS):
        columns = range(start, min(start + _PANEL_COLUMNS, width))
        product = (
            _build_panel(left, positions[column_ids[0]], columns)
            @ _build_panel(right, positions[column_ids[1]], columns).T
        )
        overlaps += product.astype(np.int64)
    return overlaps


def _build_panel(tile: _Tile, positions: np.ndarray, columns: range) -> np.ndarray:
    in_panel = (positions >= columns.start) & (positions < columns.stop)
    panel = np.zeros((len(tile.nodes), len(columns)), np.float32)
    panel[tile.rows[in_panel], positions[in_panel] - columns.start] = 1
    return panel


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given edges from `src` to `dst`."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract one partition's edges into stars to reduce the number of passes over the full graph."""
    if edges := [batch.to_tensor().to_numpy() for batch in batches]:
        nodes, endpoints = np.unique(np.concatenate(edges), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[_find_component_roots(len(nodes), *endpoints.T)],
            }
        )
