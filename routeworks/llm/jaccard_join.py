"""Exact Jaccard self-join on word shingles, and the connected components of the resulting similarity graph.

1. Deduplicate documents with identical shingle sets.
2. Prune sets with more unique segments than their difference budget, as they cannot have a match. This
   eliminates most of a corpus.
3. Index the remaining sets by their segments and the one-deletion neighbours of those segments. Each set probes
   the cheapest posting lists that, by the pigeonhole principle, still contain all its matches (see `segments`).
4. Verify each set against a leader, the central set that it shares the most segments with, so that a
   cluster of near-duplicates is connected with one comparison per member.
5. Verify all remaining candidate pairs in blocks, unless they are already connected through one leader or both
   sets have too many unique shingles, as is the case for pages generated from the same template.

No step enumerates the pairs within a group, and every edge that could merge two components is verified.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct, to_json

from routeworks.functions.graphs import connected_components
from routeworks.functions.ordering import Materializer
from routeworks.functions.relational import aggregate, null_safe_join, union_all
from routeworks.llm.documents import (
    DOC_KEY_COLUMNS,
    add_arrow_columns,
    flat_map_arrow,
    select_keyed_text,
    interim_steps,
    join_on_doc_key,
    release_memory,
    save_step,
)
from routeworks.llm.segments import POSTING_SCHEMA, SET_SCHEMA, Segmentation

# Target number of shingles per block. Each set counts as at least `_MIN_WEIGHT`, which limits the sets per block.
BLOCK_SHINGLES = 1 << 15
_MIN_WEIGHT = 128

# Flags in the two low bits of a group id (the `clan` column); the remaining bits hold the leader's set id.
_ATTACHED, _ALOOF = 1, 2

_EDGE_COLUMNS = ("a", "b", "n_shared", "n_union")


@dataclass(frozen=True)
class SimilarityClasses:
    """The connected components of a similarity join and the edges that span them.

    `documents` has, per input row: its `DOC_KEY_COLUMNS`, `n_shingles`, `component_id` (the lowest non-null id
    in the component), `component_size` in rows, and `is_first` for the earliest document of the component.

    `links` has enough verified pairs of distinct sets to connect each component: the ids of their earliest
    documents as `doc_id` and `other_id`, with the intersection and union sizes `n_shared` and `n_union`.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> SimilarityClasses:
    """Match documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    A text with fewer words is a single shingle. A null text or one without words has an empty set, matches
    nothing, and forms its own component. See `documents` for duplicate rows, null ids and extra columns.
    """
    return _run_similarity_join(docs, Segmentation(width, Fraction(str(threshold))))


def _run_similarity_join(
    docs: DataFrame, scheme: Segmentation, revised_ids: DataFrame | None = None
) -> SimilarityClasses:
    """Generate candidate pairs, verify them and compute the connected components.

    Each `doc_id` in `revised_ids` has two versions of its text. A version whose only match is the other
    version may remain in a separate component.
    """
    texts = select_keyed_text(docs)
    rows = save_step(add_arrow_columns(texts, scheme.describe, SET_SCHEMA).drop("text"))
    sets = save_step(_deduplicate_sets(rows))
    if revised_ids is not None:
        sets = save_step(_assign_version_ids(sets, revised_ids))
    with interim_steps(docs.sparkSession) as save:
        candidates = save(_find_candidate_sets(sets, texts, scheme))
        probes = save(_allocate_probes(save(_index(candidates, scheme))))
        assignments = save(_assign_leaders(candidates, probes, scheme))
        block_edges = _block_pairs(
            save(_group_by_leader(assignments, candidates, scheme)),
            probes,
            candidates,
            save,
        ).mapInArrow(
            partial(_verify_blocks, scheme=scheme),
            ", ".join(f"{name} long" for name in _EDGE_COLUMNS),
        )
        leader_edges = assignments.filter("attached AND set_id <> leader").selectExpr(
            "set_id AS a", "leader AS b", *_EDGE_COLUMNS[2:]
        )
        edges = save_step(union_all(leader_edges, block_edges))

    doc_edges = null_safe_join(edges, sets.selectExpr("set_id AS a", "doc_id"), ["a"])
    doc_edges = null_safe_join(
        doc_edges, sets.selectExpr("set_id AS b", "doc_id AS other_id"), ["b"]
    )
    return SimilarityClasses(
        _assign_components(rows, sets, edges),
        doc_edges.select("doc_id", "other_id", *_EDGE_COLUMNS[2:]),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return one unchanged row per `jaccard_join` component: that of its earliest document.

    If that document has several rows, keep the one whose other columns sort first as JSON.

    An upstream step may have removed the very lines that identify a near-duplicate. Given the `originals` from
    before that step, a document is also dropped if its original text shares a component with an earlier
    document in `docs`.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    original_texts = (
        texts.limit(0)
        if originals is None
        else save_step(_get_revised_originals(texts, originals))
    )
    revised_ids = original_texts.select("doc_id")
    components = _run_similarity_join(
        texts.union(original_texts),
        Segmentation(width, Fraction(str(threshold))),
        revised_ids,
    ).documents
    components = save_step(
        aggregate(
            components,
            [*DOC_KEY_COLUMNS, "component_id", "is_first"],
            "count(*) > 1 AS repeated",
        )
    )
    revised_components = components.join(revised_ids, "doc_id", "left_semi")
    first_flags = aggregate(
        revised_components, ["doc_id", "component_id"], "bool_or(is_first) AS heads"
    )
    flagged = null_safe_join(
        components,
        aggregate(first_flags, ["doc_id"], "every(heads) AS heads_both"),
        ["doc_id"],
    )
    retained_keys = save_step(
        flagged.filter("coalesce(heads_both, is_first)").select(
            *DOC_KEY_COLUMNS, "repeated"
        )
    )
    unique_rows = join_on_doc_key(
        docs, retained_keys.filter("NOT repeated"), "left_semi"
    )
    if retained_keys.filter("repeated").isEmpty():
        return unique_rows
    duplicate_rows = join_on_doc_key(
        docs, retained_keys.filter("repeated"), "left_semi"
    ).select(struct("*").alias("row"))
    first_row = min_by("row", to_json(col("row").dropFields("text"))).alias("picked")
    return unique_rows.union(
        duplicate_rows.groupBy("row.doc_id", F.hash("row.text"))
        .agg(first_row)
        .select("picked.*")
    )


def _get_revised_originals(texts: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the originals that had lines removed. Null ids and ids with several texts are ambiguous and skipped."""
    tagged_dfs = [
        select_keyed_text(df).selectExpr("*", f"{is_revised} AS is_cut")
        for df, is_revised in ((texts, True), (originals, False))
    ]
    versions = (
        union_all(*tagged_dfs)
        .filter("doc_id IS NOT NULL")
        .select(*DOC_KEY_COLUMNS, "is_cut")
        .distinct()
    )
    changed_sql = (
        "count(*) = 2 AND count_if(is_cut) = 1 AND min(text_hash) <> max(text_hash)"
    )
    changed_ids = save_step(
        aggregate(versions, ["doc_id"], f"{changed_sql} AS changed")
        .filter("changed")
        .select("doc_id")
    )
    revised_texts, original_texts = (
        aggregate(
            df.join(changed_ids, "doc_id", "left_semi"), ["doc_id"], "min(text) AS text"
        )
        for df in tagged_dfs
    )
    split_exprs = [rf"split({column}, '\n')" for column in ("cut_text", "text")]
    pairs = original_texts.join(
        revised_texts.withColumnRenamed("text", "cut_text"), "doc_id"
    )
    return pairs.filter(f"size(array_except({', '.join(split_exprs)})) = 0").select(
        "doc_id", "text"
    )


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    sets = aggregate(
        rows.filter("n_shingles > 0"),
        ["digest"],
        "min(struct(doc_id, text_hash, n_shingles, map_entries(budgets) AS budgets)) AS earliest",
        "min(doc_id) AS lowest_id",
        "count(*) AS n_rows",
    )
    return sets.selectExpr(
        "2 * monotonically_increasing_id() AS set_id",
        "digest",
        "earliest.*",
        "lowest_id",
        "n_rows",
    )


def _assign_version_ids(sets: DataFrame, revised_ids: DataFrame) -> DataFrame:
    """Assign consecutive even and odd ids to two sets whose earliest document is the same revised document."""
    versions = sets.join(revised_ids, "doc_id", "left_semi")
    id_mapping = aggregate(
        versions, ["doc_id"], "min(set_id) + 1 AS odd_id", "max(set_id) AS set_id"
    )
    renumbered = sets.join(
        id_mapping.filter("odd_id < set_id").drop("doc_id"), "set_id", "left"
    )
    return renumbered.withColumn("set_id", coalesce("odd_id", "set_id")).drop("odd_id")


def _find_candidate_sets(
    sets: DataFrame, texts: DataFrame, scheme: Segmentation
) -> DataFrame:
    """Return the sets that may have a match, with one text each.

    Each segment unique to a set counts as one difference against its budget. A segment shared only with the other
    version of the same document is still unique; otherwise nearly every revised document would be a candidate.
    """
    set_texts = null_safe_join(
        texts, sets.select(*DOC_KEY_COLUMNS, "set_id"), DOC_KEY_COLUMNS, "inner"
    ).select("set_id", "text")
    segments = flat_map_arrow(set_texts, scheme.postings, "band int, signature long")
    set_id_ranges = aggregate(
        segments,
        ["signature"],
        "min(set_id) AS low",
        "max(set_id) AS high",
        "max(band) AS band",
    )
    unique_segments = set_id_ranges.filter("low div 2 = high div 2").selectExpr(
        "explode(sequence(low, high)) AS set_id", "band"
    )
    unique_counts = aggregate(
        unique_segments, ["set_id", "band"], "count(*) AS unshared"
    )

    budgets = sets.selectExpr(
        *DOC_KEY_COLUMNS, "set_id", "n_shingles", "inline(budgets) AS (band, budget)"
    )
    within_budget = null_safe_join(budgets, unique_counts, ["set_id", "band"]).filter(
        "coalesce(unshared, 0) <= budget"
    )
    candidates = null_safe_join(
        texts,
        within_budget.select(*DOC_KEY_COLUMNS, "set_id", "n_shingles"),
        DOC_KEY_COLUMNS,
        "inner",
    )
    return aggregate(candidates, ["set_id", "n_shingles"], "min(text) AS text")


def _index(suspects: DataFrame, scheme: Segmentation) -> DataFrame:
    """Build an inverted index of the `whole` segments and the one-deletion neighbours that equal a whole segment."""
    set_texts = suspects.select("set_id", "text")
    whole_postings = flat_map_arrow(set_texts, scheme.postings, POSTING_SCHEMA)
    deletion_postings = flat_map_arrow(
        set_texts, partial(scheme.postings, less_one=True), POSTING_SCHEMA
    )
    matched_deletions = null_safe_join(
        deletion_postings,
        whole_postings.select("signature").distinct(),
        ["signature"],
        "left_semi",
    )
    return union_all(
        whole_postings.selectExpr("*", "true AS whole"),
        matched_deletions.selectExpr("*", "false AS whole"),
    )


def _allocate_probes(index: DataFrame) -> DataFrame:
    """Return every probe that would find another set, flagging those selected for their set as `chosen`.

    Probing a segment at level 1 finds the sets in which it is equal; level 2 adds those in which it differs
    by one shingle. Each level at which a set is not found proves one more difference, so any budget + 1
    levels find all matches. The cheapest levels are selected, with cost measured by posting list length.
    """
    posting_counts = aggregate(
        index,
        ["signature"],
        "count_if(whole) AS n_whole",
        "count_if(NOT whole) AS n_less_one",
    )
    probes = null_safe_join(index, posting_counts, ["signature"], "inner").selectExpr(
        *index.columns,
        "stack(2, 1, true, n_whole - 1, 2, NOT whole, IF(whole, n_less_one, n_whole)) AS (level, seeks_whole, found)",
    )
    probes = probes.filter("whole OR level = 2")
    partition_sql = "PARTITION BY set_id, band"
    probe_costs = probes.repartition("set_id", "band").selectExpr(
        "*", f"sum(found) OVER ({partition_sql}, segment ORDER BY level) AS cost"
    )
    allocated = probe_costs.selectExpr(
        "*",
        f"dense_rank() OVER ({partition_sql} ORDER BY cost, level, segment) <= budget + 1 AS chosen",
        f"float(avg(IF(level = 1, log1p(found), NULL)) OVER ({partition_sql})) AS centrality",
    )
    return allocated.filter("found > 0").select(
        "set_id", "signature", "whole", "seeks_whole", "chosen", "centrality"
    )


def _assign_leaders(
    suspects: DataFrame, probes: DataFrame, scheme: Segmentation
) -> DataFrame:
    """Assign a `leader` to each set that has candidates, flagging it as `attached` if the pair meets the threshold.

    Each of a set's posting lists votes for its most central member, and the one with the most votes is the leader.
    Lists that were not selected for probing vote too, because those are the ones shared by an entire cluster.
    """
    list_leaders = aggregate(
        probes.filter("whole"),
        ["signature"],
        "max(struct(centrality, set_id)).set_id AS head",
    )
    probe_leaders = null_safe_join(
        probes.select("set_id", "signature", "chosen"),
        list_leaders,
        ["signature"],
        "inner",
    )
    votes = aggregate(
        probe_leaders,
        ["set_id", "head"],
        "count(*) AS lists",
        "bool_or(chosen) AS chosen",
    )
    leaders = aggregate(
        votes,
        ["set_id"],
        "max(struct(lists, head)).head AS leader",
        "bool_or(chosen) AS probing",
    )
    pairs = null_safe_join(
        suspects, leaders.filter("probing").drop("probing"), ["set_id"], "inner"
    )
    pairs = null_safe_join(
        pairs,
        suspects.selectExpr("set_id AS leader", "text AS leader_text"),
        ["leader"],
        "inner",
    )

    def compute_overlap(texts: pa.Array, leader_texts: pa.Array) -> dict[str, list]:
        set_pairs = zip(
            map(scheme.shingles, texts.to_pylist()),
            map(scheme.shingles, leader_texts.to_pylist()),
        )
        shared, total = np.array(
            [(len(left & right), len(left) + len(right)) for left, right in set_pairs]
        ).T
        return {
            "n_shared": shared,
            "n_union": total - shared,
            "attached": _meets_threshold(shared, total - shared, scheme),
        }

    verified = add_arrow_columns(
        pairs,
        compute_overlap,
        "n_shared long, n_union long, attached boolean",
        "leader_text",
    )
    return verified.drop("text", "leader_text")


def _group_by_leader(
    assignments: DataFrame, suspects: DataFrame, scheme: Segmentation
) -> DataFrame:
    """Compute each set's group id (`clan`) from its leader and the `_ATTACHED` and `_ALOOF` flags.

    `_ALOOF` marks a set with too many unique shingles to match another set with the same shingle counts.
    Two such sets never match: each would need the other to have fewer unique shingles than itself.
    """
    set_texts = suspects.join(
        assignments.select("set_id"), "set_id", "left_semi"
    ).select("set_id", "text")
    shingles = flat_map_arrow(set_texts, scheme.elements, "shingle long")
    unique_shingles = aggregate(
        shingles, ["shingle"], "count(*) AS holders", "max(set_id) AS set_id"
    ).filter("holders = 1")
    with_counts = assignments.join(
        aggregate(unique_shingles, ["set_id"], "count(*) AS n_own"), "set_id", "left"
    ).fillna({"n_own": 0})
    numerator, denominator = scheme.threshold.as_integer_ratio()
    below_threshold_sql = (
        f"(n_shingles - n_own) * {denominator} < (n_shingles + n_own) * {numerator}"
    )
    return with_counts.selectExpr(
        "set_id",
        "n_shingles",
        f"4 * leader + {_ALOOF} * int({below_threshold_sql}) + int(attached) AS clan",
    )


def _block_pairs(
    members: DataFrame, probes: DataFrame, suspects: DataFrame, save: Materializer
) -> DataFrame:
    """Return the texts of each pair of blocks that still has candidates to verify, as `ours` and `theirs`.

    Each group is split into blocks. Only sets attached to the same leader are known to be connected. Matching
    is symmetric, so a pair is kept only if both blocks request it. Blocks and pairs are materialized because
    Spark replans a query after each stage, and a single plan for all of this inflates the driver's heap.
    """
    weight_sql = f"sum(greatest(n_shingles, {_MIN_WEIGHT}))"
    block_counts = aggregate(
        members,
        ["clan"],
        f"int(least(count(*), ceil({weight_sql} / {BLOCK_SHINGLES}))) AS n_blocks",
    )
    members = null_safe_join(members, block_counts, ["clan"], "inner").selectExpr(
        "set_id", "n_blocks", "clan", "pmod(hash(set_id), n_blocks) AS place"
    )
    members = save(members)

    posting_key = ["signature", "whole", "seeks_whole"]
    block_key = ["n_blocks", "clan", "place"]
    block_probes = null_safe_join(
        probes.drop("centrality"), members, ["set_id"], "inner"
    )
    block_probes = save(
        aggregate(block_probes, [*posting_key, *block_key], "bool_or(chosen) AS chosen")
    )
    group_postings = block_probes.selectExpr(
        "signature",
        "seeks_whole AS whole",
        "whole AS seeks_whole",
        "struct(n_blocks, clan) AS other",
    ).distinct()
    common_bits_sql = "clan & other.clan"
    connected_sql = (
        f"{common_bits_sql} & {_ATTACHED} > 0 AND clan div 4 = other.clan div 4"
    )
    hits = null_safe_join(
        block_probes.filter("chosen"), group_postings, posting_key, "inner"
    )
    hits = hits.filter(f"{common_bits_sql} & {_ALOOF} = 0 AND NOT ({connected_sql})")
    directed_pairs = hits.selectExpr(
        f"struct({', '.join(block_key)}) AS asking", "other.*"
    ).distinct()
    directed_pairs = directed_pairs.selectExpr(
        "*", "explode(sequence(0, n_blocks - 1)) AS place"
    ).withColumn("asked", struct(*block_key))
    undirected_pairs = directed_pairs.selectExpr(
        "least(asking, asked) AS smaller", "greatest(asking, asked) AS larger"
    )
    pairs = aggregate(
        undirected_pairs, ["smaller", "larger"], "count(*) AS sides"
    ).filter("sides = 2 OR smaller = larger")

    set_texts = null_safe_join(suspects, members, ["set_id"], "inner").select(
        "set_id", "text", struct(*block_key).alias("block")
    )
    blocks = save(
        aggregate(set_texts, ["block"], "collect_list(struct(set_id, text)) AS sets")
    )
    pairs = null_safe_join(
        save(pairs), blocks.toDF("smaller", "ours"), ["smaller"], "inner"
    )
    return null_safe_join(
        pairs, blocks.toDF("larger", "theirs"), ["larger"], "inner"
    ).select("ours", "theirs")


def _meets_threshold(
    shared: np.ndarray, union: np.ndarray, scheme: Segmentation
) -> np.ndarray:
    return shared * scheme.threshold.denominator >= union * scheme.threshold.numerator


def _verify_blocks(
    batches: Iterator[pa.RecordBatch], scheme: Segmentation
) -> Iterator[pa.RecordBatch]:
    """Compute all overlaps of each block pair with one matrix product, and yield a spanning forest of the matches."""
    for batch in batches:
        edges = []
        for blocks in zip(batch["ours"].to_pylist(), batch["theirs"].to_pylist()):
            left_sets, right_sets = (
                [scheme.shingles(member["text"]) for member in block]
                for block in blocks
            )
            columns = {
                shingle: index
                for index, shingle in enumerate(
                    set().union(*left_sets) & set().union(*right_sets)
                )
            }
            shared = (
                _build_incidence_matrix(left_sets, columns)
                @ _build_incidence_matrix(right_sets, columns).T
            ).astype(np.int64)
            union = (
                np.add.outer([*map(len, left_sets)], [*map(len, right_sets)]) - shared
            )
            for pair in _spanning_forest(_meets_threshold(shared, union, scheme)):
                a, b = (block[index]["set_id"] for block, index in zip(blocks, pair))
                if a != b:
                    edges.append((a, b, shared[pair], union[pair]))
        yield pa.record_batch(
            dict(
                zip(
                    _EDGE_COLUMNS,
                    np.array(edges, np.int64).reshape(-1, len(_EDGE_COLUMNS)).T,
                )
            )
        )
    release_memory()


def _build_incidence_matrix(sets: list[set], columns: dict) -> np.ndarray:
    matrix = np.zeros((len(sets), len(columns)))
    for row, shingles in zip(matrix, sets):
        row[[columns[shingle] for shingle in columns.keys() & shingles]] = 1
    return matrix


def _spanning_forest(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the (row, column) edges of a spanning forest of the bipartite graph given by `adjacency`."""
    column_components = np.arange(adjacency.shape[1])
    for row in np.flatnonzero(adjacency.any(axis=1)).tolist():
        columns = np.flatnonzero(adjacency[row])
        components, first_indices = np.unique(
            column_components[columns], return_index=True
        )
        column_components[np.isin(column_components, components)] = components[0]
        yield from ((row, column) for column in columns[first_indices].tolist())


def _assign_components(rows: DataFrame, sets: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges.select("a", "b")).withColumnRenamed(
        "node", "set_id"
    )
    labelled = null_safe_join(sets.drop("budgets"), components, ["set_id"])
    labelled = save_step(
        labelled.withColumn("component", coalesce("component", "set_id"))
    )
    component_stats = aggregate(
        labelled,
        ["component"],
        "min(lowest_id) AS component_id",
        "sum(n_rows) AS component_size",
        "min(struct(doc_id, text_hash)) AS first",
    )
    stats_by_digest = null_safe_join(
        labelled.select("digest", "component"), component_stats, ["component"]
    )
    return null_safe_join(rows, stats_by_digest, ["digest"]).selectExpr(
        *DOC_KEY_COLUMNS,
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(component_size, 1) AS component_size",
        "first IS NULL OR first = struct(doc_id, text_hash) AS is_first",
    )
