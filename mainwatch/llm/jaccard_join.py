"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search over a partitioned inverted index.

1. Count shingle frequencies across the corpus. Documents with too many unique shingles cannot reach the required
   overlap and are pruned, which eliminates most documents. Identical shingle sets are deduplicated.
2. Apply prefix filtering: two similar sets must share one of their rarest shingles (their *prefixes*). Each set is
   assigned to the candidate group of its *hub*, the set with the highest mean log shingle frequency (``typicality``)
   among those it shares a prefix shingle with. Candidate groups are partitioned into *cells* of bounded size.
3. Each cell builds an inverted index of its members, which is queried with DivideSkip by those members and by *probes*:
   other sets that share a prefix shingle with its group. Probes are split into shards of bounded size, each with its
   own replica of the cell. A cell emits link counts and a spanning forest instead of all matching pairs.
4. In a group that spans several cells, the *core* consists of the sets within half the maximum distance of the hub.
   Jaccard distance satisfies the triangle inequality, so core sets are all linked and need no pairwise comparison. The
   cost of a near-duplicate cluster is therefore its size times its number of outliers.
5. Unless links are counted, sets already known to be connected need no comparison either. Loose clusters first go
   through two rounds of random partitioning into cells, and each large connected component found becomes a core.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainwatch.functions.batches import concat_ranges
from mainwatch.llm.arrays import factorize, run_offsets, segment_sums, count_unique
from mainwatch.llm.blocks import BLOCK_BYTES, DistributedLookup, map_blocks
from mainwatch.llm.divide_skip import InvertedIndex
from mainwatch.llm.frames import (
    broadcast_if_small,
    doc_id,
    pack_rows,
    row_key,
    stored,
    unpack_rows,
    text_or_empty,
)
from mainwatch.llm.words import RollingHash, WordSpans
from mainwatch.llm.workers import prepare_workers
from mainwatch.operators.components import connected_components
from mainwatch.operators.frames import explode_literals
from mainwatch.operators.joins import salted_join
from mainwatch.operators.ordering import first_row_per_group

_MAX_COUNT = np.iinfo(np.uint16).max
_ROWS_PER_BATCH = 10_000
# At this ratio, replicating a cell for each extra shard adds at most half as many rows as the cell has probes.
_PROBES_PER_MEMBER = 2
_RANDOM_PARTITION_ROUNDS = 2
_SHINGLE_SET_SCHEMA = (
    "row_key struct<no_id: boolean, doc_id: long, text_hash: long>, size long, "
    "fingerprint binary, shingles array<long>, prefix_length int, typicality double"
)


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Shingle size in words and minimum similarity for a link. Block and cell sizes only affect performance.

    Enabling ``count_links`` requires finding every link, which is quadratic in the size of a loose cluster.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    block_bytes: int = BLOCK_BYTES
    sets_per_cell: int = 256
    shingles_per_cell: int = 1_000_000
    count_links: bool = False

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingle_words must be positive, and similarity above 0 and at most 1"
            )

    @property
    def threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(1_000_000)


def find_jaccard_components(
    docs: DataFrame, rules: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Link documents whose shingle sets meet the similarity threshold, and group them into connected components.

    Shingles are ASCII-lowercased word n-grams, compared by 64-bit hash; a text shorter than the shingle size forms a
    single shingle. Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    the component), ``n_links`` (links to other rows, only with ``count_links``), ``is_first`` (whether the row has its
    component's minimum ``row_key``) and ``row_key``.

    Null or empty text has no shingles and no links. Text is never truncated, and the threshold is inclusive. Duplicate
    rows are linked to each other. ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input yields empty output.
    """
    prepare_workers(docs.sparkSession)
    keyed_docs = docs.select(doc_id(), text_or_empty(), row_key().alias("row_key"))
    frequency_lookup = DistributedLookup(
        partial(_count_block_shingles, rules),
        [np.uint32, np.uint16],
        _sum_shingle_counts,
        np.uint16,
    )
    doc_sets = stored(
        map_blocks(
            keyed_docs,
            [frequency_lookup],
            partial(_build_shingle_sets, rules),
            _SHINGLE_SET_SCHEMA,
            rules.block_bytes,
        )
    )
    candidates = doc_sets.filter(F.col("fingerprint").isNotNull())
    sets = _deduplicate_sets(candidates)
    assignments = _assign_cells(sets, _build_candidate_groups(sets), rules)
    routes = _in_shifts(
        _route_to_cells(assignments), _PROBES_PER_MEMBER * rules.sets_per_cell
    )
    links = stored(
        _search_cells(sets, routes, rules).unionByName(_build_core_edges(assignments))
    )

    clustered = salted_join(
        candidates.select("row_key", "size", "fingerprint"),
        _summarise_components(sets, links),
        ["fingerprint"],
    )
    singletons = doc_sets.filter(F.col("fingerprint").isNull()).select(
        "row_key", "size"
    )
    first_row_key = F.coalesce("first", "row_key")
    return clustered.unionByName(singletons, allowMissingColumns=True).select(
        "row_key.doc_id",
        F.col("size").alias("n_shingles"),
        first_row_key["doc_id"].alias("component_id"),
        *[F.coalesce("n_links", F.lit(0)).alias("n_links")] * rules.count_links,
        (first_row_key == F.col("row_key")).alias("is_first"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, rules: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each component found by ``find_jaccard_components``.

    Rows with the same id and text are deduplicated, even if the text is empty.
    """
    first_row_keys = (
        find_jaccard_components(docs, rules)
        .filter("is_first")
        .select("row_key")
        .distinct()
    )
    # Duplicate rows are dropped map-side before the shuffle, and the join reuses that shuffle.
    deduplicated = first_row_per_group(
        pack_rows(docs, row_key=row_key()), ["row_key"], by=["row_key"]
    )
    return unpack_rows(deduplicated.join(first_row_keys.hint("merge"), "row_key"))


def _shingles(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles in the block, including duplicates, and the shingle count per text."""
    words = WordSpans(pc.ascii_lower(block["text"]))
    counts = np.maximum(words.window_counts(width), words.counts > 0)
    widths = np.repeat(np.minimum(words.counts, width), counts)
    return (
        RollingHash(words.hashes)(concat_ranges(words.offsets[:-1], counts), widths),
        counts,
    )


def _count_block_shingles(
    rules: JaccardJoinConfig, block: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, counts = count_unique(_shingles(block, rules.shingle_words)[0])
    return hashes, hashes, np.minimum(counts, _MAX_COUNT)


def _sum_shingle_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum counts by key. Collisions between truncated hashes can only overestimate a count, so no links are lost."""
    codes = factorize(keys)[1]
    return np.minimum(np.bincount(codes, counts), _MAX_COUNT)[codes]


def _build_shingle_sets(
    rules: JaccardJoinConfig, block: pa.Table, corpus_counts: np.ndarray
) -> pa.Table:
    """Compute each document's set size and, unless it is pruned, its fingerprint and non-unique shingles, rarest first."""
    hashes, counts = _shingles(block, rules.shingle_words)
    unique_indices, codes = factorize(hashes)
    row_code_pairs = np.sort(np.repeat(np.arange(len(block)) << 32, counts) | codes)
    row_code_pairs = row_code_pairs[run_offsets(row_code_pairs)[:-1]]
    hashes = hashes[unique_indices].view(np.int64)
    codes = row_code_pairs.astype(np.uint32)
    offsets = np.searchsorted(row_code_pairs, np.arange(len(block) + 1) << 32)
    sizes, (numerator, denominator) = (
        np.diff(offsets),
        rules.threshold.as_integer_ratio(),
    )
    prefix_lengths = (
        segment_sums(corpus_counts[codes] > 1, offsets)
        + (-numerator * sizes // denominator)
        + 1
    )

    fingerprints = [None] * len(block)
    shingles = [None] * len(block)
    typicality = np.zeros(len(block))
    seen = set()
    for row in np.flatnonzero((prefix_lengths > 0) & (sizes > 0)):
        row_codes = codes[offsets[row] : offsets[row + 1]]
        fingerprints[row], frequencies = (
            xxhash.xxh3_128_digest(hashes[row_codes]),
            corpus_counts[row_codes],
        )
        if fingerprints[row] not in seen:
            seen.add(fingerprints[row])
            shingles[row] = hashes[
                row_codes[
                    np.argsort(frequencies, kind="stable")[
                        np.count_nonzero(frequencies == 1) :
                    ]
                ]
            ]
            typicality[row] = np.log(frequencies, dtype=np.float64).mean()
    nullable_key_type = pa.struct(
        [field.with_nullable(True) for field in block["row_key"].type]
    )
    columns = {
        "row_key": block["row_key"].cast(nullable_key_type),
        "size": sizes,
        "fingerprint": pa.array(fingerprints, pa.binary()),
        "shingles": pa.array(shingles, pa.list_(pa.int64())),
        "prefix_length": prefix_lengths.astype(np.int32),
        "typicality": typicality,
    }
    return pa.table(columns)


def _deduplicate_sets(candidates: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct set, with its row count (``copies``) and minimum row key (``first``)."""
    sets = candidates.groupBy("fingerprint", "size", "prefix_length").agg(
        F.count("*").alias("copies"),
        F.min("row_key").alias("first"),
        F.first("shingles", ignorenulls=True).alias("shingles"),
        F.max("typicality").alias("typicality"),
    )
    with_prefix = sets.withColumn(
        "prefix", F.slice("shingles", 1, F.col("prefix_length"))
    )
    return stored(with_prefix.withColumn("node", F.monotonically_increasing_id()))


def _build_candidate_groups(sets: DataFrame) -> DataFrame:
    """Return the sets that share a prefix shingle with another set, with their ``hub`` and shared ``prefix`` shingles."""
    postings = sets.select(
        "node", "size", "copies", "typicality", F.explode("prefix").alias("shingle")
    )
    most_typical = F.max(F.struct("typicality", "node"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("sets"), most_typical.alias("top")
    )
    shared_postings = salted_join(
        postings.drop("typicality"),
        shingle_stats.filter(F.col("sets") > 1).drop("sets"),
        ["shingle"],
    )
    hub = F.max("top")["node"].alias("hub")
    return stored(
        shared_postings.groupBy("node", "size", "copies").agg(
            hub, F.collect_list("shingle").alias("prefix")
        )
    )


def _required_cell_count(rules: JaccardJoinConfig) -> Column:
    fractional_cells = F.greatest(
        F.count("*") / rules.sets_per_cell, F.sum("size") / rules.shingles_per_cell
    )
    return F.ceil(fractional_cells).alias("cells")


def _assign_cells(
    sets: DataFrame, members: DataFrame, rules: JaccardJoinConfig
) -> DataFrame:
    """Assign each member a ``group`` (its hub's core or non-core sets) and a cell index within that group (``lane``)."""
    large_groups = stored(
        members.groupBy("hub")
        .agg(_required_cell_count(rules))
        .filter(F.col("cells") > 1)
        .select("hub")
    )
    hubs = sets.select(
        F.col("node").alias("hub"), F.struct("size", "shingles").alias("centre")
    )
    large_group_sets = (
        members.select("node", "hub")
        .join(broadcast_if_small(large_groups), "hub")
        .join(sets.hint("merge"), "node")
    )
    with_hub = large_group_sets.join(
        broadcast_if_small(stored(hubs.join(broadcast_if_small(large_groups), "hub"))),
        "hub",
    )
    overlap = F.size(F.array_intersect("shingles", "centre.shingles")).cast("long")
    numerator, denominator = ((1 + rules.threshold) / 2).as_integer_ratio()
    is_core = denominator * overlap >= numerator * (
        F.col("size") + F.col("centre.size") - overlap
    )
    classified = stored(
        with_hub.select("node", "hub", "size", "copies", is_core.alias("core"))
    )
    if not rules.count_links:
        classified = _add_connected_cores(sets, classified, rules)

    group_stats = stored(
        classified.groupBy("hub", "core").agg(
            _required_cell_count(rules), F.sum("copies").alias("group_copies")
        )
    )
    with_group_stats = classified.join(
        broadcast_if_small(group_stats), ["hub", "core"]
    ).select("node", "core", "cells", "group_copies")
    all_members = members.join(with_group_stats.hint("merge"), "node", "left").fillna(
        {"core": False, "cells": 1}
    )
    cell_index = F.pmod(F.xxhash64("node"), F.col("cells")).alias("lane")
    group = F.struct("cells", "hub", "core").alias("group")
    return stored(
        all_members.select(
            "node", "copies", "prefix", "group_copies", group, cell_index
        )
    )


def _add_connected_cores(
    sets: DataFrame, classified: DataFrame, rules: JaccardJoinConfig
) -> DataFrame:
    """Search loose clusters in random cells, and promote each connected component larger than one cell to a core.

    Grouping only affects how probes are routed, so any link missed in these rounds is still found by the main search.
    """
    group_stats = classified.groupBy("hub", "core").agg(_required_cell_count(rules))
    is_loose = F.max(~F.col("core") & (F.col("cells") > 1)).alias("is_loose")
    loose_groups = stored(
        group_stats.groupBy("hub")
        .agg(F.sum("cells").alias("cells"), is_loose)
        .filter("is_loose")
    )
    if loose_groups.isEmpty():
        return classified
    replicated = explode_literals(
        classified.join(broadcast_if_small(loose_groups), "hub"),
        "deal",
        range(_RANDOM_PARTITION_ROUNDS),
    )
    cell = F.concat_ws(
        "/", "hub", "deal", F.pmod(F.xxhash64("deal", "node"), F.col("cells"))
    ).alias("cell")
    random_routes = replicated.select(
        cell, F.lit(False).alias("linked"), F.lit(False).alias("visiting"), "node"
    )
    labelled = stored(
        classified.join(
            _find_components(_search_cells(sets, random_routes, rules)).hint("merge"),
            "node",
            "left",
        )
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    large_components = stored(
        labelled.groupBy("component")
        .agg(_required_cell_count(rules))
        .filter(F.col("cells") > 1)
    )
    is_large = F.col("cells").isNotNull()
    updated_columns = {
        "hub": F.when(is_large, F.col("component")).otherwise(F.col("hub")),
        "core": F.col("core") | is_large,
    }
    return (
        labelled.join(broadcast_if_small(large_components), "component", "left")
        .withColumns(updated_columns)
        .select(*classified.columns)
    )


def _route_to_cells(assignments: DataFrame) -> DataFrame:
    """Route each set to its own cell and to the cells it must probe, so each candidate pair is compared exactly once.

    Across groups, members of the smaller group probe the larger one. Within a group, they probe higher-indexed cells.
    """
    postings = assignments.select("node", "group", F.explode("prefix").alias("shingle"))
    groups_by_shingle = postings.select(
        "shingle", F.col("group").alias("host")
    ).distinct()
    cross_group_matches = salted_join(postings, groups_by_shingle, ["shingle"]).filter(
        F.col("host") > F.col("group")
    )
    cross_group_routes = (
        cross_group_matches.select("node", "host")
        .distinct()
        .withColumn("lane", F.explode(_cell_indices(F.lit(0), "host")))
    )
    in_group_cells = F.when(F.col("group.core"), F.array("lane")).otherwise(
        _cell_indices(F.col("lane"), "group")
    )
    in_group_routes = assignments.select(
        "node",
        F.col("group").alias("host"),
        F.posexplode(in_group_cells).alias("step", "lane"),
    )
    routes = in_group_routes.unionByName(
        cross_group_routes.withColumn("step", F.lit(1))
    ).withColumn("visiting", F.col("step") > 0)
    cell = F.concat_ws("/", "host.hub", "host.core", "lane").alias("cell")
    return stored(
        routes.select(cell, F.col("host.core").alias("linked"), "visiting", "node")
    )


def _in_shifts(routes: DataFrame, visitors_per_shift: int) -> DataFrame:
    """Shard the probes of each hot cell across replicas of it. Members are compared pairwise in the first replica only."""
    shard_counts = (
        routes.filter("visiting")
        .groupBy("cell")
        .agg(F.ceil(F.count("*") / visitors_per_shift).alias("shifts"))
    )
    hot_cells = stored(shard_counts.filter(F.col("shifts") > 1))
    num_shards = F.coalesce("shifts", F.lit(1))
    probe_shard = F.array(F.pmod(F.xxhash64("cell", "node"), num_shards))
    shard = F.explode(
        F.when(F.col("visiting"), probe_shard).otherwise(
            F.sequence(F.lit(0), num_shards - 1)
        )
    )
    sharded = routes.join(broadcast_if_small(hot_cells), "cell", "left").withColumn(
        "shift", shard
    )
    skip_member_pairs = F.col("linked") | (F.col("shift") > 0)
    return sharded.select(
        F.concat_ws("/", "cell", "shift").alias("cell"),
        skip_member_pairs.alias("linked"),
        "visiting",
        "node",
    )


def _search_cells(
    sets: DataFrame, routes: DataFrame, rules: JaccardJoinConfig
) -> DataFrame:
    routed_sets = routes.join(sets.hint("merge"), "node").select(*_ShingleSet._fields)
    sorted_sets = routed_sets.repartition("cell").sortWithinPartitions(
        "cell", "visiting"
    )
    return sorted_sets.mapInArrow(
        partial(_search_partition, rules.threshold), "a long, b long, links long"
    )


def _cell_indices(start: Column, group: str) -> Column:
    return F.sequence(start, F.col(group)["cells"] - 1)


def _build_core_edges(assignments: DataFrame) -> DataFrame:
    link_count = (F.col("group_copies") - F.col("copies")).alias("links")
    return assignments.filter("group.core").select(
        F.col("node").alias("a"), F.col("group.hub").alias("b"), link_count
    )


class _ShingleSet(NamedTuple):
    """A shingle set routed to a cell, either as a member or as a probe (``visiting``).

    If ``linked`` is true, links between the cell's members are computed elsewhere.
    """

    cell: str
    linked: bool
    visiting: bool
    node: int
    size: int
    copies: int
    shingles: np.ndarray


def _read_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[_ShingleSet]:
    for batch in batches:
        end_offsets = np.cumsum(batch["shingles"].value_lengths())
        shingles = np.split(
            batch["shingles"].flatten().to_numpy().view(np.uint64), end_offsets[:-1]
        )
        yield from map(
            _ShingleSet,
            *(batch[name].to_pylist() for name in _ShingleSet._fields[:-1]),
            shingles,
        )


def _search_partition(
    threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cells = groupby(_read_sets(batches), lambda shingle_set: shingle_set.cell)
    rows = (row for _, sets in cells for row in _search_cell(threshold, sets))
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(
            list(np.array(chunk, np.int64).T), names=["a", "b", "links"]
        )


def _search_cell(
    threshold: Fraction, sets: Iterable[_ShingleSet]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(a, b, links)`` rows, where node ``a`` is connected to ``b`` and ``links`` adds to the link count of ``a``.

    The cell's members must come first and are indexed. Probes are streamed because their number is unbounded.
    """
    sets_by_role = groupby(sets, lambda shingle_set: shingle_set.visiting)
    members, (_, probes) = list(next(sets_by_role)[1]), next(sets_by_role, (True, ()))
    if members[0].visiting or (members[0].linked and not probes):
        return
    index = InvertedIndex(
        [member.shingles for member in members], [member.size for member in members]
    )
    nodes, copies = np.array([(member.node, member.copies) for member in members]).T
    roots = nodes.copy()
    link_counts = np.zeros(len(members), np.int64)

    def search(query: _ShingleSet, end_index: int) -> np.ndarray:
        matches = index.search(query.shingles, query.size, threshold, end_index)
        link_counts[matches] += query.copies
        return matches

    def merge_components(matches: np.ndarray) -> None:
        roots[np.isin(roots, roots[matches])] = roots[matches[0]]

    for i, member in enumerate([] if members[0].linked else members[1:], 1):
        matches = search(member, i)
        link_counts[i] += copies[matches].sum()
        merge_components(np.append(matches, i))
    for probe in probes:
        if len(matches := search(probe, len(members))):
            merge_components(matches)
            yield probe.node, roots[matches[0]], copies[matches].sum()
    yield from zip(
        nodes[link_counts > 0],
        roots[link_counts > 0],
        link_counts[link_counts > 0],
        strict=True,
    )


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.filter(F.col("a") != F.col("b")).select(
        "a", "b", F.col("b").cast("double").alias("locality")
    )
    return connected_components(edges)


def _summarise_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each set's ``fingerprint`` with its component's minimum row key (``first``) and its per-row ``n_links``."""
    link_counts = links.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    nodes = sets.join(_find_components(links), "node", "left").join(
        link_counts, "node", "left"
    )
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    # Salt components to avoid skew: the window only sees one pre-aggregated row per component and salt.
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    component = F.coalesce("component", "node").alias("component")
    salt = F.pmod(F.xxhash64("node"), F.lit(num_partitions))
    labelled = stored(
        nodes.select("fingerprint", "first", component, salt.alias("share"), n_links)
    )
    partial_min_keys = labelled.groupBy("component", "share").agg(
        F.min("first").alias("first")
    )
    component_min_keys = stored(
        partial_min_keys.withColumn(
            "first", F.min("first").over(Window.partitionBy("component"))
        )
    )
    return (
        labelled.drop("first")
        .join(component_min_keys.hint("merge"), ["component", "share"])
        .drop("component", "share")
    )
