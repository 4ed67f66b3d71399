"""Near-duplicate document clustering using LSH banding over HyperMinHash sketches.

Documents with identical shingle sets are deduplicated first. Remaining documents that share a band become
candidates. Each candidate pair is screened by estimated similarity and then verified on the full shingle sets.

The pairs of a whole bucket are never materialised. Each iteration compares a document with one tile's worth of
others from its buckets, which connects a cluster of any size with linear work. Once few cross-component pairs
remain, a final pass checks all of them so that no edge between components is lost. That pass merges buckets that
contain the same documents across bands. Both kinds of comparison run in bounded-size tiles (blocks of the pairwise
comparison matrix), and a tile emits only edges that connect different components.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tickmere.llm.batches import Batches, map_groups, map_texts, run_offsets, unpack
from tickmere.llm.hyperminhash import N_BUCKETS, SKETCH_SCHEMA, HyperMinHash
from tickmere.llm.tables import checkpoint_and_maybe_broadcast, stored
from tickmere.operators.components import find_component_roots

# Approximate capacity of one side of a tile. The shingle limit takes over when documents are long.
TILE_DOCUMENTS, TILE_SHINGLES = 400, 400_000

_DOCUMENT_COLUMNS = ["doc_id", "n_shingles", "component"]

# Tiles (r, c) assigned to a member: its whole column plus, for probes (``asks``), its whole row; or each one's diagonal tile.
_ALL_TILES = """array_union(
    transform(sequence(0, n_rows - 1), r -> struct(r, column AS c)),
    IF(asks, transform(sequence(0, n_columns - 1), c -> struct(row AS r, c)), array()))"""
_DIAGONAL_TILES = "array_distinct(array(struct(row AS r, row AS c), struct(column AS r, column AS c)))"


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Each ``text`` is ASCII-lowercased and split on ASCII whitespace. Its shingles are its distinct n-grams of
    ``shingle_words`` words, or the whole word sequence if that is shorter. Two documents share an edge if the
    Jaccard similarity of their shingle sets is at least ``threshold``. There are no false positives, and the
    false-negative rate for a pair exactly at the threshold is about 1 in 10,000.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component)
    and ``kept`` (whether the row has that id). Rows with no words or a null id match nothing and are kept. Rows that
    share an id are treated as duplicates of one document and share its component. Other columns are dropped.
    """
    minhash = HyperMinHash(shingle_words, threshold)
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    sketches = stored(map_texts(texts, minhash.sketch, SKETCH_SCHEMA), "sketches")
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_duplicates = checkpoint_and_maybe_broadcast(
        _find_exact_duplicates(valid_sketches)
    )
    roots = _cluster_similar(
        minhash, valid_sketches.join(exact_duplicates, "doc_id", "left_anti"), texts
    )

    nodes = sketches.join(exact_duplicates, "doc_id", "left").withColumn(
        "node", coalesce("original", "doc_id")
    )
    with_components = nodes.join(
        checkpoint_and_maybe_broadcast(roots), "node", "left"
    ).withColumn("component_id", coalesce("root", "node"))
    return with_components.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate ``doc_id`` to its ``original``, the smallest id with the same shingle set."""
    digest_groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("size")
    )
    members = sketches.join(
        checkpoint_and_maybe_broadcast(digest_groups.filter("size > 1")), "digest"
    )
    return (
        members.filter("doc_id != original")
        .groupBy("doc_id")
        .agg(F.min("original").alias("original"))
    )


def _cluster_similar(
    minhash: HyperMinHash, sketches: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return ``node`` and ``root`` for each document whose component contains a smaller id."""
    bands = posexplode(minhash.band_keys("registers")).alias("band", "bucket")
    banded = sketches.select("doc_id", "n_shingles", bands)
    shared_buckets = (
        banded.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = stored(
        banded.join(
            checkpoint_and_maybe_broadcast(shared_buckets), "bucket", "left_semi"
        ),
        "bucket-members",
    )
    candidates = checkpoint_and_maybe_broadcast(members.select("doc_id").distinct())
    registers = stored(
        sketches.select("doc_id", "registers").join(candidates, "doc_id", "left_semi"),
        "registers",
    )
    texts = stored(texts.join(candidates, "doc_id", "left_semi"), "candidate-texts")

    def find_edges(tile_members: DataFrame) -> DataFrame:
        schema = "tile long, doc_id long, component long, partners array<long>"
        screened = map_groups(
            tile_members.join(registers, "doc_id"),
            "tile",
            partial(_screen_candidates, minhash),
            schema,
        )
        return map_groups(
            screened.join(texts, "doc_id"),
            "tile",
            partial(_verify_candidates, minhash),
            "node long, root long",
        )

    roots = members.selectExpr("doc_id AS node", "doc_id AS root").limit(0)
    for iteration in count():
        members = stored(
            _unresolved_bucket_members(members, roots, iteration), "unsettled-members"
        )
        n_members, n_pairs = members.select(
            F.count("*"), expr("sum(IF(asks, double(size), 0))")
        ).first()
        if n_members == 0:
            return roots
        # An iteration costs about TILE_DOCUMENTS pairs per member. The cutoff grows to limit unproductive iterations.
        is_last = iteration > 0 and n_pairs <= n_members * TILE_DOCUMENTS * 4 ** (
            iteration - 1
        )
        groups, tiles_expr = (
            (_merge_buckets(members), _ALL_TILES)
            if is_last
            else (_group_by_leader(members), _DIAGONAL_TILES)
        )
        roots = find_component_roots(
            roots.union(
                stored(
                    find_edges(_assign_to_tiles(groups, tiles_expr, iteration)), "links"
                )
            )
        )
        if is_last:
            return roots


def _unresolved_bucket_members(
    members: DataFrame, roots: DataFrame, iteration: int
) -> DataFrame:
    """Return the members of buckets that span multiple components, with a random leader per bucket.

    Members outside the bucket's largest (``main``) component are flagged as probes in ``asks``.
    """
    with_components = members.join(
        roots, members["doc_id"] == col("node"), "left"
    ).select(
        "bucket",
        "band",
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component"),
    )
    leader = F.min(xxhash64(lit(iteration), "doc_id")).alias("leader")
    component_stats = with_components.groupBy("bucket", "component").agg(
        leader, F.count("*").alias("size")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.min("leader").alias("leader"),
        F.sum("size").alias("size"),
        min_by("component", struct(-col("size"), "component")).alias("main"),
        F.count("*").alias("n_components"),
    )
    unresolved = checkpoint_and_maybe_broadcast(
        buckets.filter("n_components > 1").drop("n_components")
    )
    return with_components.join(unresolved, "bucket").withColumn(
        "asks", col("component") != col("main")
    )


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Group members by bucket, merging buckets with the same main component unless that increases the pair count."""
    pair_counts = members.groupBy("main", "doc_id").agg(
        F.sum(when(col("asks"), col("size"))).alias("n_pairs")
    )
    merge_flags = pair_counts.groupBy("main").agg(
        expr("double(count(n_pairs)) * count(*) <= sum(double(n_pairs)) AS merges")
    )
    group_key = (
        when(col("merges"), xxhash64("main")).otherwise(col("bucket")).alias("bucket")
    )
    flagged = members.join(
        checkpoint_and_maybe_broadcast(merge_flags.filter("merges")), "main", "left"
    )
    return flagged.groupBy(group_key, *_DOCUMENT_COLUMNS, "asks").agg(
        collect_set("band").alias("bands")
    )


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Group each document under the smallest leader of its buckets. Similar documents usually share a group."""
    groups = members.groupBy(_DOCUMENT_COLUMNS).agg(F.min("leader").alias("bucket"))
    return groups.withColumns({"asks": lit(True), "bands": array().cast("array<int>")})


def _assign_to_tiles(groups: DataFrame, tiles_expr: str, seed: int) -> DataFrame:
    """Hash-partition each group's probes into rows and all members into columns, then assign tiles by ``tiles_expr``."""
    load = greatest(col("n_shingles") / TILE_SHINGLES, lit(1 / TILE_DOCUMENTS))
    grid_shapes = groups.groupBy("bucket").agg(
        ceil(F.sum(when(col("asks"), load))).alias("n_rows"),
        ceil(F.sum(load)).alias("n_columns"),
    )
    with_grid = groups.join(
        checkpoint_and_maybe_broadcast(grid_shapes.filter("n_columns > 1")),
        "bucket",
        "left",
    ).fillna(1, ["n_rows", "n_columns"])
    axis_hashes = {
        axis: xxhash64(lit(f"{axis} {seed}"), "doc_id") for axis in ("row", "column")
    }
    with_coords = with_grid.withColumns(
        {
            axis: pmod(axis_hash, col(f"n_{axis}s"))
            for axis, axis_hash in axis_hashes.items()
        }
    )
    return with_coords.selectExpr("*", f"inline({tiles_expr})").selectExpr(
        "xxhash64(bucket, r, c) AS tile",
        "bands",
        *_DOCUMENT_COLUMNS,
        "asks",
        "r = row AS in_row",
        "c = column AS in_column",
    )


def _screen_candidates(minhash: HyperMinHash, tile_members: pa.RecordBatch) -> Batches:
    """Keep the members of pairs that may reach the similarity threshold. Each probe lists its matches in ``partners``.

    A pair that shares several buckets is handled only by the group whose ``bands`` include its first shared band.
    If ``bands`` is empty, any shared band qualifies.
    """
    tile_ids, bands, ids, sizes, component, is_probe, in_row, in_column = (
        tile_members[name].to_numpy(False)
        for name in ("tile", "bands", *_DOCUMENT_COLUMNS, "asks", "in_row", "in_column")
    )
    registers = unpack(tile_members["registers"], np.uint16)[0].reshape(-1, N_BUCKETS)
    match_ids = [ids[:0]] * len(tile_members)
    has_match = np.zeros(len(tile_members), bool)
    for start, stop in pairwise(run_offsets(tile_ids)):
        column_members = start + np.flatnonzero(in_column[start:stop])
        for probe in start + np.flatnonzero(is_probe[start:stop] & in_row[start:stop]):
            candidates = column_members[
                (component[column_members] != component[probe])
                & (~is_probe[column_members] | (ids[column_members] > ids[probe]))
            ]
            if len(candidates):
                first_band = minhash.first_shared_band(
                    registers[probe], registers[candidates]
                )
                candidates = candidates[
                    (
                        (first_band[:, None] == bands[probe]).any(axis=1)
                        if len(bands[probe])
                        else first_band >= 0
                    )
                ]
            if len(candidates):
                candidates = candidates[
                    minhash.may_reach(
                        registers[probe],
                        sizes[probe],
                        registers[candidates],
                        sizes[candidates],
                    )
                ]
            if len(candidates):
                match_ids[probe], has_match[probe], has_match[candidates] = (
                    ids[candidates],
                    True,
                    True,
                )
    match_array = pa.array(match_ids, pa.list_(pa.int64()))
    yield tile_members.select(["tile", "doc_id", "component"]).append_column(
        "partners", match_array
    ).filter(has_match)


def _verify_candidates(minhash: HyperMinHash, tile_members: pa.RecordBatch) -> Batches:
    """Yield the edges between components whose exact Jaccard similarity meets the threshold."""
    tiles = (
        tile_members[start:stop]
        for start, stop in pairwise(run_offsets(tile_members["tile"].to_numpy()))
    )
    edges = np.array(
        [edge for tile in tiles for edge in _verify_tile(minhash, tile)], np.int64
    ).reshape(-1, 2)
    yield pa.record_batch({"node": edges[:, 0], "root": edges[:, 1]})


def _verify_tile(
    minhash: HyperMinHash, tile_members: pa.RecordBatch
) -> Iterator[tuple[int, int]]:
    numerator, denominator = Fraction(str(minhash.threshold)).as_integer_ratio()
    shingle_sets = minhash.exact_sets(tile_members["text"])
    index_by_id = {
        doc_id: idx for idx, doc_id in enumerate(tile_members["doc_id"].to_pylist())
    }
    component = tile_members["component"].to_numpy().copy()
    in_probe_set = np.zeros(sum(map(len, shingle_sets)), bool)
    for probe, match_ids in enumerate(tile_members["partners"]):
        in_probe_set[shingle_sets[probe]] = True
        for candidate in map(index_by_id.get, match_ids.values.to_numpy().tolist()):
            if component[probe] != component[candidate]:
                n_shared = int(np.count_nonzero(in_probe_set[shingle_sets[candidate]]))
                if n_shared and denominator * n_shared >= numerator * (
                    len(shingle_sets[probe]) + len(shingle_sets[candidate]) - n_shared
                ):
                    yield component[candidate], component[probe]
                    component[component == component[candidate]] = component[probe]
        in_probe_set[shingle_sets[probe]] = False
