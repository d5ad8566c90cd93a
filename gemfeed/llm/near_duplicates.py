"""Near-duplicate documents by MinHash bands, Bayesian pruning and exact confirmation.

A document's set holds its distinct five-word shingles (the whole sequence if
it has fewer words), case-folded.  Two documents are linked when their sets
have a Jaccard similarity of at least 0.85; duplicates are what links reach.

1. Documents with equal sets become one node, so thousands of copies cost one.
2. Each node gets ``BANDS * ROWS`` MinHash values.  Nodes that agree on a whole
   band are candidates.  A pair at the threshold shares no band with
   probability ``(1 - 0.85 ** ROWS) ** BANDS``, below one in a million.
3. Candidate pairs are compared one batch of MinHash values at a time.  After
   each batch a pair goes if the posterior probability that it reaches the
   threshold is below ``MISS``.
4. Survivors are confirmed on their full sets.  First every node is compared
   with its most similar partners only.  After these links are merged, bands
   whose nodes lie in several components are searched for links between them.

Bands that many nodes share are dealt out in blocks, differently for each band,
so no task holds a whole large group.  Nodes are first compared inside their
blocks.  Copies have then mostly become one component per band, and only the
nodes outside a band's largest component are compared with its other blocks.
The rows compared thus grow with the band, not with its square, unless its
texts aren't alike.  Only links that join components are listed, never all pairs.

Texts that are null or have no words have an empty set, are linked with
nothing and are kept.  Repeated rows count as copies.  A null id never is the
smallest of its component.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemfeed.llm.groups import connected_components, group_cuts, whole_groups
from gemfeed.llm.words import mix, slices, split_words, window_codes
from gemfeed.session import new_work_dir

SHINGLE = 5
SIMILAR, OF = 85, 100
BANDS, ROWS = 24, 5
BATCH = 24
MISS = 1e-6
BLOCK = 1000
FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle codes of every text."""
    words = split_words(texts, fold_case=True)
    windows = window_codes(words.codes, SHINGLE)
    out = []
    for a, b in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        out.append(np.unique(windows[a:b - SHINGLE + 1]) if b - a >= SHINGLE else window_codes(words.codes[a:b], max(1, b - a)))
    return out


def set_digest(codes: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart."""
    high, low = mix(codes + np.uint64(1)).sum(), mix(codes ^ FACTORS[0]).sum()
    return int(high.astype(np.int64)), int(low.astype(np.int64))


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of MinHash values per set; sets must not be empty."""
    codes = np.concatenate(sets)
    cuts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), len(FACTORS)), dtype=np.uint32)
    for k, factor in enumerate(FACTORS):
        out[:, k] = np.minimum.reduceat(codes * factor, cuts) >> np.uint64(32)
    return out


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(part.column("text"))
            full = [i for i, s in enumerate(sets) if len(s)]
            hashes = min_hashes([sets[i] for i in full]) if full else np.zeros((0, BANDS * ROWS), np.uint32)
            bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(full), BANDS)).copy()
            for row in range(ROWS):
                bands = mix(bands * FACTORS[0] + hashes[:, row::ROWS])
            row_of = {i: j for j, i in enumerate(full)}
            digests = [set_digest(s) if len(s) else (None, None) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([d[0] for d in digests], pa.int64()), pa.array([d[1] for d in digests], pa.int64()),
                 pa.array([hashes[row_of[i]].tobytes() if i in row_of else None for i in range(len(sets))], pa.binary()),
                 pa.array([bands[row_of[i]].view(np.int64) if i in row_of else None for i in range(len(sets))], pa.list_(pa.int64()))],
                ["doc_id", "row", "n_shingles", "high", "low", "hashes", "bands"])


def least_matches(n: int) -> int:
    """Fewest matches among ``n`` MinHash values that leave a pair a chance of ``MISS`` to reach the threshold.

    With a uniform prior, P(similarity >= t | k of n match) = P(Binomial(n + 1, t) <= k).
    """
    t, total = SIMILAR / OF, 0.0
    for k in range(n + 1):
        total += comb(n + 1, k) * t ** k * (1 - t) ** (n + 1 - k)
        if total >= MISS:
            return k
    return n


def similar_pairs(hashes: np.ndarray, component: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows of different components that survive all batches, and their matches."""
    a, b = np.triu_indices(len(hashes), 1)
    apart = component[a] != component[b]
    a, b = a[apart], b[apart]
    matches = np.zeros(len(a), dtype=np.int32)
    for done in range(0, hashes.shape[1], BATCH):
        for column in hashes.T[done:done + BATCH]:
            matches += column[a] == column[b]
        alive = matches >= least_matches(min(done + BATCH, hashes.shape[1]))
        a, b, matches = a[alive], b[alive], matches[alive]
    return a, b, matches


def _closest(a: np.ndarray, b: np.ndarray, matches: np.ndarray) -> np.ndarray:
    """Positions of the pairs that are the best of either of their rows."""
    best = []
    for end in (a, b):
        order = np.lexsort((-matches, end))
        best.append(order[group_cuts(end[order])[:-1]] if len(order) else order)
    return np.unique(np.concatenate(best))


def _closest_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs of each node with its most similar partners in other components.

    ``members`` has rows of (grp, node, component, hashes).
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "grp"):
            nodes, component, hashes = table["node"].to_numpy(), table["component"].to_numpy(), _hash_rows(table)
            cuts = group_cuts(table["grp"].to_numpy())
            found = []
            for start, end in zip(cuts, cuts[1:]):
                a, b, matches = similar_pairs(hashes[start:end], component[start:end])
                if len(a):
                    some = _closest(a, b, matches)
                    found.append(np.stack([nodes[start:end][a[some]], nodes[start:end][b[some]]]))
            if found:
                ends = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], ["a", "b"])

    return members.select("grp", "node", "component", "hashes").repartition("grp").sortWithinPartitions("grp").mapInArrow(
        pairs, "a bigint, b bigint").distinct()


def _hash_rows(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint32).reshape(-1, BANDS * ROWS)


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets, by matrix products over the shingles that several sets hold."""
    codes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(codes, return_inverse=True, return_counts=True)
    several = counts > 1
    column, owner = (np.cumsum(several) - 1)[column[several[column]]], owner[several[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)))
    width = 4096
    for at in range(0, int(several.sum()), width):
        part = slice(*np.searchsorted(column, [at, at + width]))
        held = np.zeros((len(sets), width), dtype=np.float32)
        held[owner[part], column[part] - at] = 1
        common += held @ held.T
    return common


def _missing_links(members: DataFrame) -> DataFrame:
    """Confirmed links between different components, from rows of (grp, node, component, hashes, codes).

    Each group returns at most one link for each component that it joins to others.
    """
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "grp"):
            nodes, component, hashes = table["node"].to_numpy(), table["component"].to_numpy(), _hash_rows(table)
            cuts = group_cuts(table["grp"].to_numpy())
            found = []
            for start, end in zip(cuts, cuts[1:]):
                a, b, _ = similar_pairs(hashes[start:end], component[start:end])
                if not len(a):
                    continue
                rows, place = np.unique(np.concatenate([a, b]), return_inverse=True)
                sets = [np.frombuffer(table["codes"][int(start + r)].as_buffer(), np.uint64) for r in rows]
                x, y = place[:len(a)], place[len(a):]
                sizes, common = np.array([len(s) for s in sets]), common_shingles(sets)[x, y]
                linked = OF * common >= SIMILAR * (sizes[x] + sizes[y] - common)
                top = {int(c): int(c) for c in component[start:end]}
                for i, j in zip(rows[x[linked]] + start, rows[y[linked]] + start):
                    c, d = int(component[i]), int(component[j])
                    while top[c] != c:
                        c = top[c]
                    while top[d] != d:
                        d = top[d]
                    if c != d:
                        top[max(c, d)] = min(c, d)
                        found.append((int(nodes[i]), int(nodes[j])))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    return members.select("grp", "node", "component", "hashes", "codes").repartition("grp").sortWithinPartitions("grp").mapInArrow(
        links, "a bigint, b bigint")


def _blocks_apart(members: DataFrame, merged: DataFrame) -> DataFrame:
    """Groups in which nodes of large bands meet those of other blocks and components.

    ``members`` has rows of (band, n, node), ``n`` being the size of the band.
    Every node stays in its own block, and the strays, which are the nodes
    outside the band's largest component, visit all blocks.  Strays come in
    blocks too, so a group holds about ``2 * BLOCK`` nodes.
    """
    large = members.where(F.col("n") > BLOCK).join(merged, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = large.groupBy("band", "component").agg(F.count("*").alias("size")).groupBy("band").agg(
        F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("all"))
    strays = F.col("all") - F.col("main.size")
    blocks = lambda size: F.ceil(size / BLOCK).cast("int")
    apart = large.join(largest.where(strays > 0), "band").select(
        "band", "node", "component", (F.col("component") != F.col("main.component")).alias("stray"),
        blocks(F.col("all")).alias("blocks"), blocks(strays).alias("stray_blocks"))
    block, stray_block = (F.pmod(F.xxhash64("node", "band"), F.col(count)).cast("int") for count in ("blocks", "stray_blocks"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    at_home = apart.withColumn("x", block).withColumn("y", every("stray_blocks"))
    visiting = apart.where("stray").withColumn("y", stray_block).withColumn("x", every("blocks"))
    return at_home.unionByName(visiting).select("node", "component", F.xxhash64("band", "x", "y").alias("grp")).distinct()


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(OF * both >= SIMILAR * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("codes").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("codes").alias("set_b")), "b")
            .mapInArrow(check, "a bigint, b bigint"))


def _full_sets(docs: DataFrame, nodes: DataFrame, key: str) -> DataFrame:
    """The shingle set of each node (node, doc_id, high, low), read again from the documents with its ``key``."""
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"))
                # An id may come with several texts; only the node's own counts.
                right = [set_digest(s) == (h, w) for s, h, w in zip(sets, part.column("high").to_pylist(), part.column("low").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.array([s.tobytes() for s in sets], pa.binary())],
                                                 ["node", "codes"]).filter(pa.array(right, pa.bool_()))

    wanted = nodes.select("node", F.col(key).alias("node_key"), "high", "low")
    return (docs.join(wanted, F.col(key).eqNullSafe(F.col("node_key"))).select("node", "high", "low", "text")
            .mapInArrow(codes, "node bigint, codes binary").dropDuplicates(["node"]))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    key_column: str | None = None) -> DataFrame:
    """Per row: set size, the smallest id of its component, and whether it is kept.

    Exactly the rows that carry their component's smallest id are kept.  Where
    ids may be missing or repeated, ``key_column`` can name a stored integer
    that is unique per row.  It is returned as ``row``, and of each component
    only one row is kept: the one with the smallest id, then the smallest key.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    key = F.monotonically_increasing_id() if key_column is None else F.col(key_column).cast("long")
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), key.alias("row"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = stored(docs.mapInArrow(_signatures, "doc_id bigint, row bigint, n_shingles bigint, high bigint, low bigint, "
                                  "hashes binary, bands array<bigint>"), "signatures")
    nodes = stored(rows.where("n_shingles > 0").groupBy("high", "low").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("first_doc"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first_row")), "nodes")
    firsts = rows.join(nodes.select(F.col("node").alias("row")), "row", "left_semi")
    members = firsts.select(F.col("row").alias("node"), F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = members.join(shared, "band").select(
        "node", "band", "n", F.xxhash64("band", F.pmod(F.xxhash64("node", "band"), blocks)).alias("grp"))
    hashes = rows.select(F.col("row").alias("node"), "hashes")
    grouped = stored(dealt.join(hashes, "node"), "groups")

    def sets_of(pairs: DataFrame) -> DataFrame:
        involved = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
        return _full_sets(docs, rows.join(involved, "row").select(F.col("row").alias("node"), "doc_id", "row", "high", "low"),
                          "doc_id" if key_column is None else "row")

    closest = stored(_closest_pairs(grouped.withColumn("component", F.col("node"))), "closest-pairs")
    sets = stored(sets_of(closest), "sets")
    links = stored(_confirm(closest, sets), "first-links")
    merged = connected_components(links, f"{folder}/first-components")
    # Only nodes with a surviving partner have a set.
    left = (grouped.join(sets.select("node"), "node", "left_semi").join(merged, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
    more = stored(_missing_links(left.join(sets, "node")), "more-links")
    if not more.isEmpty():
        links = links.unionAll(more)
        merged = connected_components(links, f"{folder}/components")
    if not grouped.where(F.col("n") > BLOCK).isEmpty():
        apart = stored(_blocks_apart(grouped.select("band", "n", "node"), merged).join(hashes, "node"), "blocks-apart")
        pairs = stored(_closest_pairs(apart), "pairs-apart")
        if not pairs.isEmpty():
            last = stored(_missing_links(apart.join(stored(sets_of(pairs), "sets-apart"), "node")), "last-links")
            merged = connected_components(links.unionAll(last), f"{folder}/last-components")
    labelled = nodes.join(merged, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("first_doc").alias("component_id"), F.min("first_row").alias("first_row"))
    ends = labelled.drop("first_row").join(smallest, "component").select("high", "low", "component_id", "first_row.row")
    ends = ends.withColumnRenamed("row", "first_row")
    found = rows.select("doc_id", "row", "n_shingles", "high", "low").join(ends, ["high", "low"], "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    if key_column is None:
        return found.select("doc_id", "n_shingles", component.alias("component_id"),
                            F.col("doc_id").eqNullSafe(component).alias("kept"))
    return found.select("doc_id", "row", "n_shingles", component.alias("component_id"),
                        ((F.col("n_shingles") == 0) | (F.col("row") == F.col("first_row"))).alias("kept"))


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
