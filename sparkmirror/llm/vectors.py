"""Near copies among embeddings, found by searching a flat graph of neighbours.

Vectors are dealt to overlapping clusters. In each, every vector gets links to near vectors in different
directions (robust pruning), and a vector's lists from all its clusters are joined. A search walks this
graph from the clusters' medoids towards the query, then spreads from every vector in range to its
neighbours until no more are in range. A sample of vectors compared with all others measures the recall;
if too low, the search repeats with a wider beam. All links are confirmed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmirror.llm.components import components
from sparkmirror.sources.workspace import saved

#: Vectors that a cluster should have, and the most clusters there are; beyond that they get larger.
CLUSTER_ROWS, MOST_CLUSTERS = 1000, 2048
#: Neighbouring clusters searched as one graph.
AREA_CLUSTERS = 16
#: Vectors that clusters are fitted on.
SAMPLE_ROWS = 40_000
#: Clusters whose graphs take in a vector, and nearest clusters in whose areas it is searched.
BUILT_IN, SEARCHED_IN = 2, 4

#: Links kept per vector and cluster, the near and the random vectors they are chosen from, and how
#: much nearer another link must be to make one needless.
DEGREE, NEAR, RANDOM, SLACK = 24, 48, 16, 1.2

#: Vectors compared with all others to measure recall, the recall wanted, and the beams tried for it.
AUDITED, RECALL, BEAMS = 1024, 0.99, (12, 48, 192)

QUERIES_AT_ONCE, PAIRS_AT_ONCE = 1024, 50_000


def nearest(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` centres most alike to each vector, the nearest first."""
    likeness = vectors @ centres.T
    return np.argsort(-likeness, axis=1, kind="stable")[:, :count]


def fitted(vectors: np.ndarray, count: int) -> np.ndarray:
    """Centres of at most ``count`` clusters of unit vectors."""
    pick = np.random.default_rng(len(vectors))
    centres = vectors[pick.permutation(len(vectors))[:count]]
    for _ in range(8):
        at = nearest(vectors, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, at, vectors)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-9), centres)
    return centres


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix of unit vectors in double precision."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very small or large values stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cluster_graph(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Links (from, to) between the vectors of one cluster, and its medoid."""
    count = len(vectors)
    vectors = vectors.astype(np.float32)
    medoid = int(np.argmax(vectors @ vectors.mean(axis=0)))
    if count == 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), medoid
    pick = np.random.default_rng(count)
    near = min(NEAR, count - 1)
    starts, ends = [], []
    for first in range(0, count, QUERIES_AT_ONCE):
        rows = np.arange(first, min(first + QUERIES_AT_ONCE, count))
        likeness = vectors[rows] @ vectors.T
        likeness[np.arange(len(rows)), rows] = -2
        pool = np.hstack([np.argpartition(-likeness, near - 1, axis=1)[:, :near], pick.integers(0, count, (len(rows), RANDOM))])
        far = 2 - 2 * np.take_along_axis(likeness, pool, axis=1)  # squared distances
        far[pool == rows[:, None]] = np.inf
        for step in range(DEGREE):
            best = far.argmin(axis=1)
            open_rows = np.flatnonzero(np.isfinite(far[np.arange(len(rows)), best]))
            if not len(open_rows):
                break
            chosen = pool[open_rows, best[open_rows]]
            starts.append(rows[open_rows])
            ends.append(chosen)
            if step < 2:  # lead back from the nearest ones, so that every vector can be reached
                starts.append(chosen)
                ends.append(rows[open_rows])
            between = 2 - 2 * np.einsum("rpd,rd->rp", vectors[pool[open_rows]], vectors[chosen])
            rest = far[open_rows]
            rest[(SLACK**2 * between <= rest) | (pool[open_rows] == chosen[:, None])] = np.inf
            far[open_rows] = rest
    return np.concatenate(starts), np.concatenate(ends), medoid


class Graph(NamedTuple):
    vectors: np.ndarray
    first: np.ndarray  # where each vector's neighbours start
    neighbours: np.ndarray
    medoids: np.ndarray

    def around(self, query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, neighbour) for each neighbour of each node."""
        counts = self.first[node + 1] - self.first[node]
        ends = np.cumsum(counts)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[node] - ends + counts, counts)
        return np.repeat(query, counts), self.neighbours[at]


def in_range(graph: Graph, queries: np.ndarray, beam: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) for the nodes found whose likeness to a query, itself a node, is ``least`` or more."""
    vectors, count = graph.vectors, len(queries)
    seen = np.zeros((count, len(vectors)), bool)
    seen[np.arange(count), queries] = True
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def fresh(query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs not met before, with their likeness."""
        new = ~seen[query, node]
        key = np.unique(query[new].astype(np.int64) * len(vectors) + node[new])
        query, node = np.divmod(key, len(vectors))
        seen[query, node] = True
        likeness = np.einsum("pd,pd->p", vectors[queries[query]], vectors[node])
        near = likeness >= least
        found.append((query[near], node[near]))
        return query, node, likeness

    nodes, scores = np.zeros((count, beam), np.int64), np.full((count, beam), -2.0, np.float32)
    ready = np.zeros((count, beam), bool)

    def take_in(query: np.ndarray, node: np.ndarray, likeness: np.ndarray) -> None:
        """Keep the best nodes of each query; ``query`` ascends."""
        rows, starts, sizes = np.unique(query, return_index=True, return_counts=True)
        if not len(rows):
            return
        place = np.arange(len(query)) - np.repeat(starts, sizes), np.repeat(np.arange(len(rows)), sizes)
        more = np.zeros((len(rows), sizes.max()), np.int64), np.full((len(rows), sizes.max()), -2.0, np.float32)
        more[0][place[1], place[0]], more[1][place[1], place[0]] = node, likeness
        wide = [np.hstack(pair) for pair in ((nodes[rows], more[0]), (scores[rows], more[1]), (ready[rows], more[1] > -2))]
        best = np.argpartition(-wide[1], beam - 1, axis=1)[:, :beam]
        nodes[rows], scores[rows], ready[rows] = (np.take_along_axis(x, best, axis=1) for x in wide)

    take_in(*fresh(np.repeat(np.arange(count), len(graph.medoids)), np.tile(graph.medoids, count)))
    # A query that is a medoid starts from its own neighbours.
    take_in(*fresh(*graph.around(np.flatnonzero(np.isin(queries, graph.medoids)), queries[np.isin(queries, graph.medoids)])))
    while ready.any():
        best = np.where(ready, scores, -3).argmax(axis=1)
        rows = np.flatnonzero(ready[np.arange(count), best])
        ready[rows, best[rows]] = False
        take_in(*fresh(*graph.around(rows, nodes[rows, best[rows]])))
    done = 0
    while done < len(found):  # spread from all nodes in range
        query, node = found[done]
        for at in range(0, len(query), PAIRS_AT_ONCE // DEGREE):
            part = slice(at, at + PAIRS_AT_ONCE // DEGREE)
            fresh(*graph.around(query[part], node[part]))
        done += 1
    return np.concatenate([q for q, _ in found]), np.concatenate([x for _, x in found])


def joined(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node linked with each of ``count`` nodes, given undirected links."""
    root = np.arange(count)
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(after, ends, least)
        after = after[after]
        if (after == root).all():
            return root
        root = after


KEY = ["label", "size"]


class Clusters(NamedTuple):
    """Centres per (label, vector length), and the area each centre belongs to."""

    centres: dict[tuple[int, int], np.ndarray]
    areas: dict[tuple[int, int], np.ndarray]


def clusters_of(classes: DataFrame) -> tuple[Clusters, int]:
    """Fit clusters on a bounded sample of each large group, and say how many vectors each should have.

    At most ``MOST_CLUSTERS`` groups are large enough to need more than one, so the driver gets few rows.
    """
    sizes = classes.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    rows = max(CLUSTER_ROWS, -(-total // MOST_CLUSTERS))
    large = sizes.filter(F.col("n") > rows)
    wanted = {(r.label, r["size"]): -(-r.n // rows) for r in large.collect()}
    if not wanted:
        return Clusters({}, {}), rows
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    picked = F.abs(F.xxhash64("class_id", F.lit("sample")) % 1_000_000) < int(share * 1_000_000) + 1
    sample = classes.filter(picked).join(F.broadcast(large), KEY, "left_semi").select(*KEY, "embedding").toArrow()
    centres, areas = {}, {}
    labels, lengths = sample["label"].to_numpy(), sample["size"].to_numpy()
    for (label, size), count in wanted.items():
        here = np.flatnonzero((labels == label) & (lengths == size))
        if len(here):
            centres[label, size] = fitted(unit_rows(sample["embedding"].take(pa.array(here))), count)
            found = len(centres[label, size])
            groups = fitted(centres[label, size], -(-found // AREA_CLUSTERS))
            areas[label, size] = nearest(centres[label, size], groups, 1)[:, 0]
    return Clusters(centres, areas), rows


def placed(classes: DataFrame, clusters: Clusters) -> DataFrame:
    """``classes`` plus clusters (the nearest few) and areas (those of somewhat more clusters)."""
    shared = classes.sparkSession.sparkContext.broadcast(clusters)  # at most MOST_CLUSTERS vectors, or twice that

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, areas = shared.value
        for batch in batches:
            table = pa.Table.from_batches([batch])
            labels, lengths = batch["label"].to_numpy(), batch["size"].to_numpy()
            at, around = [[0]] * len(labels), [[0]] * len(labels)
            for key in centres:
                here = np.flatnonzero((labels == key[0]) & (lengths == key[1]))
                if len(here):
                    near = nearest(unit_rows(table["embedding"].take(pa.array(here))), centres[key], SEARCHED_IN)
                    for i, row in zip(here.tolist(), near):
                        at[i], around[i] = row[:BUILT_IN].tolist(), np.unique(areas[key][row]).tolist()
            kinds = pa.list_(pa.int32())
            yield table.append_column("clusters", pa.array(at, kinds)).append_column("areas", pa.array(around, kinds)).to_batches()[0]

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    return classes.mapInArrow(run, f"{schema}, clusters array<int>, areas array<int>")


def in_parts(rows: DataFrame, key: list[str], most: int) -> DataFrame:
    """``rows`` plus ``parts``: in how many parts a group must be cut to have about ``most`` rows each."""
    sizes = rows.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("parts"))
    # Few groups can be that large: at most one per ``most`` rows, which grows as clusters do.
    return rows.join(F.broadcast(sizes.filter("parts > 1")), key, "left").fillna(1, ["parts"])


def graph_links(rows: DataFrame, cluster_rows: int) -> DataFrame:
    """class_id, neighbours and medoid of each vector, joined over its clusters."""
    dealt = rows.select(*KEY, "class_id", "embedding", F.explode("clusters").alias("cluster"))
    # A cluster of very many alike vectors is cut at random; each part has a medoid to start from.
    dealt = in_parts(dealt, [*KEY, "cluster"], 4 * min(cluster_rows, CLUSTER_ROWS))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("class_id"), "parts"))

    def run(table: pa.Table) -> pa.Table:
        ids = table["class_id"].to_numpy()
        starts, ends, medoid = cluster_graph(unit_rows(table["embedding"]))
        order = np.argsort(starts, kind="stable")
        offsets = np.searchsorted(starts[order], np.arange(len(ids) + 1))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids[ends[order]]))
        return pa.table({"class_id": ids, "neighbours": lists, "medoid": np.arange(len(ids)) == medoid})

    lists = dealt.select(*KEY, "cluster", "part", "class_id", "embedding").groupBy(*KEY, "cluster", "part")
    lists = lists.applyInArrow(run, "class_id bigint, neighbours array<bigint>, medoid boolean")
    together = F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")  # at most two lists
    return lists.groupBy("class_id").agg(together, F.max("medoid").alias("medoid"))


def graph_search(rows: DataFrame, beam: int, threshold: float) -> DataFrame:
    """class_id, links (rows linked with it) and root (a smaller class linked with it) from each area searched."""
    areas = in_parts(rows.withColumn("area", F.explode("areas")), [*KEY, "area"], 4 * AREA_CLUSTERS * CLUSTER_ROWS)
    own = areas.withColumn("part", F.pmod(F.xxhash64("class_id"), "parts").cast("int"))
    # Parts of an area meet pairwise, each pair in its own task.
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.struct(F.least(x, "part").alias("i"), F.greatest(x, "part").alias("j")))
    met = own.withColumn("pair", F.explode(others)).select("*", "pair.i", "pair.j")

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        area, i, j = (x.as_py() for x in key[2:])
        table = table.sort_by("class_id")
        ids, copies, part = (table[c].to_numpy() for c in ("class_id", "copies", "part"))
        exact = unit_rows(table["embedding"])
        lists = table["neighbours"].combine_chunks()
        start, end = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
        at = np.minimum(np.searchsorted(ids, end), len(ids) - 1)
        inside = ids[at] == end
        first = np.searchsorted(start[inside], np.arange(len(ids) + 1))
        medoids = np.flatnonzero(table["medoid"].to_numpy())
        graph = Graph(exact.astype(np.float32), first, at[inside], medoids if len(medoids) else np.array([0]))
        pairs = []
        for queries in np.array_split(np.arange(len(ids)), -(-len(ids) // QUERIES_AT_ONCE)):
            query, node = in_range(graph, queries, beam, threshold - 1e-4)
            a, b = np.minimum(queries[query], node), np.maximum(queries[query], node)
            pairs.append(np.unique(a * len(ids) + b))
        a, b = np.divmod(np.unique(np.concatenate(pairs)), len(ids))
        areas = [set(x) for x in table["areas"].to_pylist()]
        keep = np.zeros(len(a), bool)
        for at in range(0, len(a), PAIRS_AT_ONCE):
            x, y = a[at : at + PAIRS_AT_ONCE], b[at : at + PAIRS_AT_ONCE]
            keep[at : at + PAIRS_AT_ONCE] = np.einsum("pd,pd->p", exact[x], exact[y]) >= threshold
        if i != j:
            keep &= part[a] != part[b]
        if max(map(len, areas)) > 1:  # a pair that meets in several areas counts in the first
            at = np.flatnonzero(keep)
            keep[at] = [min(areas[x] & areas[y]) == area for x, y in zip(a[at].tolist(), b[at].tolist())]
        a, b = a[keep], b[keep]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        linked = np.flatnonzero(links)
        return pa.table({"class_id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[joined(len(ids), a, b)[linked]]})

    columns = [*KEY, "area", "i", "j", "class_id", "embedding", "copies", "neighbours", "medoid", "areas", "part"]
    groups = met.select(*columns).groupBy(*KEY, "area", "i", "j")
    return groups.applyInArrow(run, "class_id bigint, links bigint, root bigint")


def recall(classes: DataFrame, links: DataFrame, threshold: float) -> float:
    """Share of the true links of a sample of ``classes`` that ``links`` (class_id, links) holds."""
    sample = classes.orderBy(F.xxhash64("class_id", F.lit("audit"))).limit(AUDITED)
    asked = sample.join(links, "class_id", "left").select("class_id", *KEY, "embedding", F.coalesce("links", F.lit(0)).alias("links"))
    asked = asked.toArrow()
    if not len(asked):
        return 1.0
    shared = classes.sparkSession.sparkContext.broadcast(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        ids, labels, lengths = (asked[c].to_numpy() for c in ("class_id", *KEY))
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            table = pa.Table.from_batches([batch])
            of = table["label"].to_numpy(), table["size"].to_numpy()
            for label, size in {*zip(labels.tolist(), lengths.tolist())}:
                here, there = np.flatnonzero((labels == label) & (lengths == size)), np.flatnonzero((of[0] == label) & (of[1] == size))
                if len(there):
                    some = table.take(pa.array(there))
                    near = unit_rows(asked["embedding"].take(pa.array(here))) @ unit_rows(some["embedding"]).T >= threshold
                    near &= ids[here][:, None] != some["class_id"].to_numpy()
                    total[here] += near @ some["copies"].to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], names=["class_id", "links"])

    true = classes.mapInArrow(run, "class_id bigint, links bigint").groupBy("class_id").agg(F.sum("links").alias("links"))
    true = {r.class_id: r.links for r in true.collect()}
    there = sum(true.values())
    return sum(min(n, true[i]) for i, n in zip(asked["class_id"].to_pylist(), asked["links"].to_pylist())) / there if there else 1.0


def near_vectors(rows: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link the vectors of ``rows`` (vec_id, embedding, label) whose cosine is ``threshold`` or more.

    Only vectors of the same label and length are compared. Returns vec_id, n_links (other rows linked),
    component_id (smallest vec_id reachable over links) and kept (whether that is the row's own) for every
    row. Rows whose label, id or embedding is null, or whose embedding is empty, all zero or holds a null or
    non-finite component, link with nothing. Equal vectors are searched for once, so repeated rows cost nothing.
    """
    vector = F.col("embedding").cast("array<double>")
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    good = good & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), vector.alias("embedding"), good.alias("good"))
    usable = rows.filter("good").withColumn("size", F.size("embedding"))
    classes = usable.groupBy(*KEY, "embedding").agg(F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
    classes = saved(classes.withColumn("class_id", F.monotonically_increasing_id()), "vector-classes")
    clusters, cluster_rows = clusters_of(classes)
    at = placed(classes, clusters)
    graph = saved(at.join(graph_links(at, cluster_rows), "class_id"), "vector-graph")
    for beam in BEAMS:
        searched = saved(graph_search(graph, beam, threshold), "vector-links")
        links = searched.groupBy("class_id").agg(F.sum("links").alias("links"))
        if recall(classes, links, threshold) >= RECALL:
            break
    found = components(searched.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    found = found.join(classes.select("class_id", "least_id"), F.col("class_id") == F.col("node")).select("node", "component", "least_id")
    least = found.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = found.join(least, "component").select("node", "component_id")
    of_class = classes.join(links, "class_id", "left").join(found, F.col("class_id") == F.col("node"), "left")
    of_class = of_class.select(
        F.col("label").alias("c_label"),
        F.col("embedding").alias("c_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "least_id").alias("component_id"),
    )
    same = F.col("good") & (F.col("label") == F.col("c_label")) & (F.col("embedding") == F.col("c_embedding"))
    result = rows.join(of_class, same, "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings of ``folder``."""
    return near_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
