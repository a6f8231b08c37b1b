"""Near-duplicate embeddings: inverted lists with product-quantised residuals.

Vectors are scaled to length 1 and listed under the closest of a set of coarse centres, with a short
code of what is left over. A vector looks for partners in every list that can hold one within the radius, which
geometry tells exactly. There, sums from lookup tables give distances to the coded vectors; those that can be
within the radius, given each code's own error, are compared by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.storage import saved

SUBSPACES, CODES = 8, 64
#: Members of a list that one task compares with as many seekers.
BLOCK = 2048


def _centres(rows: np.ndarray, n: int, seed: int = 3, rounds: int = 10) -> np.ndarray:
    """k-means; at most ``n`` centres."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.permutation(len(rows))[:n]].copy()
    for _ in range(rounds):
        nearest = _squares(rows, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        counts = np.bincount(nearest, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0][:, None]
    return centres


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to the few rows of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


@dataclass
class Quantiser:
    coarse: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, rows: np.ndarray, lists: int) -> Quantiser:
        coarse = _centres(rows, lists)
        left = rows - coarse[_squares(rows, coarse).argmin(1)]
        return cls(coarse, [_centres(part, CODES) for part in np.array_split(left, min(SUBSPACES, rows.shape[1]), axis=1)])

    def parts(self, left: np.ndarray) -> list[np.ndarray]:
        return np.split(left, np.cumsum([b.shape[1] for b in self.books])[:-1], axis=1)

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, code and coding error of each row."""
        where = _squares(rows, self.coarse).argmin(1)
        parts = self.parts(rows - self.coarse[where])
        codes = np.stack([_squares(p, b).argmin(1) for p, b in zip(parts, self.books, strict=True)], axis=1)
        error = sum(((p - b[codes[:, k]]) ** 2).sum(1) for k, (p, b) in enumerate(zip(parts, self.books, strict=True)))
        return where, codes.astype(np.uint8), np.sqrt(error)

    def probes(self, rows: np.ndarray, radius: float) -> np.ndarray:
        """[row, list]: whether a vector within ``radius`` can be closer to that centre than to the row's own."""
        squares = _squares(rows, self.coarse)
        own = squares.argmin(1)
        gaps = np.sqrt(_squares(self.coarse, self.coarse))[own]
        beyond = (squares - squares[np.arange(len(rows)), own][:, None]) / (2 * np.maximum(gaps, 1e-12))
        beyond[gaps < 1e-9] = 0
        return beyond <= radius + 1e-6

    def distances(self, seekers: np.ndarray, where: int, codes: np.ndarray) -> np.ndarray:
        """Of exact seekers to coded members of one list."""
        total = np.zeros((len(seekers), len(codes)))
        for k, (part, book) in enumerate(zip(self.parts(seekers - self.coarse[where]), self.books, strict=True)):
            total += _squares(part, book)[:, codes[:, k]]
        return np.sqrt(total)


def _unit(rows: pd.Series) -> np.ndarray:
    vectors = np.stack(rows.to_numpy()).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                           cosine: float = 0.98, sample: int = 20_000) -> DataFrame:
    """Link vectors of equal label and length whose cosine is at least ``cosine``.

    Returns one row per vector: its id, ``n_links`` (other vectors linked directly, copies too),
    ``component_id`` (smallest id reachable, its own included) and ``kept`` (whether it is that one). A NULL label, a NULL,
    empty or zero vector and one with NULL or non-finite components link with nothing. The quantiser is fitted on about
    ``sample`` vectors of each length; every vector is indexed. Ids are integers; rows that repeat one are vectors of one name.
    """
    spark, radius = vectors.sparkSession, float(np.sqrt(2 - 2 * cosine))
    rows = vectors.select(F.col(f"`{vec_id}`").alias("id"), F.col(f"`{label}`").alias("label"), F.col(f"`{embedding}`").alias("v"))
    wide = F.transform("v", lambda x: x.cast("double"))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("size", F.size("v")).withColumn("key", F.when(
        F.col("label").isNotNull() & fine, F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.transform(wide, lambda x: (x + 0.0).cast("string"))), 256)))
    # copies are one node; its number is its place in a table that is written once
    nodes = saved(rows.where("key is not null").groupBy("key").agg(
        F.first("label").alias("label"), F.first("size").alias("size"), F.first("v").alias("v"), F.count("*").alias("copies"), F.min("id").alias("first_id")), "vectors")
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    links = []
    for size, n in sorted((r["size"], r["n"]) for r in nodes.groupBy("size").agg(F.count("*").alias("n")).collect()):
        own = nodes.where(F.col("size") == size)
        drawn = own.where(F.pmod(F.xxhash64("key"), F.lit(1_000_003)) / 1_000_003 < sample / n).select("v").toPandas()
        if not len(drawn):
            drawn = own.select("v").limit(sample).toPandas()
        links.append(_links(own, Quantiser.fit(_unit(drawn["v"]), int(np.clip(n // 1000, 1, 1024))), cosine, radius))
    if not links:
        return rows.select(F.col("id").alias(vec_id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    found = saved(found, "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.select("key", "node", "copies", "first_id").join(counts, "node", "left").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    named = saved(named, "named-vectors")
    lowest = saved(named.groupBy("component").agg(F.min("first_id").alias("lowest")), "lowest")
    named = named.join(lowest, "component").select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "lowest")
    out = rows.select("id", "key").join(saved(named, "vector-groups"), "key", "left")
    component = F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("lowest"))
    return out.select(F.col("id").alias(vec_id), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))


def _links(nodes: DataFrame, quantiser: Quantiser, cosine: float, radius: float) -> DataFrame:
    """(node, links, root): by block of comparisons, how many vectors a node links with and a node of its group there."""
    shared = nodes.sparkSession.sparkContext.broadcast(quantiser)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for i in range(0, len(rows), 4096):
                part = rows.iloc[i:i + 4096]
                if not len(part):
                    continue
                unit = _unit(part["v"])
                where, codes, error = shared.value.encode(unit)
                yield part.assign(list=where.astype("int32"), member=True, code=[c.tobytes() for c in codes], error=error)
                row, cell = np.nonzero(shared.value.probes(unit, radius))
                yield part.iloc[row].assign(list=cell.astype("int32"), member=False, code=b"", error=0.0)

    placed = saved(nodes.select("node", "label", "copies", "v").mapInPandas(
        place, f"node long, label {dict(nodes.dtypes)['label']}, copies long, v {dict(nodes.dtypes)['v']}, list int, member boolean, code binary, error double"), "lists")
    sizes = placed.groupBy("label", "list").agg(*(F.ceil(F.count_if(c) / BLOCK).cast("int").alias(n) for c, n in (
        (F.col("member"), "member_blocks"), (~F.col("member"), "seeker_blocks")))).where("member_blocks > 0")
    # every block of members meets every block of seekers of its list, in a task of its own
    own = F.xxhash64("node")
    member, seeker = F.pmod(own, F.col("member_blocks")).cast("int"), F.pmod(own, F.col("seeker_blocks")).cast("int")
    dealt = placed.join(saved(sizes, "list-sizes"), ["label", "list"]).withColumn("other", F.explode(F.when(
        F.col("member"), F.sequence(F.lit(0), F.col("seeker_blocks") - 1)).otherwise(F.sequence(F.lit(0), F.col("member_blocks") - 1))))
    dealt = dealt.withColumn("m", F.when(F.col("member"), member).otherwise(F.col("other"))).withColumn(
        "s", F.when(F.col("member"), F.col("other")).otherwise(seeker))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        members, seekers = group[group["member"]], group[~group["member"]]
        if not len(members) or not len(seekers):
            return pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")
        a, b = _unit(seekers["v"]), _unit(members["v"])
        codes = np.frombuffer(b"".join(members["code"]), np.uint8).reshape(len(members), -1)
        near = shared.value.distances(a, int(group["list"].iloc[0]), codes) <= radius + members["error"].to_numpy() + 1e-6
        i, j = np.nonzero(near)
        exact = np.concatenate([np.einsum("ij,ij->i", a[i[k:k + 65536]], b[j[k:k + 65536]]) for k in range(0, len(i), 65536)] or [np.zeros(0)])
        x, y = seekers["node"].to_numpy(), members["node"].to_numpy()
        linked = (exact >= cosine) & (x[i] != y[j])
        i, j = i[linked], j[linked]
        links = np.bincount(i, members["copies"].to_numpy()[j], len(x)).astype(np.int64)
        names, at = np.unique(np.concatenate([x[i], y[j]]), return_inverse=True)
        p, q, root = at[:len(i)], at[len(i):], np.arange(len(names))
        while True:  # the smallest node of each group within the block
            before = root.copy()
            low = np.minimum(root[p], root[q])
            np.minimum.at(root, p, low)
            np.minimum.at(root, q, low)
            root = root[root]
            if (root == before).all():
                break
        seen = np.flatnonzero(links)
        return pd.concat([pd.DataFrame({"node": x[seen], "links": links[seen], "root": x[seen]}),
                          pd.DataFrame({"node": names, "links": 0, "root": names[root]})])

    return dealt.select("node", "label", "copies", "v", "list", "member", "code", "error", "m", "s").groupBy("label", "list", "m", "s").applyInPandas(
        compare, "node long, links long, root long")
