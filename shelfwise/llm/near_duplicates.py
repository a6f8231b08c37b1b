"""Near-duplicate documents: an inverted join on the coordinates of MinHash signatures.

Every document has a set of word shingles and a MinHash signature of it. Two documents are
candidates if their signatures agree in enough coordinates. To find them, each set is posted under
pairs of a coordinate and its value. Only as many pairs are posted as needed for any two candidates to meet in
one posting, rare values first; the common values are never merged but looked up, when the
agreeing coordinates of two sets that met are counted.

Members of a posting are not all compared with each other. First each is compared with a few leaders of the
posting: the documents whose postings are largest (those nearest to the origin of a family of
copies) and one chosen at random, in one order for all postings. This puts large families of copies into
groups cheaply. Then members of different groups are compared. A pair becomes a link only if the full
shingle sets are as alike as asked.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.storage import discard, saved
from shelfwise.llm.tokens import Words, map_texts, mix, spaced_words

#: At a similarity of 0.8, two signatures agree in fewer coordinates than asked with probability 1e-6.
COORDINATES, MATCHES = 48, 24
#: Two sets that agree in MATCHES coordinates share one of so many, in any order that all sets have in common.
POSTED = COORDINATES - MATCHES + 1
#: Bits of the parity map of a set.
PARITIES = 1024
#: Values are ordered by how often they occur in texts of about so many characters in all.
SAMPLE_CHARS = 48_000_000
_FACTORS = (mix(np.arange(1, COORDINATES + 1)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of ``size`` words, document after document, and each one's document.

    A document with fewer words has them all as its one shingle.
    """
    hashes, counts = words.hash(), words.per_doc
    first = np.cumsum(counts) - counts
    n = len(hashes)
    whole = np.zeros(n, np.uint64)
    for k in range(size):
        # beyond the document's end nothing is added
        there = np.arange(n) + k < (first + counts)[words.doc]
        whole[there] = mix(whole[there] * np.uint64(3) + hashes[k:][there[: n - k]] if k else hashes)
    at = np.arange(n) - first[words.doc]
    full = (at + size <= counts[words.doc]) | (at == 0)
    shingles, docs = whole[full], words.doc[full]
    order = np.lexsort((shingles, docs))
    shingles, docs = shingles[order], docs[order]
    new = np.ones(len(docs), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (docs[1:] != docs[:-1])
    return shingles[new], docs[new]


def _set_ids(shingles: np.ndarray, sizes: np.ndarray) -> list[bytes | None]:
    ends = np.cumsum(sizes)
    return [hashlib.blake2b(shingles[e - n:e].tobytes(), digest_size=16).digest() if n else None
            for n, e in zip(sizes.tolist(), ends.tolist(), strict=True)]


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values.view(np.int64)))


def _parities(shingles: np.ndarray, docs: np.ndarray, n: int) -> np.ndarray:
    """Whether the number of shingles in each of PARITIES classes is odd, as bits. Two maps differ in no more bits than their sets in shingles."""
    at = docs * PARITIES + (shingles % np.uint64(PARITIES)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=n * PARITIES) & 1).astype(bool)).view(np.uint64)


def _coordinates(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Keys of the coordinate-value pairs of each set that isn't empty, one row a set."""
    full = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[full]
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(starts), COORDINATES), np.uint64)
    for k, factor in enumerate(_FACTORS if len(starts) else ()):
        keys[:, k] = mix(np.minimum.reduceat(short * factor, starts) + np.uint64(k + 1 << 33))
    return keys


def _common_values(rows: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Coordinate values that several texts of a sample have, in order, and how many do. Any sample gives right results, a good one few comparisons."""
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    rate = min(1.0, SAMPLE_CHARS / max(total, 1))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < rate * 1_000_003).select("text").distinct()

    def make(texts: list[str]) -> list:
        shingles, docs = shingle_sets(spaced_words(texts), size)
        sizes = np.bincount(docs, minlength=len(texts))
        return [_lists(_coordinates(shingles, sizes).ravel(), (sizes > 0) * COORDINATES)]
    found = (map_texts(drawn, "text", "keys array<long>", lambda: make, keep=[]).select(F.explode("keys").alias("key"))
             .groupBy("key").count().where("count > 1").toArrow())
    known, counts = found["key"].to_numpy().view(np.uint64), found["count"].to_numpy()
    order = np.argsort(known)
    return known[order], counts[order]


def _signatures(size: int, common: tuple[np.ndarray, np.ndarray]):
    """Of each text: the size and the name of its set, the keys to post it under, its signature, cut to a byte a coordinate, and its parity map."""
    known, counts = common

    def make(texts: list[str]) -> list:
        shingles, docs = shingle_sets(spaced_words(texts), size)
        sizes = np.bincount(docs, minlength=len(texts))
        keys = _coordinates(shingles, sizes)
        often = np.zeros(keys.shape, np.int64)
        if len(known):
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            often = np.where(known[at] == keys, counts[at], 0)
        rare = np.take_along_axis(keys, np.lexsort((keys, often), axis=1)[:, :POSTED], axis=1)
        cut = keys.astype(np.uint8).view(np.uint64)
        return [sizes, _set_ids(shingles, sizes), _lists(rare.ravel(), (sizes > 0) * POSTED), _lists(cut.ravel(), (sizes > 0) * (COORDINATES // 8)),
                _lists(_parities(shingles, docs, len(texts)), np.full(len(texts), PARITIES // 64))]
    return make


def _full_sets(size: int):
    def make(texts: list[str]) -> list:
        shingles, docs = shingle_sets(spaced_words(texts), size)
        sizes = np.bincount(docs, minlength=len(texts))
        return [_set_ids(shingles, sizes), _lists(shingles, sizes)]
    return make


def _sizes_fit(n: str, m: str, percent: int) -> Column:
    """Whether sets of these sizes can be as alike as asked."""
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be as alike as asked, by their sizes, the coordinates that agree and the parity maps."""
    def differing(p: Column, q: Column) -> Column:
        # gathers the bits of every byte in its lowest one
        x = p.bitwiseXOR(q)
        for shift, mask in ((4, 0x0F0F0F0F0F0F0F0F), (2, 0x0303030303030303), (1, 0x0101010101010101)):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift)).bitwiseAND(F.lit(mask))
        return F.bit_count(x)
    apart = sum((differing(F.col(f"signature_{a}")[i], F.col(f"signature_{b}")[i]) for i in range(1, COORDINATES // 8)),
                differing(F.col(f"signature_{a}")[0], F.col(f"signature_{b}")[0]))
    odd = F.aggregate(F.zip_with(f"parities_{a}", f"parities_{b}", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda n, x: n + x)
    return (_sizes_fit(f"n_{a}", f"n_{b}", percent) & (apart <= COORDINATES - MATCHES)
            & (odd * (100 + percent) <= (F.col(f"n_{a}") + F.col(f"n_{b}")) * (100 - percent)))


def _side(sets: DataFrame, x: str, *others: str | Column) -> DataFrame:
    return sets.select(F.col("set_id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("n", "signature", "parities")), *others)


def _near_leaders(members: DataFrame, percent: int) -> DataFrame:
    """Candidates (a, b) of posting members and leaders that meet at least twice. ``members``: set_id, n, signature, parities, keys, weight.

    Sets as alike as asked share many postings, mostly under the same leader; a pair passed over here is found between groups.
    """
    posted = members.select("set_id", "n", "weight", F.explode("keys").alias("key"))
    own = F.xxhash64("set_id", F.lit(0))
    by_weight, by_chance = F.struct("weight", own, "set_id", "n"), F.struct(F.xxhash64("set_id"), own, "set_id", "n")
    orders = [F.when(own % 2 == 0, by_weight), F.when(own % 2 != 0, by_weight), by_chance]
    leaders = (posted.groupBy("key").agg(*(F.max(o).alias(f"l{i}") for i, o in enumerate(orders)))
               .select("key", F.array_distinct(F.array_compact(F.array(*(F.struct(f"l{i}.set_id", f"l{i}.n") for i in range(len(orders)))))).alias("leaders")))
    pairs = (posted.join(leaders, "key").select("set_id", "n", F.explode("leaders").alias("leader"))
             .where((F.col("set_id") != F.col("leader.set_id")) & _sizes_fit("n", "leader.n", percent))
             .groupBy(F.least("set_id", "leader.set_id").alias("a"), F.greatest("set_id", "leader.set_id").alias("b")).count()
             .where("count > 1").drop("count"))
    return pairs.join(_side(members, "a"), "a").join(_side(members, "b"), "b").where(_alike("a", "b", percent)).select("a", "b", "n_a", "n_b")


def _paired_once(meeting: DataFrame, percent: int) -> DataFrame:
    """Candidates (a, b) that share a posting and lie in different groups, each once. ``meeting``: set_id, group, alone, n, signature, parities, keys.

    Sets that are alike share many postings; they are paired in the first of them only, so a posting carries the keys before its own.
    Both joins of single sets take the same columns of them, so that their postings, which are most, are shuffled once.
    """
    posted = (meeting.where("set_id is not null").withColumn("keys", F.sort_array("keys"))
              .select("*", F.posexplode("keys").alias("at", "key")).withColumn("before", F.slice("keys", F.lit(1), F.col("at"))))
    alone, joined = posted.where("alone"), posted.where("not alone")
    fits = _alike("a", "b", percent) & ~F.arrays_overlap("before_a", "before_b")

    def side(rows: DataFrame, x: str, *others: str | Column) -> DataFrame:
        return _side(rows, x, "key", F.col("before").alias(f"before_{x}"), *others)
    single = side(alone, "a").join(side(alone, "b"), "key").where((F.col("a") < F.col("b")) & fits)
    mixed = side(alone, "a").join(side(joined, "b"), "key").where(fits)
    # a member of a group meets those of other groups only: its own, which may be many, are never enumerated
    sought = (side(joined, "a", F.col("group").alias("own")).join(joined.select("key", "group").distinct(), "key")
              .where("own < group").drop("own"))
    several = sought.join(side(joined, "b", "group"), ["key", "group"]).where(fits)
    single, mixed, several = (pairs.select("a", "b", "n_a", "n_b") for pairs in (single, mixed, several))
    return single.unionByName(mixed).unionByName(several)


def _between_groups(members: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Candidates (a, b) that share a posting and lie in different groups. ``groups``: node, component."""
    places = (members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .select("set_id", F.coalesce("component", "set_id").alias("group"), F.col("component").isNull().alias("alone"), F.explode("keys").alias("key")))
    mixed = places.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least <> most").select("key")
    meeting = places.join(mixed, "key").groupBy("set_id", "group", "alone").agg(F.collect_list("key").alias("keys"))
    meeting = saved(meeting.join(members.drop("keys", "weight"), "set_id"), "mixed-postings")
    pairs = saved(_paired_once(meeting, percent), "between-groups")
    discard(meeting)
    return pairs


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: the id, ``n_shingles`` (size of its set), ``component_id`` (smallest
    id reachable over links, its own included) and ``kept`` (whether it is that document). Words lie between
    ASCII white space, A-Z in lower case. NULL, empty and blank texts have no shingles and stay
    alone. Rows with a NULL id take part; they are kept only if their whole group has no id. Rows
    that repeat an id are separate documents of one name.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    common = spark.sparkContext.broadcast(_common_values(rows, shingle))
    made = saved(map_texts(rows.withColumn("text_key", F.xxhash64("text")), "text",
                           "n_shingles long, set_id binary, keys array<long>, signature array<long>, parities array<long>",
                           lambda: _signatures(shingle, common.value), keep=["doc_id", "text_key"]), "signatures")
    sets = made.where("n_shingles > 0")
    # copies with the same set are one member from here on
    single = saved(sets.groupBy("set_id").agg(F.first("n_shingles").alias("n"), *(F.first(c).alias(c) for c in ("keys", "signature", "parities"))), "single")
    posted = single.select("set_id", F.explode("keys").alias("key"))
    shared = saved(posted.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "postings")
    meeting = posted.join(shared, "key").groupBy("set_id").agg(F.collect_list("key").alias("keys"), F.sum("members").alias("weight"))
    members = saved(meeting.join(single.drop("keys"), "set_id"), "members")
    discard(single, shared)

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Those pairs whose full sets are as alike as asked."""
        pairs = saved(pairs, "candidates")
        wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
        carriers = made.join(wanted, "set_id", "left_semi").select("text_key").distinct()
        texts = rows.join(carriers, F.xxhash64("text") == F.col("text_key"), "left_semi")
        full_sets = saved(map_texts(texts, "text", "set_id binary, shingles array<long>", lambda: _full_sets(shingle), keep=[])
                          .dropDuplicates(["set_id"]), "sets")
        a, b = (full_sets.select(F.col("set_id").alias(x), F.col("shingles").alias(f"s_{x}")) for x in "ab")
        both = F.size(F.array_intersect("s_a", "s_b"))
        links = saved(pairs.join(a, "a").join(b, "b").select("a", "b", "n_a", "n_b", both.alias("both"))
                     .where(F.col("both") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("both")) * percent)
                     .select("a", "b"), "near-links")
        discard(full_sets, pairs)
        return links

    links = confirmed(_near_leaders(members, percent))
    groups = connected_components(links)
    others = confirmed(_between_groups(members, groups, percent))
    if not others.isEmpty():
        groups = connected_components(links.unionByName(others))
    names = sets.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    in_groups = names.join(groups.withColumnRenamed("node", "set_id"), "set_id")
    lowest = saved(in_groups.groupBy("component").agg(F.min("first_id").alias("lowest")), "lowest")
    named = groups.join(lowest, "component").select(F.col("node").alias("set_id"), "lowest")
    names = names.join(named, "set_id", "left").select("set_id", F.coalesce("lowest", "first_id").alias("component_id"))
    out = made.select("doc_id", "n_shingles", "set_id").join(saved(names, "groups"), "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select(F.col("doc_id").alias(doc_id), "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def without_near_duplicates(docs: DataFrame, text: str = "text", **options: int) -> DataFrame:
    """The documents with one of each group of near duplicates, all columns kept.

    Takes the options of ``near_duplicates``. Rows count singly, whatever their ids: of repeated rows one stays, and texts
    without words all do.
    """
    numbered = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    surplus = near_duplicates(numbered, "__row", text, **options).where(~F.col("kept")).select("__row")
    return numbered.join(surplus, "__row", "left_anti").drop("__row")
