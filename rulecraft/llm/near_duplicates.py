"""Near-duplicate documents by a multi-index join of MinHash signatures.

Texts are sets of word shingles, and a signature holds 60 MinHash values of each.  Two
sets of similarity s differ in about 60 * (1 - s) values.  A signature is split into ten
chunks of six.  By the pigeonhole principle, two signatures that differ in at most 19
values have a chunk with at most one difference, so both reach the same key when every
chunk is listed six times, leaving out another value each time.  All pairs within that
distance therefore meet.

A large family of copies meets in the same keys, so its pairs are never listed.  Each set
is first compared with one smaller id that it meets, on the full sets; that links most of a
family with one link for each member.  Then it is compared with the smallest id of each of its
other keys, if that belongs to another family.  Members of a family that are not linked after that
are compared with the rest of it, block by block, as products of matrices that say which set holds
which shingle.  Sets that share a key but belong to different families, because they are unlike
the key's smallest id, are compared in the same way within the key.

Defined cases: texts without words, or null, are linked with nothing; equal sets are one
class from the start; rows that share an id count as one document; rows without an id
stay apart, and their component is null.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulecraft.llm.components import connected_components
from rulecraft.llm.shingles import MinHasher, shingle_set, word_hashes
from rulecraft.session import work_dir

CHUNKS, CHUNK = 10, 6


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each chunk and each value left out of it."""
    chunks = signature.reshape(CHUNKS, CHUNK).astype(np.uint64)
    keys = np.arange(CHUNKS * CHUNK, dtype=np.uint64).reshape(CHUNKS, CHUNK) + np.uint64(1)
    for k in range(CHUNK):
        mixed = (keys ^ chunks[:, k : k + 1]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        keys = np.where(np.arange(CHUNK) == k, keys, mixed)
    return keys.reshape(-1).view(np.int64)


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def similarity(a: bytes, b: bytes) -> tuple[int, int]:
    """How many values two sorted sets of 64-bit hashes share, and how many they have together."""
    both = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common, len(both) - common


def links_across(left: pa.Table, right: pa.Table, percent: int) -> list[tuple[int, int]]:
    """The fewest links that join all components of which some sets are alike.

    Both tables hold node, component and shingles; a link names two components.
    """
    sides = []
    for side in (left, right):
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in side.column("shingles")]
        sides.append((np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.concatenate(sets), np.array([len(x) for x in sets])))
    (row, value, size), (row_b, value_b, size_b) = sides
    shared = np.intersect1d(value, value_b)
    common = np.zeros((len(size), len(size_b)), np.float32)
    for at in range(0, len(shared), 4096):
        part = shared[at : at + 4096]
        grids = []
        for rows, values, n in ((row, value, len(size)), (row_b, value_b, len(size_b))):
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            held = part[place] == values
            grid = np.zeros((n, len(part)), np.float32)
            grid[rows[held], place[held]] = 1
            grids.append(grid)
        common += grids[0] @ grids[1].T
    component, component_b = (side.column("component").to_numpy() for side in (left, right))
    linked = (100 * common >= percent * (size[:, None] + size_b - common)) & (component[:, None] != component_b)
    i, j = np.nonzero(linked)
    names = np.union1d(component[i], component_b[j])
    apart = np.zeros((len(names), len(names)), bool)
    row, column = np.searchsorted(names, component[i]), np.searchsorted(names, component_b[j])
    apart[row, column] = apart[column, row] = True
    found, unseen = [], np.ones(len(names), bool)
    while unseen.any():  # walk each group of alike components once
        waiting = [int(unseen.argmax())]
        unseen[waiting] = False
        while waiting:
            here = waiting.pop()
            new = np.flatnonzero(apart[here] & unseen)
            unseen[new] = False
            waiting += new.tolist()
            found += [(int(names[here]), int(names[k])) for k in new]
    return found


def group_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents are linked if the similarity of their sets of ``width``-word shingles is at
    least ``percent``; ``component_id`` is the smallest id that links lead to.
    """

    @F.arrow_udf("n_shingles bigint, digest binary, keys array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        words, hasher = word_hashes(), MinHasher(CHUNKS * CHUNK)
        sizes, digests, keys = [], [], []
        for text in texts.cast(pa.binary()):
            found = shingle_set(text.as_py() or b"", width, words)
            words.trim()
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            keys.append(chunk_keys(hasher.signature(found)) if len(found) else None)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["n_shingles", "digest", "keys"],
        )

    rows = _written(docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"), "sketches")
    named = rows.where("doc_id is not null and digest is not null")
    classes = named.groupBy("digest").agg(F.min("doc_id").alias("node"))

    # One row per distinct set, and where two or more share a key, the key's first set.
    members = named.join(classes, "digest").where("doc_id = node").select("node", F.explode("keys").alias("key"))
    first = members.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last")
    shared = _written(members.join(first, "key").where("a < node").select("key", "a", F.col("node").alias("b")), "shared-keys")
    star = _written(shared.select("a", "b").distinct(), "candidates")

    met = _written(star.select(F.col("a").alias("node")).union(star.select("b")).distinct(), "met")
    sets = _written(_full_sets(docs, met, width), "sets")
    one = star.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    pairs = _written(_compared(one, sets, percent), "compared")
    others = _still_apart(star.join(one, ["a", "b"], "left_anti"), connected_components(pairs))
    pairs = pairs.unionByName(_written(_compared(others, sets, percent), "compared"))
    links = pairs.where("linked").select("a", "b")
    near, families = connected_components(links), connected_components(pairs)
    for groups in (families, _apart_within_keys(shared, families)):
        more = _written(_within_families(sets, near, groups, percent), "links")
        if not more.isEmpty():
            links = links.unionByName(more)
            near = connected_components(links)

    merged = classes.join(near, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return rows.join(merged, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def keep_first(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group, with all their columns as they were.

    Rows that repeat both id and text stay once, rows without an id all stay.
    """
    groups = group_documents(docs, width, percent)
    copies = groups.where("component_id < doc_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti")
    name = "row without an id"
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return kept.withColumn(name, own).dropDuplicates(["doc_id", "text", name]).select(*docs.columns)


FILTER_BITS = 24


def _probably_in(nodes: DataFrame, doc_id: Column) -> Column:
    """True for every id in ``nodes`` and for few others, by a bitmap of fixed size.

    It keeps most texts out of the join that follows; what it lets through does not
    change the result.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << FILTER_BITS))
    slots = nodes.select(slot(F.col("node")).alias("slot"))
    words = slots.groupBy(F.expr("slot >> 6").alias("word")).agg(F.bit_or(F.expr("1L << cast(slot & 63 as int)")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()

    @F.arrow_udf("boolean")
    def held(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy(zero_copy_only=False)
        return pa.array((bitmap[at >> 6] >> (at & 63) & 1).astype(bool))

    return held(slot(doc_id))


def _full_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    @F.arrow_udf("binary")
    def full_set(texts: pa.Array) -> pa.Array:
        words = word_hashes()
        return pa.array([shingle_set(t.as_py() or b"", width, words).tobytes() for t in texts.cast(pa.binary())], pa.binary())

    texts = docs.where("doc_id is not null").select(F.col("doc_id").alias("node"), "text")
    return texts.where(_probably_in(nodes, F.col("node"))).join(nodes, "node", "left_semi").select("node", full_set("text").alias("shingles"))


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that share a third of their shingles, and whether they are ``linked``."""

    @F.arrow_udf("common bigint, together bigint")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        found = [similarity(x.as_py(), y.as_py()) for x, y in zip(left, right)]
        return pa.StructArray.from_arrays(
            [pa.array([x[k] for x in found], pa.int64()) for k in range(2)], ["common", "together"]
        )

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", compare("left", "right").alias("x"))
    return both.where("x.common > 0 and 3 * x.common >= x.together").select(
        "a", "b", (100 * F.col("x.common") >= percent * F.col("x.together")).alias("linked")
    )


def _still_apart(pairs: DataFrame, near: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose ends lie in different components."""
    of = lambda end: near.select(F.col("node").alias(end), F.col("component").alias(f"component_{end}"))
    both = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
    return both.where("component_a is null or component_b is null or component_a != component_b").select("a", "b")


def _apart_within_keys(shared: DataFrame, families: DataFrame) -> DataFrame:
    """``node`` and ``component``, the key, of the sets of each key that belong to different families.

    A key's smallest id has met all others and is left out.  Of keys with the same sets one is enough.
    """
    placed = shared.join(families, F.col("b") == F.col("node"), "left").select(
        "key", F.col("b").alias("node"), F.coalesce("component", "b").alias("family")
    )
    apart = placed.groupBy("key").agg(
        F.min("family").alias("low"), F.max("family").alias("high"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("all")
    ).where("low < high")
    return placed.join(apart.groupBy("n", "all").agg(F.min("key").alias("key")), "key").select("node", F.col("key").alias("component"))


def _within_families(sets: DataFrame, near: DataFrame, families: DataFrame, percent: int, block: int = 512) -> DataFrame:
    """Links between members of a family that ``near`` leaves in different components.

    Whoever is outside a family's largest component is compared with all of the family, in
    blocks of about ``block`` sets on either side.
    """
    members = families.select("node", F.col("component").alias("family")).join(near, "node", "left").select(
        "node", "family", F.coalesce("component", "node").alias("component")
    )
    size = members.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"))
    whole = size.groupBy("family").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("parts")
    ).where("parts > 1")
    whole = whole.select(
        "family", F.col("largest.component").alias("largest"), F.ceil(F.col("n") / block).alias("blocks"),
        F.ceil((F.col("n") - F.col("largest.n")) / block).alias("outer_blocks"),
    )
    path = work_dir(sets.sparkSession, "families")
    members.join(whole, "family").join(sets, "node").write.parquet(path)
    rows, again = (sets.sparkSession.read.parquet(path) for _ in range(2))
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).alias("own")
    side = ["family", "node", "component", "shingles"]
    outer = rows.where("component != largest").select(*side, own("outer_blocks").alias("i"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("j"))
    inner = again.select(*side, own("blocks").alias("j"), F.explode(F.expr("sequence(0L, outer_blocks - 1)")).alias("i"))

    def links(left: pa.Table, right: pa.Table) -> pa.Table:
        found = links_across(left, right, percent) if len(left) and len(right) else []
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    by = ("family", "i", "j")
    return outer.groupBy(*by).cogroup(inner.groupBy(*by)).applyInArrow(links, "a bigint, b bigint")
