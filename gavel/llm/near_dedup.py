"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Every distinct shingle set gets a signature of ``POSITIONS`` 16-bit MinHash values. The
index splits signatures into chunks of ``CHUNK`` values and files each chunk under every
key that leaves one value out. Two signatures that differ in at most ``MAX_DISTANCE``
places have, by the pigeonhole principle, a chunk with at most one difference, so they
share a key. At the default similarity of 0.75 signatures differ in 16 of 64 places on
average, and in more than ``MAX_DISTANCE`` with a probability below one in 10,000.

The members of a key are compared with the smallest id there; those far from it are
compared with all members, in blocks of bounded size that return only as many close pairs
as connect what is close. Documents joined by close pairs form families; links between the
members are then confirmed on the full shingle sets, first along those pairs, and for
documents that stay apart from the bulk of their family against every close member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.components import connected_components
from gavel.llm.shingles import shingle_sets
from gavel.llm.text import bound_batches
from gavel.llm.tokens import slices_by_bytes

POSITIONS = 64
CHUNK = 4
MAX_DISTANCE = 2 * (POSITIONS // CHUNK) - 1
# Bytes of text whose shingles are held at once.
BATCH_BYTES = 1 << 20
# Documents on either side of a block of comparisons, with their shingles and by signatures alone.
BLOCK = 256
SIGNATURE_BLOCK = 4096
# Ids sent to every task up to this many, about 16 MB; more are matched by a shuffle.
BROADCAST_IDS = 1_000_000
_FACTORS = np.random.default_rng(20_240_602).integers(0, 1 << 64, POSITIONS, dtype=np.uint64) | np.uint64(1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``POSITIONS`` 16-bit values for each non-empty set."""
    every = np.concatenate(sets)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    first = np.cumsum(sizes) - sizes
    out = np.empty((len(sets), POSITIONS), dtype=np.uint16)
    for k in range(POSITIONS):
        out[:, k] = np.minimum.reduceat(every * _FACTORS[k], first) * _SPREAD >> np.uint64(48)
    return out


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices_by_bytes(batch, "text", BATCH_BYTES):
            sets = shingle_sets(rows.column("text"))
            full = [s for s in sets if len(s)]
            signatures = iter(_signatures(full) if full else ())
            columns = [
                rows.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64).astype(np.int64)) for s in sets], pa.int64()),
                pa.array([int((s * (s | np.uint64(1))).sum(dtype=np.uint64).astype(np.int64)) for s in sets], pa.int64()),
                pa.array([next(signatures).tobytes() if len(s) else None for s in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_1", "set_2", "signature"])


def _index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every key of every signature: three values of a chunk and which they are."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
        values = values.reshape(-1, POSITIONS // CHUNK, CHUNK).astype(np.int64)
        for left_out in range(CHUNK):
            key = np.arange(POSITIONS // CHUNK, dtype=np.int64) * CHUNK + left_out
            key = np.repeat(key[None], len(ids), axis=0)
            for k in range(CHUNK):
                if k != left_out:
                    key = key << 16 | values[:, :, k]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.ravel()), pa.array(np.repeat(ids, key.shape[1]))], ["key", "id"]
            )


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair, whether the signatures differ in at most ``MAX_DISTANCE`` places."""
    for batch in batches:
        a, b = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, POSITIONS) for c in ("sa", "sb")
        )
        close = (a != b).sum(axis=1) <= MAX_DISTANCE
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(close)], ["a", "b", "close"])


def _close_in_block(block: pa.Table) -> pa.Table:
    """Close pairs of a probe and a member, as few as connect all that close pairs of the block connect."""
    ids, probe = block.column("id").to_numpy(), block.column("probe").to_numpy()
    signatures = np.frombuffer(b"".join(block.column("signature").to_pylist()), np.uint16).reshape(-1, POSITIONS)
    distinct, place = np.unique(ids, return_inverse=True)
    group = np.arange(len(distinct))
    members, theirs = place[~probe], np.ascontiguousarray(signatures[~probe].T)
    found_a, found_b = [], []
    for i in np.flatnonzero(probe):
        own = group[place[i]]
        apart = np.flatnonzero(group[members] != own)
        differ = (theirs[:, apart] != signatures[i][:, None]).sum(axis=0, dtype=np.uint8)
        near = members[apart[differ <= MAX_DISTANCE]]
        joined, first = np.unique(group[near], return_index=True)
        if len(joined):
            found_a += [ids[i]] * len(joined)
            found_b += distinct[near[first]].tolist()
            group[np.isin(group, joined)] = own
    return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices_by_bytes(batch, "text", BATCH_BYTES):
            sets = [s.view(np.int64) for s in shingle_sets(rows.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"]
            )


def _links_in_block(percent: int):
    """Confirmed links between the documents that stay apart and the members of one block."""

    def links(block: pa.Table) -> pa.Table:
        ids, parts = block.column("id").to_numpy(), block.column("part").to_numpy()
        probe = block.column("probe").to_numpy()
        signatures = np.frombuffer(b"".join(block.column("signature").to_pylist()), np.uint16).reshape(-1, POSITIONS)
        shingles = block.column("shingles").combine_chunks()
        values, ends = shingles.flatten().to_numpy().view(np.uint64), np.cumsum(shingles.value_lengths().to_numpy())
        sizes = np.diff(ends, prepend=0)
        members = np.flatnonzero(~probe)
        found_a, found_b = [], []
        for i in np.flatnonzero(probe):
            near = members[(parts[members] != parts[i]) & (ids[members] != ids[i])]
            near = near[(signatures[near] != signatures[i]).sum(axis=1) <= MAX_DISTANCE]
            if not len(near):
                continue
            own = values[ends[i] - sizes[i] : ends[i]]
            theirs = np.concatenate([values[ends[m] - sizes[m] : ends[m]] for m in near])
            at = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
            common = np.add.reduceat(own[at] == theirs, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            linked = near[100 * common >= percent * (sizes[near] + sizes[i] - common)]
            found_a += [ids[i]] * len(linked)
            found_b += ids[linked].tolist()
        return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})

    return links


def _in_blocks(members: DataFrame, group: str, size: int) -> DataFrame:
    """Deal each group's strays and members into blocks (``group``, i, j) where every stray meets every member.

    ``members``: ``group``, id, stray, n_members, n_strays (of the group) and more. A
    block has up to about ``size`` rows with ``probe``, the strays, and as many without.
    """
    blocks = lambda n: F.ceil(F.col(n) / size).cast("int")
    own = lambda n: F.pmod(F.xxhash64("id"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    as_member = members.withColumns({"probe": F.lit(False), "j": own("n_members")}).withColumn("i", every("n_strays"))
    as_stray = members.where("stray").withColumns({"probe": F.lit(True), "i": own("n_strays")})
    dealt = as_member.unionByName(as_stray.withColumn("j", every("n_members")))
    # Rows arrive dealt by their group alone, which would leave all its blocks to one task.
    return dealt.drop("stray", "n_members", "n_strays").repartition(group, "i", "j").groupBy(group, "i", "j")


def _close_pairs(sets: DataFrame, folder: str) -> DataFrame:
    """Close pairs (a, b) of signatures that connect all signatures with a key in common that are close."""
    spark = sets.sparkSession
    keys = sets.select("id", "signature").mapInArrow(_index_keys, "key long, id long")
    member = F.xxhash64("id")
    same_members = {"n": F.count("*"), "x": F.bit_xor(member), "y": F.sum(F.shiftright(member, 28))}
    shared = keys.groupBy("key").agg(
        F.min("id").alias("a"), F.max("id").alias("last"), *(v.alias(k) for k, v in same_members.items())
    )
    # Of the keys with the same members one is enough.
    shared = shared.where("a < last").groupBy("a", "last", *same_members).agg(F.min("key").alias("key"))
    keys.join(shared.select("key", "a"), "key").write.parquet(f"{folder}/shared_keys")
    members = spark.read.parquet(f"{folder}/shared_keys")

    left = sets.select(F.col("id").alias("a"), F.col("signature").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("signature").alias("sb"))
    pairs = members.where("id > a").select("a", F.col("id").alias("b")).distinct().join(left, "a").join(right, "b")
    pairs.mapInArrow(_compared, "a long, b long, close boolean").write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")

    far = compared.where("not close").select("a", F.col("b").alias("id"), F.lit(True).alias("stray")).distinct()
    members = members.join(far, ["a", "id"], "left").withColumn("stray", F.col("stray").isNotNull())
    sizes = members.groupBy("key").agg(F.count("*").alias("n_members"), F.count_if("stray").alias("n_strays"))
    # A lone stray beside the smallest id has met every member.
    sizes = sizes.where("n_strays > 0 and n_members > 2")
    members = members.drop("a").join(sizes, "key").join(sets.select("id", "signature"), "id")
    more = _in_blocks(members, "key", SIGNATURE_BLOCK).applyInArrow(_close_in_block, "a long, b long")
    return compared.where("close").select("a", "b").union(more).distinct()


def _links_of_strays(members: DataFrame, percent: int) -> DataFrame:
    """Links between different parts of a family that no comparison with a smallest id showed.

    ``members``: id, family, part, signature, shingles. The largest part of a family
    needs no comparisons within itself; every other member is a stray that meets all
    members. Strays and members are dealt into blocks, each pair of blocks is a task's
    work.
    """
    parts = members.groupBy("family", "part").agg(F.count("*").alias("n"))
    families = parts.groupBy("family").agg(
        F.sum("n").alias("n_members"), F.max_by("part", F.struct("n", "part")).alias("bulk"), F.max("n").alias("n_bulk")
    )
    families = families.where("n_members > n_bulk").withColumn("n_strays", F.col("n_members") - F.col("n_bulk"))
    mine = members.join(families, "family").withColumn("stray", F.col("part") != F.col("bulk")).drop("bulk", "n_bulk")
    return _in_blocks(mine, "family", BLOCK).applyInArrow(_links_in_block(percent), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, folder: str, percent: int = 75, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id, n_shingles, component_id and kept.

    Documents are linked when their distinct five-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; component_id is the smallest id
    reachable over links, and ``kept`` marks the document that has it. Texts without
    words (null ones too) have no shingles and are linked with nothing. Rows without an
    id are linked with nothing, have no component and are kept. Rows that repeat an id
    are judged by their own texts. Intermediate tables are written below ``folder``,
    which must not exist yet.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    summary = "id long, n_shingles long, set_1 long, set_2 long, signature binary"
    texts.mapInArrow(_summaries, summary).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")

    same_set = ["set_1", "set_2", "n_shingles"]
    known = rows.where("id is not null and n_shingles > 0")
    first = known.groupBy(*same_set).agg(F.min("id").alias("id"))
    first.join(known, ["id", *same_set]).dropDuplicates(["id", *same_set]).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    pairs = _close_pairs(sets, folder)
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    families = connected_components(pairs).withColumnRenamed("component", "family")
    wanted = families.select("id")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts.join(wanted, "id").mapInArrow(_full_sets, "id long, shingles array<long>").write.parquet(f"{folder}/shingles")
    shingles = spark.read.parquet(f"{folder}/shingles").dropDuplicates(["id"])

    common = F.size(F.array_intersect("xa", "xb"))
    links = (
        pairs.join(shingles.select(F.col("id").alias("a"), F.col("shingles").alias("xa")), "a")
        .join(shingles.select(F.col("id").alias("b"), F.col("shingles").alias("xb")), "b")
        .where(100 * common >= percent * (F.size("xa") + F.size("xb") - common))
        .select("a", "b")
    )
    parts = connected_components(links).withColumnRenamed("component", "part")
    members = (
        families.join(parts, "id", "left")
        .withColumn("part", F.coalesce("part", "id"))
        .join(sets.select("id", "signature").dropDuplicates(["id"]), "id")
        .join(shingles, "id")
    )
    more = _links_of_strays(members, percent)
    components = connected_components(more.union(parts.select("id", "part")))

    component = F.coalesce("component", "first")
    groups = first.withColumnRenamed("id", "first").join(
        components.withColumnRenamed("id", "first"), "first", "left"
    )
    groups = groups.select(*same_set, component.alias("component_id"))
    return (
        rows.select("id", *same_set)
        .join(groups, same_set, "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            "component_id",
            F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )
