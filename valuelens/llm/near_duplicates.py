"""Group near-duplicate documents with an LSH forest.

Texts are sets of word shingles; two texts are linked when intersection over
union of their sets reaches a threshold.  MinHash signatures give several
labels per text.  Under each label all texts are sorted, and those that share
the longest label prefixes stand next to each other: they are the candidates.
Candidates are confirmed on the full sets, and linked texts form groups.

The forest finds most links.  An exact search then finds those it missed between
texts of different groups: two sets that overlap enough share some of their
rarest shingles, so these retrieve every pair that can still be linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from valuelens.llm.frames import read_table, releasing_shuffles
from valuelens.llm.groups import connected_groups
from valuelens.llm.shingles import shingle_hashes, text_blocks
from valuelens.session import cut_lineage, fresh_work_path


@dataclass(frozen=True)
class Forest:
    """Sizes of the LSH forest.

    Two texts at the threshold of 0.8 agree in the first ``least_depth`` hashes
    of at least one of ``trees`` labels with probability
    ``1 - (1 - 0.8**4)**20 = 0.99997``.  A region of the forest with more than
    ``crowd`` texts is dealt into blocks of about that size, other ones in
    each tree.
    """

    trees: int = 20
    least_depth: int = 4
    depth: int = 8
    neighbours: int = 8
    crowd: int = 5000

    @property
    def hashes(self) -> int:
        return self.trees * self.depth


@lru_cache(maxsize=4)
def _multipliers(n: int) -> np.ndarray:
    return np.random.default_rng(8).integers(1 << 20, 1 << 32, (2, n), dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def signatures(shingles: np.ndarray, begins: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash values of 8 bits for each text that has shingles."""
    filled = np.flatnonzero(np.diff(begins))
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    result = np.zeros((begins.size - 1, n), dtype=np.uint8)
    if filled.size:
        for k, (times, plus) in enumerate(_multipliers(n).T):
            hashed = short * times
            hashed ^= hashed >> np.uint32(16)
            hashed *= plus
            least = np.minimum.reduceat(hashed, begins[:-1][filled])
            result[filled, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return result


#: Counters of shingle frequency; any order of shingles finds every pair, a good one
#: finds few others.
COUNTERS = 1 << 20
#: Bits of the table that tells which shingles several groups may share.
PLACES = 1 << 26
#: Rare shingles that a pair must share; more make fewer false candidates.
SHARED = 4


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def _frequencies(source: DataFrame, words: int) -> np.ndarray:
    """How many texts have the shingles of each counter, summed over its shingles."""
    import pyarrow as pa

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(v.as_py() for v in batch.column(0)):
                shingles, begins = shingle_hashes(block, words)
                for a, b in zip(begins, begins[1:]):
                    np.add.at(total, _counter(np.unique(shingles[a:b])), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    found = source.select("text").mapInArrow(counted, "counter long, n long")
    found = found.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    result = np.zeros(COUNTERS, dtype=np.int64)
    result[found["counter"].to_numpy()] = found["n"].to_numpy()
    return result


def _features(words: int, n_hashes: int, percent: int, frequencies: np.ndarray):
    """A task's function: size, identity, signature and rarest shingles of each text's set."""
    import pyarrow as pa

    schema = "doc_id long, n_shingles long, set_id binary, signature binary, rare binary"

    def rarest(own: np.ndarray) -> bytes:
        n = own.size + (-own.size * percent) // 100 + SHARED
        return _upper(own[np.argsort(frequencies[_counter(own)], kind="stable")[:n]])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b

        for batch in batches:
            rows: list[tuple] = []
            for block in text_blocks(v.as_py() for v in batch.column(1)):
                shingles, begins = shingle_hashes(block, words)
                signed = signatures(shingles, begins, n_hashes)
                for i in range(len(block)):
                    own = np.unique(shingles[begins[i] : begins[i + 1]])
                    rows.append((own.size, blake2b(own.tobytes(), digest_size=16).digest(), signed[i].tobytes(), rarest(own)))
            sizes, *others = zip(*rows) if rows else ((), (), (), ())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), *[pa.array(values, pa.binary()) for values in others]]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_id", "signature", "rare"])

    return features, schema


def forest_regions(texts: DataFrame, forest: Forest) -> DataFrame:
    """The regions that several of ``texts`` (``id``, ``signature``) share.

    One row for each tree and text: ``tree``, ``start`` (they name the region),
    ``id``, ``label`` and ``crowd``, the number of texts in the region.
    """
    depth, last_tree = forest.depth, F.lit(forest.trees - 1)
    labels = F.transform(F.sequence(F.lit(0), last_tree), lambda t: F.substring("signature", t * depth + 1, F.lit(depth)))
    rows = texts.select("id", F.posexplode(labels).alias("tree", "label"))
    rows = rows.withColumn("start", F.substring("label", 1, forest.least_depth))
    shared = rows.groupBy("tree", "start").agg(F.count("*").alias("crowd")).where("crowd > 1")
    return rows.join(shared, ["tree", "start"])


def _pairs(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def central_pairs(regions: DataFrame) -> DataFrame:
    """Each text with the most central one of every region it is in.

    That is the text with the most company in all trees.  In a large group of near
    copies it is mostly one of a few texts, so the pairs grow with the number of
    texts only.
    """
    company = regions.groupBy("id").agg(F.sum("crowd").alias("company"))
    centres = regions.join(company, "id").groupBy("tree", "start").agg(F.max_by("id", F.struct("company", "id")).alias("centre"))
    return regions.join(centres, ["tree", "start"]).where("id != centre").select(_pairs("id", "centre")).distinct()


def forest_neighbours(regions: DataFrame, owners: DataFrame, forest: Forest) -> DataFrame:
    """Candidate pairs ``a < b`` of texts in different groups of ``owners``.

    Each text is paired with those next to it in every sorted order, within
    its region or its block of a crowded one.  The pair that stands together in the
    most trees is returned for each text.
    """
    blocks = F.ceil(F.col("crowd") / forest.crowd)
    rows = regions.join(owners, "id").withColumn("block", F.pmod(F.xxhash64("id", "tree"), blocks))
    order = Window.partitionBy("tree", "start", "block").orderBy("label", "id")
    ahead = F.array(*[F.lead(F.struct("id", "group"), k).over(order) for k in range(1, forest.neighbours + 1)])
    pairs = rows.select("id", "group", ahead.alias("ahead")).select("id", "group", F.explode("ahead").alias("other"))
    pairs = pairs.where("group != other.group").groupBy(_pairs("id", "other.id")).agg(F.count("*").alias("n"))
    sides = pairs.select(F.explode(F.array("a", "b")).alias("id"), F.struct("n", "a", "b").alias("pair"))
    return sides.groupBy("id").agg(F.max("pair").alias("pair")).select("pair.a", "pair.b").distinct()


@F.pandas_udf(IntegerType())
def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """In how many hashes two signatures agree."""
    if a.empty:
        return pd.Series([], dtype="int32")
    left, right = (np.frombuffer(b"".join(x), dtype=np.uint8).reshape(len(x), -1) for x in (a, b))
    return pd.Series((left == right).sum(axis=1).astype(np.int32))


@F.pandas_udf(StructType([StructField("shared", LongType()), StructField("joined", LongType())]))
def _overlap(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    """Sizes of the intersection and the union of two sets."""
    sets = [(_unpacked(x), _unpacked(y)) for x, y in zip(a, b)]
    shared = [np.intersect1d(x, y, assume_unique=True).size for x, y in sets]
    joined = [x.size + y.size - n for (x, y), n in zip(sets, shared)]
    return pd.DataFrame({"shared": shared, "joined": joined}, dtype="int64")


def _upper(hashes: np.ndarray) -> bytes:
    """The upper 40 bits of hashes, 5 bytes each."""
    return (hashes >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _packed(hashes: np.ndarray) -> bytes:
    """Sorted distinct hashes by their upper 40 bits."""
    return _upper(np.unique(hashes >> np.uint64(24)) << np.uint64(24))


def _unpacked(packed: bytes) -> np.ndarray:
    parts = np.zeros((len(packed) // 5, 8), dtype=np.uint8)
    parts[:, :5] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 5)
    return parts.view("<u8").ravel()


def _sets(words: int):
    """A task's function: the sorted distinct shingles of each text."""
    import pyarrow as pa

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column(0), 0
            for block in text_blocks(v.as_py() for v in batch.column(1)):
                shingles, begins = shingle_hashes(block, words)
                own = [_packed(shingles[begins[i] : begins[i + 1]]) for i in range(len(block))]
                yield pa.RecordBatch.from_arrays([ids.slice(at, len(block)), pa.array(own, pa.binary())], names=["id", "shingles"])
                at += len(block)

    return sets


def _sides(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """``pairs`` with column ``name`` of ``values`` for both of its ids."""
    left = values.select(F.col("id").alias("a"), F.col(name).alias("left"))
    right = values.select(F.col("id").alias("b"), F.col(name).alias("right"))
    return pairs.join(left, "a").join(right, "b")


def _confirmed(pairs: DataFrame, source: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets overlap enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = source.join(wanted, "doc_id", "left_semi").mapInArrow(_sets(words), "id long, shingles binary")
    measured = _sides(pairs, sets, "shingles").withColumn("o", _overlap("left", "right")).drop("left", "right")
    return measured.where(F.col("o.shared") * 100 >= F.col("o.joined") * percent).drop("o")


def _similar(pairs: DataFrame, kinds: DataFrame, hashes: int, percent: int) -> DataFrame:
    """The pairs whose signatures agree about as often as those of linked texts."""
    share = percent / 100
    # hashes of 8 bits also agree by chance, which only adds candidates
    least = hashes * share - 4.5 * (hashes * share * (1 - share)) ** 0.5
    return _sides(pairs, kinds, "signature").where(_agreement("left", "right") >= least).select("a", "b")


def _tokens(batch) -> tuple[np.ndarray, np.ndarray]:
    """The rare shingles of a batch's sets, and how many each set has."""
    own = [_unpacked(v.as_py()).astype(np.int64) for v in batch.column("rare")]
    return np.concatenate(own), np.array([t.size for t in own])


def _bare_shingles(batches):
    """A task's function: each rare shingle with only the group of its set."""
    import pyarrow as pa

    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            tokens, counts = _tokens(part)
            groups = np.repeat(part.column("group").to_numpy(), counts)
            yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(groups)], names=["token", "group"])


def _shared_places(tokens: DataFrame) -> np.ndarray:
    """Whether any of ``tokens`` falls on each place of a table of fixed size.

    It spares most other shingles a shuffle; those that fall on a taken place only
    travel in vain.
    """
    place = F.pmod("token", F.lit(PLACES)) + 1  # Spark's bitmaps count from 1
    parts = tokens.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros((PLACES // 32768, 4096), dtype=np.uint8)
    for row in parts.collect():
        table[row["part"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return table.ravel()


def _rare_shingles(shared: np.ndarray):
    """A task's function: one row for each rare shingle of a set that may be shared.

    ``rest`` counts the set's shingles from this one on, in order of rarity.
    """
    import pyarrow as pa

    def rows(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                tokens, counts = _tokens(part)
                ids, groups, sizes = (np.repeat(part.column(c).to_numpy(), counts) for c in ("id", "group", "n_shingles"))
                place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                at_place = tokens % PLACES
                kept = (shared[at_place >> 3] >> (at_place & 7)) & 1 == 1
                columns = [c[kept] for c in (tokens, ids, groups, sizes, sizes - place)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["token", "id", "group", "size", "rest"])

    return rows


def _overlapping(met: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a < b`` that may overlap enough, from rows of one shared shingle each.

    Sets of sizes m and n that are linked share at least ``percent * (m + n) /
    (100 + percent)`` shingles.  Those that are not among the rare ones of both
    sets all follow the rare ones of one set, so they are no more than its other
    shingles.  The rest must be met here, and each has that many after it.
    """
    least = F.ceil((F.col("x.size") + F.col("y.size")) * percent / (100 + percent) - 1e-6)
    others = F.greatest(F.ceil(F.greatest("x.size", "y.size") * percent / 100 - 1e-6) - SHARED, F.lit(0))
    met = met.where(F.least("x.rest", "y.rest") > others)
    met = met.where(F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent)
    pairs = met.select(*_pairs("x.id", "y.id"), (least - others).alias("least"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n"), F.first("least").alias("least")).where("n >= least").select("a", "b")


def _merged(owners: DataFrame, pairs: DataFrame, source: DataFrame, words: int, percent: int) -> DataFrame:
    """``owners`` (``id``, ``group``) after the groups of confirmed pairs are joined."""
    sides = [owners.select(F.col("id").alias(s), F.col("group").alias(f"group_{s}")) for s in ("a", "b")]
    links = _confirmed(cut_lineage(pairs), source, words, percent).join(sides[0], "a").join(sides[1], "b")
    merged = connected_groups(links.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    merged = merged.select(F.col("id").alias("group"), F.col("first").alias("merged"))
    return cut_lineage(owners.join(merged, "group", "left").select("id", F.least("group", "merged").alias("group")))


def _completed(owners: DataFrame, sets: DataFrame, source: DataFrame, words: int, percent: int, block: int = 5000) -> DataFrame:
    """``owners`` (``id``, ``group``) with every link between groups followed.

    Only shingles that several groups share matter.  Under each, all texts are
    first compared with the one that has the most company, which joins most
    groups of near copies.  Then each text outside that one's group is compared
    with all texts of other groups.  Texts under a frequent shingle are dealt
    into blocks.
    """
    spark = owners.sparkSession
    rows = sets.join(owners, "id").select("id", "group", "n_shingles", "rare")
    several = rows.mapInArrow(_bare_shingles, "token long, group long").groupBy("token")
    several = several.agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    several = cut_lineage(several.where("low != high").select("token", "n"))
    rows = rows.mapInArrow(_rare_shingles(_shared_places(several)), "token long, id long, group long, size long, rest long")
    path = fresh_work_path(spark, "shared-shingles")
    rows.join(several, "token").write.parquet(path)
    rows = spark.read.parquet(path)

    company = rows.groupBy("id").agg(F.sum("n").alias("company"))
    text = F.struct("id", "group", "size", "rest")
    centres = rows.join(company, "id").groupBy("token").agg(F.max_by(text, F.struct("company", "id")).alias("y"))
    centres = cut_lineage(centres)
    met = rows.select("token", text.alias("x")).join(centres, "token").where("x.group != y.group")
    owners = _merged(owners, _overlapping(met, percent), source, words, percent)

    rows = rows.drop("group").join(owners, "id")
    centre = centres.select("token", F.col("y.id").alias("id")).join(owners, "id").select("token", F.col("group").alias("centre"))
    rows = rows.join(centre, "token").withColumn("blocks", F.ceil(F.col("n") / block))
    every = rows.select("token", F.pmod(F.xxhash64("id"), "blocks").alias("block"), text.alias("y"))
    outside = rows.where("group != centre").select("token", "centre", text.alias("x"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    met = outside.join(every, ["token", "block"]).where("x.group != y.group and (y.group = centre or x.id < y.id)")
    return _merged(owners, _overlapping(met, percent), source, words, percent)


@releasing_shuffles
def near_duplicate_groups(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    words: int = 5,
    percent: int = 80,
    forest: Forest = Forest(),
) -> DataFrame:
    """The near-duplicate group of every document.

    Two documents are linked when their sets of ``words``-word shingles have
    an intersection of at least ``percent`` hundredths of their union.  One row
    per row of ``documents``: ``doc_id``, ``n_shingles`` (the set's size),
    ``component_id`` (the smallest id reachable over links) and ``kept``
    (whether this is that document).

    A text with fewer words is one shingle.  A null, empty or blank text has no
    shingles and stays alone.  Rows that repeat an id are one document and stay
    or go together.  A row without id is kept, in no group.

    Equal sets are compared once, whatever their number.  Every link between
    two groups is found, whether or not the forest brings its texts together.
    """
    source = documents.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    function, schema = _features(words, forest.hashes, percent, _frequencies(source, words))
    features = cut_lineage(source.mapInArrow(function, schema))
    named = features.where("n_shingles > 0 and doc_id is not null")
    kinds = cut_lineage(named.groupBy("set_id").agg(F.min("doc_id").alias("id"), F.min_by("signature", "doc_id").alias("signature")))

    regions = cut_lineage(forest_regions(kinds, forest))
    owners = kinds.select("id", F.col("id").alias("group"))
    owners = _merged(owners, _similar(central_pairs(regions), kinds, forest.hashes, percent), source, words, percent)
    owners = _merged(owners, _similar(forest_neighbours(regions, owners, forest), kinds, forest.hashes, percent), source, words, percent)

    sets = named.withColumnRenamed("doc_id", "id").join(kinds.select("id", "set_id"), ["id", "set_id"], "left_semi").dropDuplicates(["id"])
    owners = _completed(owners, sets, source, words, percent)

    first = kinds.select("set_id", "id").join(owners, "id").select("set_id", F.col("group").alias("first"))
    found = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
    return (
        features.select("doc_id", "n_shingles", "set_id")
        .join(first, "set_id", "left")
        .select("doc_id", "n_shingles", found.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all stored documents by their two-word shingles."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=2)
