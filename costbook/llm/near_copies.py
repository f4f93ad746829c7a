"""Links and groups of similar texts, found through shared signature bands.

Texts that agree in a whole band of their signatures share a bucket. Each
bucket's least id is compared with the others, text by text. Then 30 more of its
texts lead, then 900, and so on, those with the most links first. Every text
that isn't in a leader's group yet is compared with the few leaders whose
signatures are most like its own, so a round makes at most a few comparisons per
text, however crowded its buckets are. A bucket is done when the texts that have
not led share one group. Links are then followed to groups.

A text that is like any leader is nearly always like one of its closest ones, so
this joins most of a bucket with few comparisons. Then the texts of a bucket that
are still in different groups are compared with each other: first with their
closest ones, then with ever more, until none is left that their signatures
allow. No link is lost to the limit on comparisons.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from costbook.llm.words import BASE, BLOCK_BYTES, mix, text_blocks
from costbook.session import cut_lineage

#: Leaders of other groups that a text is compared with in each round, before the rest is.
PARTNERS = 4
#: Texts of one bucket whose signatures are compared at once, and the leaders that they are compared with.
BLOCK_TEXTS, BLOCK_LEADERS = 128, 1024
#: The place of texts that follow all leaders.
LAST = 2**63 - 1

#: Gives hashes of a text column's shingles and the text each belongs to.
Shingler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def jaccard(left: pa.Array, right: pa.Array, shingler: Shingler) -> np.ndarray:
    """The share of common shingles in all of each pair of texts."""
    sides = []
    for column in (left, right):
        shingles, text = shingler(column)
        order = np.argsort(key := shingles ^ mix(text.astype(np.uint64)), kind="stable")
        key, text = key[order], text[order]
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        sides.append((key[new], text[new]))
    (a, of_a), (b, of_b) = sides
    place = np.minimum(np.searchsorted(b, a), max(0, len(b) - 1))
    both = np.bincount(of_a[b[place] == a] if len(b) else of_a[:0], minlength=len(left))
    either = np.bincount(of_a, minlength=len(left)) + np.bincount(of_b, minlength=len(left)) - both
    return both / np.maximum(either, 1)


def similar_pairs(pairs: DataFrame, texts: DataFrame, shingler: Shingler, threshold: float, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Those of the pairs (a, b) whose texts (id, text) are similar enough, compared `block_bytes` of text at a time."""

    def compare(batches):
        for batch in text_blocks(batches, "left", block_bytes // 2):
            for part in text_blocks([batch], "right", block_bytes // 2):
                alike = jaccard(part.column("left"), part.column("right"), shingler) >= threshold
                yield part.select(["a", "b"]).filter(pa.array(alike))

    left, right = (texts.select(F.col("id").alias(i), F.col("text").alias(t)) for i, t in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def signature_columns(signature: np.ndarray, bands: int) -> list[pa.Array]:
    """`bands`, one 64-bit key for each band of each signature, and `marks`, 4 bits of every coordinate in 64-bit words."""
    values = np.ascontiguousarray(signature).view(np.uint64)
    parts = values.reshape(len(values), bands, -1)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(values), 1))  # keys of different bands differ
    for i in range(parts.shape[2]):
        keys = mix(keys * BASE + parts[:, :, i])
    bits = np.zeros((len(values), -(-values.shape[1] // 16) * 16), np.uint64)
    bits[:, : values.shape[1]] = mix(values) >> np.uint64(60)
    marks = np.bitwise_or.reduce(bits.reshape(len(values), -1, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4)), axis=2)
    return [pa.FixedSizeListArray.from_arrays(x.view(np.int64).ravel(), x.shape[1]).cast(pa.list_(pa.int64())) for x in (keys, marks)]


def most_unlike(coordinates: int, threshold: float) -> float:
    """In how many marks the signatures of texts that are `threshold` alike may differ.

    The bound lies 4.5 standard deviations above what such texts differ in, so
    it costs fewer than one in 10,000 of them, and none that are much closer.
    """
    miss = (1 - threshold) * 15 / 16
    return coordinates * miss + 4.5 * (coordinates * miss * (1 - miss)) ** 0.5


def flipped_bits(shingles: np.ndarray, text: np.ndarray, texts: int, words: int) -> pa.Array:
    """A sketch of each text, in which each of its distinct shingles flips one bit: texts differ in at least as many shingles as bits."""
    sketch, bit = np.zeros(texts * words, np.uint64), mix(shingles) % np.uint64(64 * words)
    np.bitwise_xor.at(sketch, text * words + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return pa.FixedSizeListArray.from_arrays(sketch.view(np.int64), words).cast(pa.list_(pa.int64()))


def differing_marks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many marks differ between each signature on the left and each on the right."""
    unlike = np.zeros((len(left), len(right)), np.int64)
    for a, b in zip(left.T, right.T):
        bits = a[:, None] ^ b[None, :]
        bits |= bits >> np.uint64(1)
        bits |= bits >> np.uint64(2)
        unlike += np.bitwise_count(bits & np.uint64(0x1111111111111111))
    return unlike


def block_members(rows: pa.StructArray) -> tuple[np.ndarray, ...]:
    """id, root, place, steadiness, number of buckets and of shingles of a block's texts, and their marks and sketches as matrices."""
    *columns, marks, sketches = rows.flatten()
    words = (x.flatten().to_numpy().view(np.uint64).reshape(len(rows), -1) for x in (marks, sketches))
    return *(c.to_numpy(zero_copy_only=False) for c in columns), *words


def member(rows: DataFrame, place: Column) -> Column:
    """What `allowed_pairs` reads of a text; those without a sketch are judged by their marks alone."""
    sketch = ("shingles", "sketch") if "sketch" in rows.columns else (F.lit(0).alias("shingles"), F.array().cast("array<long>").alias("sketch"))
    return F.struct("id", "root", place.cast("long").alias("n"), "steady", "buckets", sketch[0], "marks", sketch[1])


def allowed_pairs(members: DataFrame, ahead: DataFrame, coordinates: int, threshold: float, partners: int | None) -> DataFrame:
    """id, leader, unlike: each member of a band and the texts ahead of it, in other groups, that it may be like.

    Texts with steady signatures are only paired if these allow that they are
    alike; the marks of others merely rank their leaders. Sketches rule out only
    texts that are surely unlike. A text's `partners` are dealt out over its
    buckets, at least one to each, since the same texts often meet in several;
    `cut` tells whether it has more of them in a block of leaders.
    """
    most = most_unlike(coordinates, threshold)
    # Of all shingles of two texts that are alike, counted in each, at most this share is in one text only.
    apart = (1 - threshold) / (1 + threshold) + 1e-9

    def compare(batches):
        for batch in batches:
            for block, leaders in zip(batch.column("members"), batch.column("ahead")):
                a, root_a, n_a, steady_a, buckets, shingles_a, marks_a, sketch_a = block_members(block.values)
                b, root_b, n_b, steady_b, _, shingles_b, marks_b, sketch_b = block_members(leaders.values)
                unlike = differing_marks(marks_a, marks_b)
                fits = (root_a[:, None] != root_b) & (n_a[:, None] > n_b) & ((unlike <= most) | ~(steady_a[:, None] & steady_b))
                i, j = np.nonzero(fits)
                fits[i, j] = np.bitwise_count(sketch_a[i] ^ sketch_b[j]).sum(1, dtype=np.int64) <= apart * (shingles_a[i] + shingles_b[j])
                cut = np.zeros(len(a), bool)
                if partners is not None:
                    # Of equally close leaders the first ones are taken.
                    rank = np.where(fits, unlike * len(b) + np.argsort(np.argsort(n_b)), np.iinfo(np.int64).max)
                    most_each = np.minimum(-(-partners // buckets), len(b))
                    closest = np.partition(rank, np.arange(min(partners, len(b))), axis=1)[:, :partners]
                    near = fits & (rank <= closest[np.arange(len(a)), most_each - 1][:, None])
                    cut = near.sum(1) < fits.sum(1)
                    fits = near
                i, j = np.nonzero(fits)
                yield pa.RecordBatch.from_arrays([pa.array(a[i]), pa.array(b[j]), pa.array(unlike[i, j]), pa.array(cut[i])], names=["id", "leader", "unlike", "cut"])

    return members.join(ahead, "band").select("members", "ahead").mapInArrow(compare, "id long, leader long, unlike long, cut boolean")


def with_buckets(rows: DataFrame) -> DataFrame:
    """The rows with the number of buckets that each text is in."""
    return rows.join(rows.groupBy("id").agg(F.count("*").alias("buckets")), "id")


def in_blocks(rows: DataFrame, place: Column, size: Column | str, texts: int, name: str) -> DataFrame:
    """The rows of each band, `size` in all, as arrays of about `texts` of them."""
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col(size) / texts))
    return rows.groupBy("band", part.alias("part")).agg(F.collect_list(member(rows, place)).alias(name)).drop("part")


def as_pairs(near: DataFrame) -> DataFrame:
    return near.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))


def closest_leaders(waiting: DataFrame, leaders: int, coordinates: int, threshold: float, partners: int | None) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of texts and the leaders of other groups to compare them with, and the band and id of texts that didn't lead."""
    waiting = with_buckets(waiting)
    order = Window.partitionBy("band").orderBy(F.desc_nulls_last("links"), "id")
    # What was just linked leads: it may be like texts that the leaders before it weren't like.
    leading = cut_lineage(waiting.withColumn("n", F.row_number().over(order)).where(F.col("n") <= leaders))
    led = cut_lineage(waiting.join(leading.select("band", "id", "n"), ["band", "id"], "left"))
    members = in_blocks(led, F.coalesce("n", F.lit(LAST)), "size", BLOCK_TEXTS, "members")
    ahead = leading.groupBy("band", F.floor((F.col("n") - 1) / BLOCK_LEADERS).alias("block")).agg(F.collect_list(member(leading, F.col("n"))).alias("ahead"))
    near = allowed_pairs(members, ahead, coordinates, threshold, partners).select("id", "leader", "unlike")
    if partners is not None:
        best = Window.partitionBy("id").orderBy("unlike", "leader")
        near = near.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= partners)
    return as_pairs(near), led.where("n IS NULL").select("band", "id")


def with_roots(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The rows with the `root` of each text's group, where `known` links every text to it."""
    return rows.drop("root").join(known.select(F.col("b").alias("id"), F.col("a").alias("root")), "id", "left").withColumn("root", F.coalesce("root", "id"))


def link_the_rest(crowded: DataFrame, known: DataFrame, compare: Callable[[DataFrame], DataFrame], coordinates: int, threshold: float, partners: int) -> DataFrame:
    """Links every text to its group's root, once all texts of a bucket that may be alike share a group or were compared.

    `known` links texts to their roots so far, and `compare` gives the similar
    ones of some pairs. The texts outside a bucket's largest group lead, so a
    bucket that is nearly one group takes few comparisons of signatures.
    """
    placed = with_roots(crowded.drop("size", "links"), known)
    sizes = placed.groupBy("band", "root").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("band").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("size"), (F.sum("n") - F.max("n")).alias("others"))
    waiting = cut_lineage(with_buckets(placed.join(sizes.where("others > 0"), "band")).withColumn("n", F.when(F.col("root") == F.col("main"), LAST).otherwise(F.col("id"))))
    leading = waiting.where(F.col("root") != F.col("main"))
    while not waiting.isEmpty():
        partners *= 8
        members = in_blocks(with_roots(waiting, known), F.col("n"), "size", BLOCK_TEXTS, "members")
        ahead = in_blocks(with_roots(leading, known), F.col("n"), "others", BLOCK_LEADERS, "ahead")
        near = cut_lineage(allowed_pairs(members, ahead, coordinates, threshold, partners))
        if near.isEmpty():
            return known
        alike = compare(as_pairs(near).distinct())
        if not alike.isEmpty():
            known = groups(known.union(alike)).select(F.col("root").alias("a"), F.col("id").alias("b"))
        waiting = cut_lineage(waiting.join(near.where("cut").select("id").distinct(), "id", "left_semi"))
    return known


def links(
    signatures: DataFrame,
    texts: DataFrame,
    shingler: Shingler,
    threshold: float,
    coordinates: int,
    partners: int | None = PARTNERS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Links (a, b) between texts of one group, a < b, enough to connect each bucket's similar texts.

    `signatures` has an id per distinct text, its `bands`, the `marks` of its
    `coordinates` and, if some signatures say too little to rule out that texts
    are alike, whether each is `steady`. It may also have the number of a text's
    `shingles`, or more, and a `sketch`, words of which no two texts differ in
    more bits than in shingles.
    `texts` has id and text.
    """
    steady = F.col("steady") if "steady" in signatures.columns else F.lit(True)
    marks = signatures.select("id", "marks", steady.alias("steady"), *(c for c in ("shingles", "sketch") if c in signatures.columns))
    rows = signatures.select("id", F.explode("bands").alias("band"))
    first = rows.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last").select("band", "a")
    rows = cut_lineage(rows.join(first, "band").select("band", "a", "id"))
    wanted = rows.select("id").distinct()
    # The texts are dealt out by id at every size; ids in buckets grow with the corpus.
    texts = cut_lineage(texts.join(wanted.hint("shuffle_hash"), "id", "left_semi").dropDuplicates(["id"]))
    waiting = rows.where("id > a")
    pairs, waiting = waiting.select("a", F.col("id").alias("b")), waiting.select("band", "id")

    def compare(pairs: DataFrame) -> DataFrame:
        return cut_lineage(similar_pairs(pairs, texts, shingler, threshold, block_bytes))

    known, crowded, leaders = None, None, 1
    while True:
        alike = compare(pairs.distinct())
        group = groups(alike if known is None else known.union(alike))
        known = group.select(F.col("root").alias("a"), F.col("id").alias("b"))
        # Texts that share a group, by whatever bucket, needn't be compared.
        placed = waiting.join(group, "id", "left").select("band", "id", F.coalesce("root", "id").alias("root"))
        mixed = placed.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("size"))
        mixed = mixed.where("least < most").select("band", "size")
        ends = alike.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
        waiting = cut_lineage(placed.join(mixed, "band").join(ends, "id", "left").join(marks, "id"))
        if waiting.isEmpty():
            return known if crowded is None or partners is None else link_the_rest(crowded, known, compare, coordinates, threshold, partners)
        crowded = waiting if crowded is None else crowded
        leaders *= 30
        pairs, waiting = closest_leaders(waiting, leaders, coordinates, threshold, partners)


def groups(links: DataFrame) -> DataFrame:
    """id and the least id of its connected group, for every linked id but that least one.

    Distributed union-find: each round hangs every id under the least neighbour
    of its neighbourhood, which halves the longest path, until every id hangs
    under one root.
    """
    edges = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("up")).where("id > up").distinct()
    while not hang_under_roots(edges):
        both = edges.union(edges.select(F.col("up").alias("id"), F.col("id").alias("up")))
        least = both.groupBy("id").agg(F.least(F.min("up"), F.col("id")).alias("root"))
        # Neighbours with larger ids hang under the least id around.
        large = both.where("up > id").join(least, "id").select(F.col("up").alias("id"), F.col("root").alias("up")).distinct()
        # Of several ids above, all others hang under the least one.
        top = large.groupBy("id").agg(F.min("up").alias("root"))
        small = large.join(top, "id").select(F.when(F.col("up") == F.col("root"), F.col("id")).otherwise(F.col("up")).alias("id"), F.col("root").alias("up"))
        edges = cut_lineage(small.where("id > up").distinct())
    return edges.toDF("id", "root")


def hang_under_roots(edges: DataFrame) -> bool:
    """Whether every id has one `up`, which has none itself."""
    ends = edges.select("id", F.lit(1).alias("above"), F.lit(0).alias("below")).union(edges.select("up", F.lit(0), F.lit(1)))
    ends = ends.groupBy("id").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return ends.where("above > 1 OR above = 1 AND below = 1").isEmpty()
