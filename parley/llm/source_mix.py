"""Mix documents of several sources to target weights.

Each source gets a share of all words by its weight, but at most a few times what
it has. A source that gives more than it has is repeated, one that gives less is
thinned out.

1. A hash puts the documents of every source in a fixed random order. The mix
   takes whole passes over this order, then its beginning up to the word where
   the source's target is met. That place is found by sums over ever finer
   stretches of the order, so no source is ever sorted in one task.
2. The order is cut into blocks, by the hash alone. This gives every source an
   exact quota of blocks.
3. The quotas are dealt to output shards down a binary tree. At each node, a draw
   from the multivariate hypergeometric distribution says how many blocks of each
   source go left, which is what shuffling all blocks would give. Draws are
   seeded by the node, so each task walks down to its own shards alone.
4. Each shard takes its blocks, which no other shard takes, and shuffles their
   documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.operators.joins import bounded, materialize_table, remove_made

WORD = r"[^\x20\x09-\x0D]+"
# How often the mix may take a document.
MOST = 3
# Words of an output shard and of a block, about.
SHARD_WORDS = 10_000_000
BLOCK_WORDS = 100_000
# The targets of all sources are worked out together.
MAX_SOURCES = 100_000


@dataclass
class Share:
    """What the mix takes of one source."""

    source: str | None
    size: int
    target: float
    passes: int = 0      # whole passes over the source
    rest: int = 0        # words taken after them
    cut: int = -1        # the place in the order where the rest ends; -1 if there is none
    part: int = 0        # words taken of each document at that very place
    bits: int = 0        # the source has 2 ** bits blocks

    @property
    def quota(self) -> int:
        last = (self.cut >> (63 - self.bits)) + 1 if self.cut >= 0 else 0
        return (self.passes << self.bits) + last


def share_out(sizes: list[int], weights: list[float], most: int = MOST) -> list[float]:
    """Shares of the sum of `sizes` by weight, none above `most` times its own size; others take over what is cut."""
    targets, open_, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        above = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in above or open_:
            targets[i] = float(most * sizes[i]) if above else unit * weights[i]
        if not above:
            break
        rest -= sum(targets[i] for i in above)
        open_ -= above
    return targets


def _find_cuts(placed: DataFrame, shares: list[Share]) -> None:
    """Set the place where each source's rest ends, and what is taken of the documents there.

    Sums over 2 ** 12 stretches of the order, then of the stretch found, then over its places.
    """
    left = {i: s.rest for i, s in enumerate(shares) if s.rest}
    within = placed
    for shift in (51, 39, 0):
        if not left:
            return
        spark = placed.sparkSession
        wanted = spark.createDataFrame(list(left.items()), "number int, wanted long")
        stretch = F.shiftright("place", shift)
        sums = within.groupBy("number", stretch.alias("stretch")).agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        so_far = F.sum("words").over(Window.partitionBy("number").orderBy("stretch"))
        hit = (sums.join(F.broadcast(wanted), "number").withColumn("so_far", so_far)
               .where("so_far >= wanted and so_far - words < wanted").collect())  # one row for each source
        left = {r.number: r.wanted - (r.so_far - r.words) for r in hit}
        if shift:
            found = spark.createDataFrame([(r.number, r.stretch) for r in hit], "number int, stretch long")
            within = within.withColumn("stretch", stretch).join(F.broadcast(found), ["number", "stretch"], "left_semi").drop("stretch")
        for r in hit:
            shares[r.number].cut = r.stretch
            # Documents that share a place are copies; each gives the same part.
            shares[r.number].part = -(-left[r.number] // r.docs)


def deal(quotas: np.ndarray, shard: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(first, count): the run of each source's blocks that belongs to `shard`."""
    total, first, counts = int(quotas.sum()), np.zeros_like(quotas), quotas
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        draw = np.random.Generator(np.random.PCG64([seed, low, high]))
        left = draw.multivariate_hypergeometric(counts, total * middle // shards - total * low // shards)
        if shard < middle:
            counts, high = left, middle
        else:
            first, counts, low = first + left, counts - left, middle
    return first, counts


def _dealt(spark, shares: list[Share], shards: int, seed: int) -> DataFrame:
    """(number, pass, block, shard) for every block that the mix takes."""
    quotas = np.array([s.quota for s in shares], np.int64)

    def walk(batches):
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                first, count = deal(quotas, shard, shards, seed)
                used = np.flatnonzero(count)
                yield pa.RecordBatch.from_pydict({
                    "number": used.astype(np.int32), "first": first[used], "count": count[used],
                    "shard": np.full(len(used), shard)})

    runs = spark.range(shards).mapInArrow(walk, "number int, first long, count long, shard long")
    bits = spark.createDataFrame([(i, s.bits) for i, s in enumerate(shares)], "number int, bits int")
    one = F.explode(F.expr("sequence(first, first + count - 1)"))
    return (runs.join(F.broadcast(bits), "number").withColumn("one", one)
            .selectExpr("number", "cast(shiftright(one, bits) as int) pass", "one - shiftleft(shiftright(one, bits), bits) block", "shard"))


def mix_sources(docs: DataFrame, weights: list[float], id: str = "doc_id", source: str = "source", size: str = "size", *,
                shard_words: int = SHARD_WORDS, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix: rows of `docs`, once for each time that the mix takes them, with source_size, target, words and shard.

    Sources in the order of their names, null last, have the `weights` in turn, which repeat.
    `size` counts a document's words. `words` says how many of them are taken: all, but for
    the document where a source's target is met. Documents that the mix leaves out follow with
    words 0 and no shard. Rows of a shard are together, in random order.

    Results depend on ids, sizes and `seed` only. Rows that are equal in these are taken
    alike. Documents without words give nothing. Other columns stay as they are, but for
    columns with the names of new ones, which are replaced.
    """
    spark, made = docs.sparkSession, []
    docs = docs.drop("source_size", "target", "words", "shard")
    sized = F.coalesce(F.col(size), F.lit(0)).cast("long")
    sources = docs.groupBy(F.col(source).alias("name")).agg(F.sum(sized).alias("size")).orderBy(F.asc_nulls_last("name"))
    sources = sources.limit(MAX_SOURCES + 1).collect()
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources to mix")
    targets = share_out([r.size for r in sources], [weights[i % len(weights)] for i in range(len(sources))])
    shares = [Share(r.name, r.size, t) for r, t in zip(sources, targets)]
    for s in shares:
        if s.size:
            s.passes, s.rest = divmod(round(s.target), s.size)
            s.bits = (-(-s.size // block_words) - 1).bit_length()

    numbers = F.broadcast(spark.createDataFrame([(s.source, i) for i, s in enumerate(shares)], "_name string, number int"))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id), sized), 1)
    numbered = docs.join(numbers, F.col(source).eqNullSafe(F.col("_name"))).withColumn("place", place)
    _find_cuts(materialize_table(numbered.select("number", "place", sized.alias("size")), "mix-places", made), shares)

    known = F.broadcast(spark.createDataFrame(
        [(i, s.size, float(s.target), s.passes, s.cut, s.part, s.bits) for i, s in enumerate(shares)],
        "number int, source_size long, target double, passes int, cut long, part long, bits int"))
    last = F.expr("case when place < cut then _size when place = cut then least(part, _size) else 0 end")
    taken = (numbered.withColumn("_size", sized).join(known, "number").withColumn("_last", last)
             .withColumn("pass", F.explode(F.expr("sequence(0, greatest(passes + if(_last > 0, 1, 0), 1) - 1)")))
             .withColumn("words", F.when(F.col("pass") < F.col("passes"), F.col("_size")).otherwise(F.col("_last")))
             .withColumn("block", F.expr("shiftright(place, 63 - bits)")))
    shards = max(1, -(-sum(round(s.target) for s in shares) // shard_words))
    blocks = bounded(materialize_table(_dealt(spark, shares, shards, seed), "mix-blocks", made), derived=False)
    mixed = taken.join(blocks, ["number", "pass", "block"], "left")
    mixed = mixed.withColumn("shard", F.when(F.col("words") > 0, F.col("shard")))
    mixed = mixed.repartition("shard", F.when(F.col("shard").isNull(), F.col("place")))
    mixed = mixed.sortWithinPartitions("shard", F.xxhash64("place", "pass"))
    out = materialize_table(mixed.select(*docs.columns, "source_size", "target", "words", "shard"), "source-mix")
    remove_made(spark, made)
    return out


def source_mix(spark, folder: str) -> DataFrame:
    """How many words a mix with the weights 1, 2 and 3 takes of each document, and the shards they are in."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = materialize_table(docs.select("doc_id", "source", words.alias("size")), "document-sizes")  # counted once
    mixed = mix_sources(sized, [1, 2, 3])
    return mixed.groupBy("doc_id", "source", "size", "source_size", "target").agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_list("shard")).alias("shards")).drop("source")
