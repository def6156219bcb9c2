"""Find documents whose word n-grams mostly agree, the groups they form, and each document's number of links.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
limit. The join orders all n-grams rare first. A document that links with
another shares one of the first few n-grams of its own order, its prefix, so
only documents with a common prefix n-gram are compared.

1. A quarter of all n-grams, chosen by hash, come first in the order. Their
   frequencies over all documents are counted, and each document learns those
   of its n-grams that other documents have. Most documents now have a prefix
   that nobody shares, and are done.
2. The others are grouped by common prefix n-grams. Documents of one group meet
   in a task, or in several tasks by blocks if the group is large.
3. There a document is compared with those that share a prefix n-gram and pass
   the length, positional and suffix filters. This gives the groups, so
   documents already known to belong together are not compared again.
4. Within each group found, every document's links are counted, over all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.buckets import bucket_count, by_document, groups, meet, pack, unpack, values_of
from parley.llm.components import components
from parley.llm.words import find_words, map_slices, mix, slices, text_bytes
from parley.operators.joins import bounded, materialize_table, remove_made

# N-grams that more documents than this have are equally common.
COMMON = 16
# N-grams that meet in one task at most; a larger group of documents is compared block by block.
BLOCK_NGRAMS = 1_000_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def ngram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, hashes): text i has the distinct n-grams hashes[offsets[i]:offsets[i + 1]], in ascending order.

    A text of fewer than `size` words has all of them as its only n-gram; a text
    without words has none.
    """
    data, edges = text_bytes(texts)
    words = find_words(_LOWER[data], edges)
    hashes = words.hashes()
    at, keys = words.windows(hashes, size)
    count = np.diff(words.first)
    first = np.searchsorted(at, words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = [mix(hashes[words.first[i] : words.first[i + 1]] * np.arange(1, count[i] + 1, dtype=np.uint64)).sum() for i in short]
    keys = np.insert(keys, first[short], np.array(whole, np.uint64)) if len(short) else keys
    first = np.concatenate([[0], np.cumsum(np.diff(first) + np.isin(np.arange(len(count)), short))])
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        keys[a:b].sort()
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    return np.concatenate([[0], np.cumsum(new)])[first], keys[new]


def _counted(keys: np.ndarray) -> np.ndarray:
    """Flags the quarter of the n-grams that come first in the order."""
    return keys >> np.uint64(62) == 0


def _frequencies(docs: DataFrame, size: int) -> DataFrame:
    """Per document, those counted n-grams that others have too; the last five bits of each give its frequency."""
    count = bucket_count(docs.sparkSession)

    def ask(batches):
        for batch in batches:
            ids, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for piece in slices(batch):
                offsets, keys = ngram_sets(piece.column("text"), size)
                take = _counted(keys)
                ids.append(np.repeat(piece.column("id").to_numpy(), np.diff(offsets))[take])
                found.append(keys[take])
            ids, found = np.concatenate(ids), np.concatenate(found)
            order, first = groups(found)
            ids, found = ids[order], found[order]
            here = np.diff(np.append(np.flatnonzero(first), len(found)))
            here = np.repeat(here, here).astype(np.int32)
            # What is common in this batch already is common: its documents need no answer, and one count stands for all.
            common = here > COMMON
            for side, bucket, weight in (
                (~common, found, np.ones_like(here)),
                (common & first, found, here),
                (common, ids.view(np.uint64), np.zeros_like(here)),
            ):
                yield pack((bucket % np.uint64(count))[side], count, docs=ids[side], keys=found[side], weights=weight[side])

    def answer(batches):
        pa.default_memory_pool().release_unused()
        got = unpack(batches, docs=np.int64, keys=np.uint64, weights=np.int32)
        told = got["weights"] == 0
        keys, weights = got["keys"][~told], got["weights"][~told]
        order, first = groups(keys)
        start = np.flatnonzero(first)
        total = np.zeros(len(keys), np.int64)
        if len(start):
            total[order] = np.repeat(np.add.reduceat(weights[order].astype(np.int64), start), np.diff(np.append(start, len(keys))))
        reply = (weights == 1) & (total > 1)
        docs = np.concatenate([got["docs"][~told][reply], got["docs"][told]])
        often = np.concatenate([np.minimum(total[reply], COMMON + 1), np.full(told.sum(), COMMON + 1)]).astype(np.uint64)
        keys = np.concatenate([keys[reply], got["keys"][told]]) & ~np.uint64(31) | often
        yield pack(docs.view(np.uint64) % np.uint64(count), count, docs=docs, keys=keys)

    asked = docs.mapInArrow(ask, "bucket int, docs binary, keys binary, weights binary")
    return by_document(meet(asked).mapInArrow(answer, "bucket int, docs binary, keys binary"), "keys", np.uint64)


def _profiles(docs: DataFrame, frequencies: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: n, a digest of its set, the n-grams of its prefix that others may have, and its set if there are any."""
    def profile(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets, keys = ngram_sets(batch.column("text"), size)
        n = np.diff(offsets)
        row = np.repeat(np.arange(len(n)), n)
        digest = np.concatenate([[0], np.cumsum(mix(keys), dtype=np.uint64)]).astype(np.uint64)
        digest = mix(digest[offsets[1:]] - digest[offsets[:-1]] + n.astype(np.uint64)).view(np.int64)
        at, shared = values_of(batch.column("keys"), np.uint64)
        rank = np.where(_counted(keys), 1, COMMON + 2).astype(np.int64)
        if len(shared):
            known = mix(shared >> np.uint64(5)) + at.astype(np.uint64)
            order = np.argsort(known)
            mine = mix(keys >> np.uint64(5)) + row.astype(np.uint64)
            place = order[np.minimum(np.searchsorted(known, mine, sorter=order), len(known) - 1)]
            rank = np.where((known[place] == mine) & _counted(keys), (shared[place] & np.uint64(31)).astype(np.int64), rank)
        prefix = n - (percent * n + 99) // 100 + 1
        alone = np.bincount(row[rank == 1], minlength=len(n))
        open_ = (n > 0) & (alone < prefix)
        side = np.flatnonzero(open_[row])
        order = side[np.lexsort((keys[side], rank[side], row[side]))]
        start = np.concatenate([[0], np.cumsum(np.where(open_, n, 0))])
        place = np.arange(len(order)) - start[:-1][row[order]]
        order = order[(place < prefix[row[order]]) & (rank[order] > 1)]
        cuts = np.searchsorted(row[order], np.arange(len(n) + 1)).astype(np.int32)
        sets = [keys[a:b].tobytes() if x else None for a, b, x in zip(offsets[:-1], offsets[1:], open_)]
        return pa.RecordBatch.from_pydict({
            "id": batch.column("id"), "n": n.astype(np.int64), "digest": digest,
            "prefix": pa.ListArray.from_arrays(pa.array(cuts), pa.array(keys[order].view(np.int64))), "ngrams": pa.array(sets, pa.binary())})

    return map_slices(docs.join(frequencies, "id", "left"), profile,
                      "id long, n long, digest long, prefix array<long>, ngrams binary")


def _ranges(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All numbers from a[i] to b[i] - 1, for one i after the other."""
    size = b - a
    return np.repeat(a - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())


def _tokens(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(size of each set, its number and a token for each of its n-grams, sets that have each token)."""
    n = np.array([len(x) for x in sets])
    _, token, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    return n, np.repeat(np.arange(len(sets), dtype=np.int32), n), token.astype(np.int32), often


def link(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The number of the group of each set; sets with a Jaccard similarity of `percent` or more share a group."""
    n, owner, token, often = _tokens(sets)
    rare = np.empty(len(often), np.int32)
    rare[np.argsort(often, kind="stable")] = np.arange(len(often))
    token = np.sort(owner.astype(np.int64) << 32 | rare[token]).astype(np.int32)  # rare first within every set
    start = np.concatenate([[0], np.cumsum(n)])
    place = np.arange(len(token), dtype=np.int32) - start.astype(np.int32)[owner]
    prefix = n - (percent * n + 99) // 100 + 1
    # For the suffix filter: how many n-grams each set has in each stretch of the order.
    parts = np.zeros((len(sets), 16), np.int64)
    np.add.at(parts, (owner, token // (len(often) // 16 + 1)), 1)
    in_prefix = np.flatnonzero(place < prefix[owner])
    in_prefix = in_prefix[np.argsort(token[in_prefix], kind="stable")]  # postings of the prefix n-grams
    posting = np.searchsorted(token[in_prefix], np.arange(len(often) + 1))
    group, mark = np.full(len(sets), -1), np.zeros(len(often), bool)
    free, listed = np.ones(len(sets), bool), len(sets)

    for seed in range(len(sets)):
        if not free[seed]:
            continue
        group[seed], free[seed], todo = seed, False, [seed]
        while todo:
            one = todo.pop()
            mine = token[start[one] : start[one] + prefix[one]]
            found = in_prefix[_ranges(posting[mine], posting[mine + 1])]
            at = np.repeat(np.arange(len(mine)), posting[mine + 1] - posting[mine])
            keep = free[owner[found]]
            found, at = found[keep], at[keep]
            if not len(found):
                continue
            other, back, common = np.unique(owner[found], return_inverse=True, return_counts=True)
            last = np.zeros((2, len(other)), np.int64)
            np.maximum.at(last[0], back, at)
            np.maximum.at(last[1], back, place[found])
            both = n[one] + n[other]
            need = (percent * both + 99 + percent) // (100 + percent)
            ok = np.minimum(n[one], n[other]) >= need                                              # length
            ok &= common + np.minimum(n[one] - last[0] - 1, n[other] - last[1] - 1) >= need        # position
            ok &= np.minimum(parts[one], parts[other]).sum(1) >= need                              # suffix
            other, both = other[ok], both[ok]
            if not len(other):
                continue
            mark[token[start[one] : start[one + 1]]] = True
            hits = mark[token[_ranges(start[other], start[other + 1])]]
            overlap = np.add.reduceat(hits.astype(np.int64), np.concatenate([[0], np.cumsum(n[other])[:-1]]))
            mark[token[start[one] : start[one + 1]]] = False
            linked = other[(100 + percent) * overlap >= percent * both]
            group[linked], free[linked] = seed, False
            if 2 * free.sum() < listed:  # sets that are placed need not be found again
                listed = free.sum()
                in_prefix = in_prefix[free[owner[in_prefix]]]
                posting = np.searchsorted(token[in_prefix], np.arange(len(often) + 1))
            todo += linked.tolist()
    return group


def count_links(sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray, percent: int) -> np.ndarray:
    """Per set, the copies of all sets on other sides that have a Jaccard similarity of `percent` or more with it.

    `side` is 0 or 1, or -1 for all sets if each is its own side. Sets are told apart by how
    they differ from the n-grams that most of them have. Where two sets differ from these so
    little that they must link, they are only counted, all at once. Other pairs can link only
    if they share a difference, so only those that do are looked at.
    """
    n, owner, token, often = _tokens(sets)
    usual = 2 * often > len(sets)
    own = usual[token]
    # The differences: usual n-grams that a set lacks, and others that it has.
    have = np.bincount(owner[own], minlength=len(sets))
    place = np.cumsum(usual) - 1
    lacking = np.flatnonzero(have < usual.sum())
    edge = np.concatenate([[0], np.cumsum(have)])
    mine, all_usual = place[token[own]], np.flatnonzero(usual)
    lacks = [np.delete(all_usual, mine[edge[i] : edge[i + 1]]) for i in lacking]
    what = np.concatenate([token[~own], *lacks])
    who = np.concatenate([owner[~own], np.repeat(lacking, [len(x) for x in lacks])])
    # Two sets link if excess + excess <= 2 * (100 + percent) * shared differences.
    excess = (100 + percent) * np.bincount(who, minlength=len(sets)) - (100 - percent) * n

    links = np.zeros(len(sets), np.int64)
    for part in np.unique(side):
        there = np.flatnonzero(side == part)
        there = there[np.argsort(excess[there], kind="stable")]
        total = np.concatenate([[0], np.cumsum(copies[there])])
        asking = np.flatnonzero((side != part) | (side < 0))
        links[asking] += total[np.searchsorted(excess[there], -excess[asking], side="right")]
    links[(side < 0) & (excess <= 0)] -= copies[(side < 0) & (excess <= 0)]  # a set isn't its own partner

    order = np.argsort(what, kind="stable")
    holders, first = who[order], np.searchsorted(what[order], np.arange(len(often) + 1))
    order = np.argsort(who, kind="stable")
    what, start = what[order], np.searchsorted(who[order], np.arange(len(sets) + 1))
    for one in np.flatnonzero(excess + excess.max() > 0):
        mine = what[start[one] : start[one + 1]]
        found = holders[_ranges(first[mine], first[mine + 1])]
        found = found[(excess[found] > -excess[one]) & (found != one) & ((side[found] < 0) | (side[found] != side[one]))]
        other, shared = np.unique(found, return_counts=True)
        links[one] += copies[other[excess[one] + excess[other] <= 2 * (100 + percent) * shared]].sum()
    return links


def _links(members: DataFrame, percent: int) -> DataFrame:
    """(a, b, n) for the linked documents of every group of `members(id, n, copies, ngrams, component)`.

    The pairs (a, b) connect those that belong together; b may be a itself. The
    sum of n over a document's rows is its number of links.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_NGRAMS).cast("int").alias("blocks")).where("blocks > 1")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("sequence(0, blocks - 1)"))
    # Few groups are that large, so the sets are shuffled once only, to where they meet.
    placed = (members.join(bounded(sizes), "component", "left").fillna(1, ["blocks"])
              .withColumn("block", block).withColumn("other", other)
              .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                      "block", "id", "copies", "ngrams"))

    def linked(rows: pa.Table):
        """The links of one block with itself or with another."""
        ids, copies, block = (rows.column(c).to_numpy() for c in ("id", "copies", "block"))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("ngrams")]
        # Pairs within a block are counted where the block meets itself, and only there.
        within = rows.column("i")[0] == rows.column("j")[0]
        side = np.full(len(ids), -1) if within else (block == block[0]).astype(np.int64)
        group = link(sets, percent)
        order = np.argsort(group, kind="stable")
        for one in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            if len(one) > 1:
                n = count_links([sets[i] for i in one], copies[one], side[one], percent)
                yield pa.RecordBatch.from_pydict({"a": ids[one], "b": ids[group[one]], "n": n})

    def compare(batches):
        """Rows come sorted, so one group at a time is held."""
        held, now = [], None
        for batch in batches:
            key = np.stack([batch.column(c).to_numpy() for c in ("component", "i", "j")], axis=1)
            cuts = [0, *(np.flatnonzero(np.any(key[1:] != key[:-1], axis=1)) + 1).tolist(), len(key)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if held and tuple(key[a]) != now:
                    yield from linked(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(a, b - a))
                now = tuple(key[a])
        if held:
            yield from linked(pa.Table.from_batches(held))
        pa.default_memory_pool().release_unused()  # Spark keeps the process for later tasks

    together = placed.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j", "id")
    return together.mapInArrow(compare, "a long, b long, n long")


def similar_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85) -> DataFrame:
    """(id, n_shingles, component_id, n_links) per document: documents linked directly or through others share a component.

    n_links is the number of other documents that the document itself links with.
    Words are compared with A-Z in lower case. component_id is the smallest id
    of the component. A null text or one without words has no n-grams and links
    with nothing. Rows without an id are left out, and rows that repeat an id
    count once. Other columns are not read.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("id is not null")
    made: list[str] = []
    # Written down, so that what the count shuffled is gone before the texts are.
    frequencies = materialize_table(_frequencies(docs, size), "ngram-frequencies", counted := [])
    profiles = materialize_table(_profiles(docs, frequencies, size, percent), "ngram-profiles", made).dropDuplicates(["id"])
    remove_made(docs.sparkSession, counted)
    # Equal sets count as one document, the one with the smallest id.
    whole = profiles.where("n > 0").groupBy("digest", "n").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    first = profiles.where("size(prefix) > 0").join(whole.select("id", "copies"), "id")
    prefix = first.select("id", F.explode("prefix").alias("ngram"))
    hubs = prefix.groupBy("ngram").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = components(prefix.join(hubs, "ngram").selectExpr("id a", "hub b"), made)
    members = first.join(near.withColumnRenamed("node", "id"), "id").select("id", "n", "copies", "ngrams", "component")
    links = materialize_table(_links(members, percent), "links", made)
    linked = components(links.select("a", "b"), made).withColumnRenamed("node", "id")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    same = (whole.join(linked, "id", "left").join(counts, "id", "left").where("copies > 1 or component is not null")
            .select("digest", "n", F.coalesce("component", "id").alias("component"),
                    (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links")))
    out = (profiles.select("id", "n", "digest").join(same, ["digest", "n"], "left")
            .select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("n_links")))
    out = materialize_table(out, "similar-groups")
    remove_made(docs.sparkSession, made)
    return out


def similarity_join(spark, folder: str) -> DataFrame:
    """Groups and numbers of links of documents whose 4-word shingles agree to 85 percent or more."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
