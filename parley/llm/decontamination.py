"""Find benchmark items inside documents, however long the documents are.

An item counts as leaked when a document contains most of its word shingles.
Comparing whole sets by resemblance fails here, since a long document resembles
no short item. Instead each item is represented by its smallest shingle hashes
(a MinHash sketch), and documents are searched for these. Items are divided by
size, and each size class gets a sketch one larger than the number of shingles
that a leaked item may lack. So every leaked copy has at least one of them, and
the search loses nothing. What it finds is verified on all shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.operators.joins import bounded, materialize

SHINGLE = 5


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits. An empty word may come first or last."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+", -1)


def _shingles(words: Column, size: int = SHINGLE) -> Column:
    """Hashes of all runs of `size` words."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, size))))


def _items(benchmark: DataFrame, item: str, text: str, percent: int) -> DataFrame:
    """(item, size, shingles, sketch) of the items with words; a shingle has `size` words, all of them if the item is short."""
    words = benchmark.select(F.col(item).alias("item"), F.filter(_words(F.col(text).cast("string")), lambda w: w != "").alias("words"))
    size = F.least(F.size("words"), F.lit(SHINGLE)).alias("size")
    shingles = F.coalesce(*(F.when(F.size("words") == k, _shingles(F.col("words"), k)) for k in range(1, SHINGLE)), _shingles(F.col("words")))
    sets = words.select("item", size, F.array_distinct(shingles).alias("shingles")).where("size(shingles) > 0")
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("int")  # of the item's size class
    spare = F.floor(largest * (100 - percent) / 100).cast("int")
    return sets.withColumn("sketch", F.slice(F.array_sort("shingles"), 1, spare + 1))


def _key(id: str, text: str) -> Column:
    """Tells rows with different texts apart, also if they share an id or have none."""
    return F.struct(F.col(id).alias("id"), F.xxhash64(F.col(text).cast("string")).alias("digest"))


def _leaks(docs: DataFrame, benchmark: DataFrame, id: str, text: str, item: str, item_text: str, percent: int) -> DataFrame:
    """(key, item, n_shingles, n_found) as find_leaks finds them, per text."""
    docs = docs.select(_key(id, text).alias("key"), F.col(text).cast("string").alias("text"))
    items = materialize(_items(benchmark, item, item_text, percent))
    sizes = sorted(r[0] for r in items.select("size").distinct().collect()) or [SHINGLE]

    def present(words: Column) -> Column:
        return F.concat(*(_shingles(words, k) for k in sizes))

    sketches = items.select("item", F.explode("sketch").alias("shingle"))
    inside = docs.select("key", _words(F.col("text")).alias("words")).select("key", F.explode(present(F.col("words"))).alias("shingle"))
    found = inside.join(bounded(sketches), "shingle").select("key", "item").distinct()
    # Candidates grow with the documents, so they carry the item's name only; its shingles come from the small table of items.
    suspects = (docs.join(bounded(found), "key").join(bounded(items.select("item", "shingles")), "item")
                .select("key", "item", "shingles", _words(F.col("text")).alias("words"))
                .select("key", "item", "shingles", present(F.col("words")).alias("present")))
    overlap = F.size(F.array_intersect("shingles", "present"))
    # The condition comes after the grouping: before it, Spark would split the text anew for every word.
    return (suspects.select("key", "item", F.size("shingles").alias("n_shingles"), overlap.alias("n_found"))
            .groupBy("key", "item").agg(F.max("n_shingles").alias("n_shingles"), F.max("n_found").alias("n_found"))
            .where(F.col("n_found") * 100 >= F.col("n_shingles") * percent))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", percent: int = 80) -> DataFrame:
    """(id, item, n_shingles, n_found): documents with at least `percent` of the item's distinct 5-word shingles.

    Words are compared without case and punctuation. An item of fewer than five
    words is one shingle of all its words. An item without words is never found;
    nor is anything in a null or empty text. Equal items are all reported. Rows that
    repeat a document's id count once, and so do all rows without an id.
    """
    return (_leaks(docs, benchmark, id, text, item, item_text, percent).groupBy(F.col("key.id").alias("id"), "item")
            .agg(F.max("n_shingles").alias("n_shingles"), F.max("n_found").alias("n_found"))
            .withColumnsRenamed({"id": id, "item": item}))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", percent: int = 80) -> DataFrame:
    """The rows of `docs` whose text has no benchmark item, as find_leaks finds them."""
    leaking = _leaks(docs, benchmark, id, text, item, item_text, percent).select(F.col("key").alias("leaking_key")).distinct()
    return docs.join(bounded(leaking), _key(id, text) == F.col("leaking_key"), "left_anti")


def benchmark_decontamination(spark, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with that item."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
