"""Group words with the rare misspellings of them.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. The join that finds near words gives the two sides different tasks:
the longer word contributes two disjoint chunks, its first and its second half,
and the other one its positional grams. One edit lies in one chunk and spares
the other, which the other word then holds at the same place or one place
beside it. All that is left is to verify those pairs.

Some chunks, such as common beginnings, are in very many words. The edit lies in
the rest of the word, so half of the rest is spared as well. It joins the key,
and words meet only if they agree in about three quarters of their letters.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.operators.joins import materialize_table, remove_made

RUN = "([A-Za-zÀ-ÿ]+)"
# A word's form is this many times as frequent as the word, or more.
RATIO = 5


def _lower_ascii(word: Column) -> Column:
    """The word with only A-Z in lower case."""
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def count_words(docs: DataFrame, id: str = "doc_id", text: str = "text", *, least_length: int = 6,
                least_count: int = 5, noise: int = 199) -> DataFrame:
    """(word, n) for the words of at least `least_length` letters that occur `least_count` times or more.

    Words are runs of Latin letters with A-Z in lower case. One in `noise` pairs of document
    and word, chosen by a checksum, loses a letter first, which gives the words rare
    misspellings. Each row of `docs` counts, also if it repeats an id. A null text has no
    words, a null id counts as an empty one.
    """
    runs = docs.select(F.coalesce(F.col(id).cast("string"), F.lit("")).alias("id"),
                       F.explode(F.regexp_extract_all(F.col(text).cast("string"), F.lit(RUN))).alias("run"))
    runs = runs.where(F.length("run") >= least_length).withColumn("run", _lower_ascii(F.col("run")))
    runs = runs.withColumn("h", F.crc32(F.concat("id", F.lit(":"), "run").cast("binary")))
    at = F.expr("cast(h % length(run) as int)")
    cut = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    words = runs.select(F.when(F.col("h") % noise == 0, cut).otherwise(F.col("run")).alias("word"))
    return (words.groupBy("word").agg(F.count("*").alias("n"))
            .where((F.length("word") >= least_length) & (F.col("n") >= least_count)))


def _chunks(words: DataFrame) -> DataFrame:
    """Per word and spared chunk, the key of the chunk with each half of the rest.

    The word is cut at a quarter, half and three quarters. If the edit lies in part i, the
    word is the same before that part and after it.
    """
    parts = F.expr("array(0, length(word) div 4, length(word) div 2, length(word) - length(word) div 4, length(word))")
    cut = words.withColumn("cuts", parts).withColumn("part", F.explode(F.expr("sequence(0, 3)")))
    return cut.selectExpr("word long_word", "n long_n", "length(word) size", "part",
                          "substring(word, 1, cuts[part]) head", "substring(word, cuts[part + 1] + 1) tail")


def _grams(words: DataFrame) -> DataFrame:
    """Per word, its grams at the places where a word of its length or one letter more has its chunks.

    Behind the edit, a word with one letter more has the same letters one place later.
    """
    sized = words.withColumn("size", F.explode(F.expr("array(length(word), length(word) + 1)")))
    parts = F.expr("array(0, size div 4, size div 2, size - size div 4, size)")
    cut = sized.withColumn("cuts", parts).withColumn("part", F.explode(F.expr("sequence(0, 3)")))
    return cut.selectExpr("word", "n", "size", "part", "substring(word, 1, cuts[part]) head",
                          "substring(word, cuts[part + 1] + 1 - (size - length(word))) tail")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n), both ways, for all words of `words(word, n)` one edit apart."""
    met = _grams(words).join(_chunks(words), ["size", "part", "head", "tail"])
    pairs = (met.where((F.length("word") < F.col("size")) | (F.col("word") < F.col("long_word")))
             .where(F.levenshtein("word", "long_word", 1) == 1)
             .select("word", "n", "long_word", "long_n").distinct())
    return pairs.selectExpr("word", "n", "long_word near", "long_n near_n").union(
        pairs.selectExpr("long_word", "long_n", "word", "n"))


def _roots(forms: DataFrame, made: list[str]) -> DataFrame:
    """(word, root) for `forms(word, form)`: the last word reached from form to form.

    Every round doubles the steps taken. A form is RATIO times as frequent as its word, so
    there are few steps, and no circles.
    """
    reached = materialize_table(forms.selectExpr("word", "form root"), "word-roots", made)
    while True:
        further = reached.selectExpr("word root", "root beyond")
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = materialize_table(reached.join(further, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root")), "word-roots", made)


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """For each word of `words(word, n)`, the word it is a variant of: word, form, root, n, n_near, form_n.

    n_near counts the near words. `form` is the most frequent of them, the first in code-point
    order among equals, if it is at least `ratio` times as frequent as the word. `root` is
    where the forms lead in the end, the word itself if it has none. Words must be distinct.
    """
    made: list[str] = []
    words = materialize_table(words.select("word", "n"), "words", made)
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best.near")).alias("form"),
        F.when(-F.col("best.less") >= ratio * F.col("n"), -F.col("best.less")).alias("form_n"))
    found = materialize_table(found, "word-forms", made)
    roots = _roots(found.where("form is not null"), made)
    out = materialize_table(found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"), "word-variants")
    remove_made(words.sparkSession, made)
    return out


def spelling_variants(spark, folder: str) -> DataFrame:
    """The frequent words of all documents, each with the word it is a variant of."""
    return group_variants(count_words(spark.read.parquet(f"{folder}/documents.parquet")))
