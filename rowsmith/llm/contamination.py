"""Benchmark passages inside documents, found by an exact prefix-filtered join.

A benchmark item is cut into windows of consecutive words. All words of a window
must occur in a document that holds it, so it is enough to look for one of them:
the one rarest in the documents. Documents are joined on these rare words alone;
the place of the word then fixes where the window would have to lie, and the
words there are compared. Everything runs as Spark SQL functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.stored import small_side, stored

WINDOW = 10
# Words are runs of digits, ASCII letters and characters beyond ASCII; the rest parts them.
UPPER = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
BREAKS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words_of(text: Column) -> Column:
    """Words of a text, A-Z lower-cased; null has none.

    One pass turns every break into a blank, so that no pattern has to be matched.
    """
    blanks = F.translate(text, BREAKS + UPPER, " " * len(BREAKS) + UPPER.lower())
    return F.coalesce(F.array_remove(F.split(blanks, " "), ""), F.array().cast("array<string>"))


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct windows of ``size`` words with the items that hold them; a shorter item is one window."""
    words = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("items"))
    )


def rare_words(windows: DataFrame, words: DataFrame) -> DataFrame:
    """Each window with its rarest word, that word's place in it, and the window's items.

    ``words`` has a row per word of the documents. Windows with a word that no
    document has cannot occur and are left out.
    """
    placed = windows.select("window", F.posexplode("window").alias("at", "word"))
    vocabulary = small_side(stored(placed.select("word").distinct()))
    counts = words.join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("count"))
    rarest = (
        placed.join(stored(counts), "word", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "at")).alias("rarest"))
        .where("rarest.count > 0")
    )
    return rarest.join(windows, "window").select(F.col("rarest.word").alias("word"), F.col("rarest.at").alias("at"), "window", "items")


def passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Documents that hold a window of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``;
    other columns are not read. Returns one row per distinct pair of ``doc_id``
    and ``digest`` (a hash of the text, so that rows sharing an id are told
    apart) with ``n_hit``, the number of words inside any window found, and
    ``items``, the distinct ids of the items found. Null ids are ids of their own;
    null and empty texts hold nothing, and no item without words is found.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text")
    split = texts.select("doc_id", "digest", words_of(F.col("text")).alias("words"))
    windows = stored(item_windows(benchmark, size))
    rare = stored(rare_words(windows, split.select(F.explode("words").alias("word"))))
    places = (
        split.select("doc_id", "digest", F.posexplode("words").alias("place", "word"))
        .join(small_side(stored(rare.select("word").distinct())), "word")
        .groupBy("doc_id", "digest")
        .agg(F.collect_set(F.struct("place", "word")).alias("places"))
        .withColumnsRenamed({"doc_id": "id", "digest": "id_digest"})
    )
    # The words on both sides of a rare word that one window can reach, and where they begin.
    near = F.transform(
        "places",
        lambda p: F.struct(
            p["word"].alias("word"),
            p["place"].alias("place"),
            F.greatest(p["place"] - size + 1, F.lit(0)).alias("from"),
            F.slice("words", F.greatest(p["place"] - size + 2, F.lit(1)), 2 * size - 1).alias("around"),
        ),
    )
    candidates = (
        texts.join(places, texts.doc_id.eqNullSafe(F.col("id")) & (texts.digest == F.col("id_digest")))
        .select("doc_id", "digest", "places", words_of(F.col("text")).alias("words"))
        .select("doc_id", "digest", F.inline(near))
    )
    start = F.col("place") - F.col("at")
    found = (
        candidates.join(small_side(rare), "word")
        .where(start >= F.col("from"))
        .where(F.slice("around", start - F.col("from") + 1, F.size("window")) == F.col("window"))
        .select("doc_id", "digest", start.alias("start"), F.size("window").alias("length"), "items")
    )
    covered = F.flatten(F.transform(F.collect_set(F.struct("start", "length")), lambda w: F.sequence(w["start"], w["start"] + w["length"] - 1)))
    return found.groupBy("doc_id", "digest").agg(
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )


def _same_text(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["digest"] == right["digest"])


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document and how many of them lie in benchmark passages."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    counted = docs.select(
        "doc_id", F.xxhash64("text").alias("digest"), F.size(words_of(F.col("text"))).cast("long").alias("n_words")
    )
    names = F.array_sort(F.coalesce("items", F.array().cast(found.schema["items"].dataType)).cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(found, _same_text(counted, found), "left").select(
        counted["doc_id"], "n_words", n_hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns unchanged."""
    found = passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")).select("doc_id", "digest")
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["digest"])
    return docs.join(found, same, "left_anti")
