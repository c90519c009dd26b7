"""What each of several document filters removes, in every order they could run in.

A filter that runs late removes little, because earlier ones have taken its
documents already. To judge filters fairly, all their orders are compared. Only
which filters a document fails matters for that, so documents are first counted
by that mask; each mask is then folded over all orders with array functions, and
the results are added up, element by element. The work after the count does not
depend on the number of documents.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.key_groups import with_groups
from rowsmith.llm.stored import stored

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
BREAKS = "\t\n\x0b\x0c\r"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_by_text(text: Column) -> Column:
    """Mask of the filters that a text fails by itself; bit 0 is filter A.

    A: under 50 words. B: under 65 % of the words are distinct. C: over 5 % of the
    characters are capital letters A-Z. D: holds one of ``#$%&*|``.
    """
    blanks = text
    for character in BREAKS:
        blanks = F.replace(blanks, F.lit(character), F.lit(" "))
    words = F.split(blanks, " ")
    n_words = F.size(F.array_remove(words, ""))
    distinct = F.size(F.array_remove(F.array_distinct(words), ""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = [n_words < 50, 100 * distinct < 65 * n_words, 100 * capitals > 5 * F.length(text), text.rlike(r"[#$%&*|]")]
    return sum((F.when(f, 1 << bit).otherwise(0) for bit, f in enumerate(failed)), F.lit(0))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` (their source), the filters they fail and their labels.

    Filter E fails texts that a smaller ``doc_id`` has too, removed or not. A null
    text is an empty text, a null source the part ''. A null id is neither smaller
    nor larger than another; rows with equal ids and texts do not fail E by each
    other. A document is good or toxic if any label row of its id says so.
    """
    text = F.coalesce("text", F.lit(""))
    judged = stored(
        docs.select(
            F.col("doc_id").alias("id"), F.coalesce("source", F.lit("")).alias("part"),
            failed_by_text(text).alias("failed"), F.sha2(text, 256).alias("digest"),
        )
    )
    repeated = stored(judged.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1"))
    marked = with_groups(judged, repeated, "digest", "copies", F.xxhash64("id").cast("string"))
    known = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    copied = F.when(F.col("id") > F.col("first_id"), 1 << FILTERS.index("E")).otherwise(0)
    return (
        marked.join(known, F.col("id") == F.col("doc_id"), "left")
        .groupBy(
            "part", (F.col("failed") + copied).alias("failed"),
            F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
        )
        .agg(F.count("*").alias("documents"))
    )


def _steps_of(cell: Column, orders: Column) -> Column:
    """What happens to the documents of one cell at each step of each order, one after the other."""
    n, none = cell["documents"], F.lit(0).cast("long")

    def step(done: Column, bit: Column) -> Column:
        fails = F.get(cell["fails"], bit)
        removed = fails & ~done["gone"]
        counted = F.struct(
            F.when(done["gone"] | fails, none).otherwise(n).alias("kept"),
            F.when(removed, n).otherwise(none).alias("removed"),
            F.when(fails & done["gone"], n).otherwise(none).alias("redundant"),
            F.when(fails & (cell["n_failed"] == 1), n).otherwise(none).alias("unique_fails"),
            F.when(removed & cell["good"], n).otherwise(none).alias("good_lost"),
            F.when(removed & cell["toxic"], n).otherwise(none).alias("toxic_lost"),
        )
        return F.struct((done["gone"] | fails).alias("gone"), F.concat(done["steps"], F.array(counted)).alias("steps"))

    counts = ", ".join(f"{name}: bigint" for name in COUNTS)
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<struct<{counts}>>").alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda done: done["steps"])))


def audit_orders(cells: DataFrame) -> DataFrame:
    """Counts of every filter at every step of every order, by part.

    ``cells`` has ``part``, ``failed``, ``good``, ``toxic`` and ``documents``, one
    row per combination: a part has at most 128. Returns ``part``,
    ``filter_order``, ``step``, the counts of ``COUNTS`` and ``shapley``, what the
    step's filter removes over all orders together. Parts without documents have
    no rows.
    """
    orders = F.array(*[F.array(*[F.lit(FILTERS.index(f)) for f in order]) for order in ORDERS])
    fails = F.array(*[F.col("failed").bitwiseAND(1 << bit) != 0 for bit in range(len(FILTERS))])
    packed = F.struct(fails.alias("fails"), F.bit_count("failed").alias("n_failed"), "good", "toxic", "documents")
    nothing = F.struct(*[F.lit(0).cast("long").alias(name) for name in COUNTS])

    def add(left: Column, right: Column) -> Column:
        return F.struct(*[(left[name] + right[name]).alias(name) for name in COUNTS])

    zeros = F.array_repeat(nothing, len(ORDERS) * len(FILTERS))
    merged = F.aggregate("cells", zeros, lambda total, cell: F.zip_with(total, _steps_of(cell, orders), add))
    steps = cells.groupBy("part").agg(F.collect_list(packed).alias("cells")).select("part", F.posexplode(merged).alias("place", "counts"))
    order = F.element_at(F.lit(ORDERS), (F.col("place") / len(FILTERS)).cast("int") + 1)
    numbered = steps.select("part", order.alias("filter_order"), (F.col("place") % len(FILTERS) + 1).alias("step"), "counts.*")
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    shares = numbered.groupBy(F.col("part").alias("_part"), letter.alias("_filter")).agg(F.sum("removed").alias("shapley"))
    return numbered.join(shares, (F.col("part") == F.col("_part")) & (letter == F.col("_filter"))).drop("_part", "_filter")


def audit_document_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """How five text filters interact on the documents of each source."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return audit_orders(stored(failure_cells(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))))
