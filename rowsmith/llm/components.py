"""Links between items that share a key, and connected components, too many for one machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.llm.stored import stored

# Documents of a key that lead in one turn, at most.
WIDEST = 512
# Keys with more documents than this are split after the first turn, if they can be.
CROWDED = 64


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with over any number of steps.

    ``links`` has the columns ``a`` and ``b``. Links are rewritten in turns until
    each component is a star round its smallest node: first every larger
    neighbour of a node is linked to the node's smallest neighbour, then every
    smaller one. A node's neighbours are never gathered; only their minimum is.
    Roots themselves are not listed.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("l"))
        links = stored(smaller.select("l.a", F.col("l.least").alias("b")).where("a != b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _with_several_classes(keys: DataFrame) -> DataFrame:
    """The rows of ``keys`` whose key holds more than one ``root``, with the most frequent one as ``largest`` and the number of rows as ``members``."""
    sizes = keys.groupBy("band", "key", "root").agg(F.count("*").alias("n"))
    largest = F.max_by("root", F.struct("n", "root")).alias("largest")
    several = sizes.groupBy("band", "key").agg(largest, F.sum("n").alias("members"), F.count("*").alias("classes"))
    return stored(keys.join(several.where("classes > 1").drop("classes"), ["band", "key"]))


def _split_crowded(keys: DataFrame, parts_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``keys`` with each crowded key replaced by one for every part that its documents share."""
    crowded = F.col("members") > CROWDED
    if keys.where(crowded).isEmpty():
        return keys
    parts = stored(parts_of(stored(keys.where(crowded).select("doc").distinct())))
    split = keys.where(crowded).join(parts, "doc").select("band", F.xxhash64("key", "part").alias("key"), "doc", "root")
    return _with_several_classes(keys.where(~crowded).select("band", "key", "doc", "root").union(split))


def links_by_key(
    keys: DataFrame, similar: Callable[[DataFrame], DataFrame], parts_of: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame | None:
    """Similar pairs that link all ``doc`` which similar pairs under a ``key`` of the same ``band`` can link; None without a shared key.

    In every turn a few documents of each key, then more, lead: they are compared
    with all others there that are not yet linked with them over any number of
    steps, and leave the key. ``similar`` returns the similar ones among pairs of
    ``doc`` and ``leader``. The largest class of a key never has to lead, as the
    others are compared with it. So a large group of like documents costs about
    one comparison for each, and no link between two classes is passed over.

    Many unlike documents under one key would still all be compared with each
    other. ``parts_of`` avoids that: for a table of ``doc`` it returns rows of
    ``doc`` and ``part``, a number, such that similar documents have a part in
    common. After the first turn, the documents of a crowded key meet only under
    the parts that they share.
    """
    keys, roots, links, width = _with_several_classes(keys.select("band", "key", "doc", F.col("doc").alias("root"))), None, None, 1
    while not keys.isEmpty():
        order = F.row_number().over(Window.partitionBy("band", "key").orderBy("doc"))
        first = keys.where("root != largest").withColumn("turn", order).where(F.col("turn") <= width)
        first = stored(first.select("band", "key", F.col("doc").alias("leader"), F.col("root").alias("other")))
        leading = first.select("band", "key", F.col("leader").alias("doc"), F.lit(True).alias("leads"))
        keys = keys.drop("largest", "members").join(leading, ["band", "key", "doc"], "left")
        pairs = keys.join(first, ["band", "key"]).where("root != other and (leads is null or doc > leader)")
        found = stored(similar(pairs.select("doc", "leader").distinct()))
        links = found if links is None else links.union(found)
        joined = found.select(F.col("doc").alias("a"), F.col("leader").alias("b"))
        roots = components(joined if roots is None else joined.union(roots.select("node", "root")))
        rest = keys.where("leads is null").select("band", "key", "doc").join(roots, F.col("doc") == F.col("node"), "left")
        keys = _with_several_classes(rest.select("band", "key", "doc", F.coalesce("root", "doc").alias("root")))
        if width == 1 and parts_of is not None:
            keys = _split_crowded(keys, parts_of)
        width = min(8 * width, WIDEST)
    return None if links is None else links.select(F.greatest("doc", "leader").alias("doc"), F.least("doc", "leader").alias("leader"))
