"""Line dedup: an exact set-similarity join of all lines, which removes every line that resembles an earlier one.

A line's tokens are its runs of five words. Two lines match when their token sets have a Jaccard similarity of
at least 0.8. Most lines share too few tokens with others to match any and drop out first. The others order their
tokens by rarity; lines that match have a token in common among the rarest ones of each, at places that leave room for
enough others. Only such pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import bind
from riskframe.llm.bloom import possible_hits
from riskframe.llm.columns import stored, words

SHINGLE = 5
PERCENT = 80
#: Tokens that each line offers beyond the least number; the more, the fewer lines stay by chance.
SPARE = 2


def _least(n: Column) -> Column:
    """Least overlap of a set of n tokens with any set that it matches."""
    return F.ceil(n * PERCENT / 100).cast("int")


def _offered(n: Column) -> Column:
    """How many of its n tokens, in order of their hashes, a line offers."""
    return F.least(n, n - _least(n) + 1 + SPARE)


def _common(n: Column) -> Column:
    """How many of their offered tokens two matching lines share at least."""
    return _offered(n) - n + _least(n)


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per line of the documents with a key."""
    return docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("doc"), F.posexplode(F.split(F.col(text), "\n")).alias("line", "value"))


def _sets(lines: DataFrame) -> DataFrame:
    """The different ``tokens`` of every line with words, in order, their number ``n`` and two hashes, ``set`` and ``twin``, of them all.

    Each step is a projection of its own, so that no array is computed twice.
    """
    hashed = lines.select("doc", "line", F.transform(words(F.col("value")), lambda w: F.xxhash64(w)).alias("words"))
    size = F.size("words")
    runs = F.transform(F.sequence(F.lit(0), size - SHINGLE), lambda i: F.xxhash64(
        *[F.get(F.col("words"), i + k) for k in range(SHINGLE)]))
    tokens = hashed.where(size > 0).select(
        "doc", "line", F.when(size >= SHINGLE, runs).otherwise(F.array(F.xxhash64("words"))).alias("tokens"))
    return tokens.select("doc", "line", F.sort_array(F.array_distinct("tokens")).alias("tokens")).select(
        "doc", "line", "tokens", F.size("tokens").alias("n"), F.xxhash64("tokens").alias("set"),
        F.xxhash64(F.lit(1), "tokens").alias("twin"))


def _likely(heads: DataFrame) -> DataFrame:
    """The ``set`` of all lines that offer enough tokens which lines with other sets offer too.

    Copies of a line count together, so some sets with fewer such tokens stay.
    """
    offers = heads.select("set", "n", F.explode("offered").alias("key"))
    shared = offers.groupBy("key").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low < high").select("key")
    found = offers.join(shared, "key", "left_semi").groupBy("set", "n").count()
    return found.where(F.col("count") >= _common(F.col("n"))).select("set")


def _lookups(spark: SparkSession, sets: DataFrame, some: DataFrame) -> DataFrame:
    """The tokens by which each line (``at``) finds all lines that it matches: the rarest ones that it shares.

    ``rank`` is the token's place, from 1, among the ``found`` ones that other lines hold too, in order of rarity; the other
    tokens of the line come before them. ``first`` is the earliest line with the token, and ``main`` the one with most
    ``copies``.
    """
    tokens = sets.select("set", "n", F.explode("tokens").alias("key"))
    shared = tokens.groupBy("key").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    line = Window.partitionBy("set")
    # A repeated row of a document shares all n tokens with its copy, each found more than once.
    ranked = tokens.join(shared, "key").select(
        "set", "n", "key", F.least("n", F.count(F.lit(1)).over(line)).cast("int").alias("found"),
        F.dense_rank().over(line.orderBy("df", "key")).alias("rank"))
    rare = stored(spark, ranked.where(F.col("found") - F.col("rank") + 1 >= _least(F.col("n"))).join(
        some, "set").select("key", F.struct("doc", "line").alias("at"), "n", "found", "rank", "copies"), "line-rare")
    known = rare.groupBy("key").agg(F.min("at").alias("first"), F.min_by("at", F.struct(-F.col("copies"), "at")).alias("main"))
    return stored(spark, rare.drop("copies").join(known, "key"), "line-lookups")


def _can_match(a: list[str], b: list[str]) -> Column:
    """Length and position filter for two sets with a common token, each given by its columns n, found and rank.

    If it is their first common token in order of rarity, they share it and at most as many as either has left after it.
    Every matching pair passes at its first common token, so it may fail at the others.
    """
    (n, found, rank), (m, held, place) = [[F.col(c) for c in columns] for columns in (a, b)]
    most = 1 + F.least(found - rank, held - place)
    return most * (100 + PERCENT) >= (n + m) * PERCENT


def _matches(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of candidate pairs (earlier, at), the later lines whose sets really match."""
    a = sets.select(F.struct("doc", "line").alias("earlier"), F.col("tokens").alias("a"))
    b = sets.select(F.struct("doc", "line").alias("at"), F.col("tokens").alias("b"))
    both = F.size(F.array_intersect("a", "b"))
    return pairs.join(a, "earlier").join(b, "at").where(
        both * (100 + PERCENT) >= (F.size("a") + F.size("b")) * PERCENT).select("at").distinct()


def repeated_lines(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Places (``doc``, ``line`` from 0) of all lines that match an earlier line, by key and position."""
    lines = _lines(docs, key, text)
    heads = stored(spark, _sets(lines).select(
        "doc", "line", "n", "set", "twin", F.slice("tokens", F.lit(1), _offered(F.col("n"))).alias("offered")), "line-heads")

    # Of lines with equal sets, the first one is compared with others.
    equal = stored(spark, heads.groupBy("set", "twin").agg(
        F.min(F.struct("doc", "line")).alias("at"), F.count(F.lit(1)).alias("copies")), "line-equal")
    later = heads.select("doc", "line", "set", "twin").join(equal.where("copies > 1"), ["set", "twin"]).where(
        F.struct("doc", "line") > F.col("at")).select("doc", "line")
    some = stored(spark, equal.join(_likely(heads), "set").select(
        "set", "at.doc", "at.line", "copies", F.xxhash64("at.doc", "at.line").alias("id")), "line-some")
    near_some = possible_hits(lines.withColumn("id", F.xxhash64("doc", "line")), "id", some, "id")
    sets = stored(spark, _sets(near_some.join(some.select("doc", "line").distinct(), ["doc", "line"])), "line-sets")
    lookups = _lookups(spark, sets, some)

    # Most lines match the one with most copies or the earliest one; only the others meet all earlier ones.
    near = lookups.select("at", F.explode(F.array("main", "first")).alias("earlier")).where("earlier < at").groupBy(
        "at", "earlier").count()
    likely = near.groupBy("at").agg(F.max_by("earlier", F.struct("count", "earlier")).alias("earlier"))
    quick = stored(spark, _matches(likely, sets), "line-quick")
    other = lookups.join(quick, "at", "left_anti").select("key", "at", "n", "found", "rank")
    all_earlier = lookups.select("key", F.col("at").alias("earlier"), F.col("n").alias("m"), F.col("found").alias("held"),
                                 F.col("rank").alias("place"))
    slow = other.join(all_earlier, "key").where((F.col("earlier") < F.col("at")) & _can_match(
        ["n", "found", "rank"], ["m", "held", "place"])).select("earlier", "at").distinct()
    return quick.union(_matches(slow, sets)).select("at.doc", "at.line").union(later)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every line that matches an earlier line of the corpus, whether or not that one stays.

    Adds ``n_lines`` and ``n_removed_lines``. Documents are ordered by ``key``, an integer. Lines without words stay,
    and so do all documents: one of which nothing is left has an empty text. Lines of fewer than five words match equal
    word sequences only. A null text stays null and has no lines.
    Repeated rows of a key count as one document, and a row without a key stays as it is.
    """
    gone = repeated_lines(spark, docs, key, text).groupBy(F.col("doc").alias("__doc")).agg(
        F.collect_set("line").alias("__gone"))

    def rebuilt(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce("__gone", F.array().cast("array<int>")))
        return bind(left, lambda at: F.struct(
            F.array_join(F.transform(at, lambda i: F.get(lines, i)), "\n").alias("text"),
            F.size(lines).alias("n"), F.size(at).alias("left")))

    lines = F.when(F.col(text).isNotNull() & F.col(key).isNotNull(), bind(F.split(text, "\n"), rebuilt))
    return docs.join(gone, F.col(key) == F.col("__doc"), "left").withColumn("__new", lines).withColumns({
        text: F.when(F.col(key).isNull(), F.col(text)).otherwise(F.col("__new.text")), "n_lines": F.coalesce("__new.n", F.lit(0)),
        "n_removed_lines": F.coalesce(F.col("__new.n") - F.col("__new.left"), F.lit(0)),
    }).drop("__doc", "__gone", "__new")
