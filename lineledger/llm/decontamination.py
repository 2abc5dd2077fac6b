"""Benchmark passages in a corpus, found with SimHash over windows of the items' own sizes.

Everything here is built-in DataFrame functions.

1. A window that resembles an item shares word shingles with it. Each shared shingle says where in the text the
   item would begin, and a window of the item's length is laid there. Other windows have a similarity of zero.
2. Windows and items get a 64-bit SimHash of their shingles, cut into four blocks of 16 bits. Two fingerprints that differ
   in at most 15 bits differ in at most three bits of some block. The index lists every item under all such neighbours of
   its blocks, so looking up a window's own four blocks finds all items within the radius. Windows of equal content are
   looked up once.
3. What is left is compared exactly, each shingle weighing as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger.llm.tables import id_and_text, saved, sources

SHINGLE = 5
RADIUS = 15  # similarities of 0.8 lie near 9 differing bits; 2% of them lie beyond 15
BLOCKS, BLOCK_BITS = 4, 16
LEAST_WORDS = SHINGLE  # shorter items, such as "Yes", occur in texts that never saw the benchmark
BROADCAST_SHINGLES = 500_000  # 20 MB; with more, Spark joins as it finds best


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, though ``use`` reads it for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def shingle_hashes(words: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words; none for fewer words."""
    return bound(words, lambda w: F.when(F.size(w) >= width, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0))), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))
    ).otherwise(F.array().cast("array<long>")))


def simhash(hashes: Column) -> Column:
    """A 64-bit fingerprint: each bit is what most of the hashes have there."""
    def bit(all_of: Column, at: Column) -> Column:
        ones = F.aggregate(all_of, F.lit(0), lambda n, h: n + F.getbit(h, at).cast("int"))
        return F.when(2 * ones > F.size(all_of), F.call_function("shiftleft", F.lit(1).cast("long"), at)).otherwise(F.lit(0).cast("long"))

    return bound(hashes, lambda all_of: F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda out, at: out.bitwiseOR(bit(all_of, at))))


def blocks(fingerprint: Column) -> Column:
    """The four blocks of a fingerprint, each with its number."""
    return F.array(*[F.struct(F.lit(i).alias("number"), F.shiftrightunsigned(fingerprint, i * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).alias("bits"))
                     for i in range(BLOCKS)])


def neighbour_blocks(fingerprint: Column, radius: int) -> Column:
    """Every block that some fingerprint within ``radius`` must have in common: up to ``radius // 4`` bits changed."""
    changes = [sum(1 << bit for bit in chosen) for n in range(radius // BLOCKS + 1) for chosen in combinations(range(BLOCK_BITS), n)]
    return F.flatten(F.transform(blocks(fingerprint), lambda own: F.transform(
        F.lit(changes), lambda change: F.struct(own["number"].alias("number"), own["bits"].bitwiseXOR(change.cast("long")).alias("bits")))))


def weighted_similarity(left: Column, right: Column) -> Column:
    """Jaccard similarity of two bags of hashes: the sum of smaller counts over the sum of larger ones."""
    count = lambda bag, h: F.size(F.filter(bag, lambda x: x == h))
    once = (F.size(F.array_distinct(left)) == F.size(left)) & (F.size(F.array_distinct(right)) == F.size(right))
    common = F.when(once, F.size(F.array_intersect(left, right))).otherwise(
        F.aggregate(F.array_distinct(right), F.lit(0), lambda n, h: n + F.least(count(left, h), count(right, h))))
    return bound(common, lambda n: n / (F.size(left) + F.size(right) - n))


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = RADIUS,
                 id_col: str = "doc_id", text_col: str = "text", least_words: int = 1) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, distance, similarity) of every benchmark item found in a text.

    Texts are lower-cased and cut at ASCII white space; shingles have five words, or all words of a shorter item.
    Items with fewer than ``least_words`` words aren't searched. The index has 697 rows for each block of an item at a
    radius of 12 to 15, and 137 at 8 to 11.
    Of each text and item the most similar window is returned, the first among equals. Null and empty
    texts and items match nothing. Rows with the same doc_id count as one document, null ids too. Repeated items
    are one; other columns are ignored. An empty table on either side gives an empty result.
    """
    docs = id_and_text(docs, id_col, text_col)
    items = (benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") >= max(1, least_words)).distinct()
             .withColumn("length", F.size("words")).withColumn("width", F.least("length", F.lit(SHINGLE))))
    by_width = F.array().cast("array<long>")
    for width in range(1, SHINGLE + 1):
        by_width = F.when(F.col("width") == width, shingle_hashes(F.col("words"), width)).otherwise(by_width)
    items = saved(items.withColumn("shingles", by_width).withColumn("fingerprint", simhash(F.col("shingles"))).drop("words"), "items")
    marks = items.select("width", "length", F.posexplode("shingles").alias("offset", "shingle")).distinct()
    if (items.agg(F.sum(F.size("shingles"))).first()[0] or 0) <= BROADCAST_SHINGLES:
        marks = F.broadcast(marks)

    found = None
    for (width,) in sorted(items.select("width").distinct().collect()):
        each = docs.select("doc_id", F.posexplode(shingle_hashes(words_of(F.col("text")), width)).alias("at", "shingle"))
        own = each.join(marks.where(F.col("width") == width), "shingle").select(
            "doc_id", "width", "length", F.greatest(F.lit(0), F.col("at") - F.col("offset")).alias("first_word"))
        found = own if found is None else found.unionByName(own)
    if found is None:
        found = docs.select("doc_id", F.lit(0).alias("width"), F.lit(0).alias("length"), F.lit(0).alias("first_word")).where("false")
    places = saved(found.distinct().groupBy("doc_id").agg(F.collect_set(F.struct("width", "length", "first_word")).alias("places")), "places")
    places = places.withColumnRenamed("doc_id", "owner")

    windows = (docs.join(places, docs["doc_id"].eqNullSafe(places["owner"]))
               .select("doc_id", words_of(F.col("text")).alias("words"), "places")
               .select("doc_id", F.explode(F.transform("places", lambda p: F.struct(
                   p["width"].alias("width"), p["length"].alias("length"), p["first_word"].alias("first_word"),
                   F.slice("words", p["first_word"] + 1, p["length"]).alias("words")))).alias("w")).select("doc_id", "w.*"))
    hashes = F.array().cast("array<long>")
    for width in range(1, SHINGLE + 1):
        hashes = F.when(F.col("width") == width, shingle_hashes(F.col("words"), width)).otherwise(hashes)
    windows = saved(windows.withColumn("window", hashes).where("size(window) > 0").withColumn("print", simhash(F.col("window")))
                    .select("doc_id", "width", "length", "first_word", F.size("words").alias("n_words"), "window", "print"), "windows")

    prints = windows.select("length", "print").distinct().withColumn("block", F.explode(blocks(F.col("print"))))
    index = items.select("length", "fingerprint").distinct().withColumn("block", F.explode(neighbour_blocks(F.col("fingerprint"), radius)))
    near = saved(prints.join(index, ["length", "block"]).select(
        "length", "print", "fingerprint", F.bit_count(F.col("print").bitwiseXOR(F.col("fingerprint"))).alias("distance"))
        .where(F.col("distance") <= radius).distinct(), "near")
    alike = (windows.join(near, ["length", "print"]).join(items.drop("width"), ["length", "fingerprint"])
             .withColumn("similarity", weighted_similarity(F.col("window"), F.col("shingles"))).where(F.col("similarity") >= similarity))
    best = F.min_by(F.struct("first_word", "n_words", "distance", "similarity"), F.struct(-F.col("similarity"), "first_word"))
    return alike.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item of five words or more that a document holds."""
    read = spark.read.parquet
    return contaminated(read(sources(sf_dir, "documents")), read(sources(sf_dir, "benchmark")), least_words=LEAST_WORDS)
