"""SimHash fingerprints of documents, and the search for fingerprints close to given ones.

All of it is DataFrame operations. The words of a text, taken in pairs, are
hashed to 128 bits; every pair votes for or against each bit, weighted by how
often it occurs, and the sign of each bit's sum is the fingerprint. Texts that share
most word pairs differ in few bits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.storage import saved

BITS = 128
#: Counters share a long, so that fewer sums are kept: four of 16 bits for every 2**15 - 1 words of a text, then two of 32.
_PART_WORDS = (1 << 15) - 1
_FOUR_COUNTERS = 0x0001000100010001
_TWO_COUNTERS = 0x0000FFFF0000FFFF
#: Documents that find their neighbour by id in one task.
NEIGHBOURS_PER_TASK = 5_000
#: Quantiles of the ids between which ranges have equal width.
_SEGMENTS = 64
#: Fingerprints that differ in so few bits count as near. Four blocks of 32 bits find them, which are rarely equal by chance.
NEAR_BITS = 3


def fingerprints(texts: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """``keys`` and the ``fingerprint``, 32 hexadecimal digits, of every text.

    Equal texts have equal fingerprints. Case and the kind and amount of white
    space don't count. Texts without words, null ones too, have the fingerprint of
    zeros. Rows with the same keys are one text, so keys must tell the texts apart.
    """
    words = F.split(F.trim(F.lower(F.coalesce(F.col(text_column), F.lit("")))), r"\s+")
    terms = (texts.select(*keys, words.alias("words")).select(*keys, "words", F.posexplode("words").alias("at", "a"))
             .select(*keys, F.floor(F.col("at") / _PART_WORDS).alias("part"), F.col("a"), F.get("words", F.col("at") + 1).alias("b")))
    terms = terms.select(*keys, "part", F.expr("if(a = '', 0L, xxhash64(a, b))").alias("h0"),
                         F.expr("if(a = '', 0L, xxhash64(b, a, 1))").alias("h1"))
    votes = [F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(_FOUR_COUNTERS))).alias(f"{h}_{i}")
             for h in ("h0", "h1") for i in range(16)]
    parts = terms.groupBy(*keys, "part").agg(F.count("*").alias("terms"), *votes)
    votes = [F.sum(F.shiftrightunsigned(f"{h}_{i}", 16 * odd).bitwiseAND(F.lit(_TWO_COUNTERS))).alias(f"{h}_{i + 16 * odd}")
             for h in ("h0", "h1") for i in range(16) for odd in (0, 1)]
    sums = parts.groupBy(*keys).agg(F.sum("terms").alias("terms"), *votes)
    return sums.select(*keys, F.lower(F.concat(*[F.lpad(F.hex(_signs(h)), 16, "0") for h in ("h0", "h1")])).alias("fingerprint"))


def _signs(h: str) -> Column:
    """The bits that more than half of the terms voted for."""
    bits = []
    for i in range(32):
        low, high = F.col(f"{h}_{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"{h}_{i}", 32)
        bits += [F.when(2 * lane > F.col("terms"), F.lit(1 << b if b < 63 else -(1 << 63))).otherwise(F.lit(0)).cast("long")
                 for lane, b in ((low, i), (high, i + 32))]
    return reduce(Column.bitwiseOR, bits)


def _halves(fingerprint: Column) -> list[Column]:
    """The two longs of a fingerprint."""
    return [F.conv(F.substring(fingerprint, start, 16), 16, -10).cast("long") for start in (1, 17)]


def differing_bits(a: Column, b: Column) -> Column:
    """The Hamming distance of two fingerprints."""
    return reduce(Column.__add__, [F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_halves(a), _halves(b), strict=True)])


def likeness(a: Column, b: Column) -> Column:
    """The cosine that two fingerprints suggest for the texts' word pairs: 1 if equal, 0 from half of the bits on."""
    return F.greatest(F.lit(0.0), F.cos(differing_bits(a, b) * 3.141592653589793 / BITS))


def within_radius(prints: DataFrame, queries: DataFrame, radius: int = 7) -> DataFrame:
    """Pairs ``query, fingerprint, distance`` of all distinct fingerprints within ``radius`` bits of a query's.

    Of ``radius + 1`` blocks of bits, at least one must be equal. So each block has a
    table of its own, and only fingerprints with an equal block are compared. Both
    inputs need a ``fingerprint`` column; nulls are ignored, and equal fingerprints
    count once, so that thousands of copies are one candidate.
    """
    width, rest = divmod(BITS, radius + 1)
    cuts = [0]
    for block in range(radius + 1):
        cuts.append(cuts[-1] + width + (block < rest))
    bits = F.concat(*[F.lpad(F.bin(half), 64, "0") for half in _halves(F.col("fingerprint"))])
    blocks = F.array(*[F.concat(F.lit(f"{i}:"), F.substring(bits, a + 1, b - a)) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))])
    table, asked = (df.where("fingerprint IS NOT NULL").select("fingerprint").distinct().select("fingerprint", F.explode(blocks).alias("block"))
                    for df in (prints, queries))
    distance = differing_bits(F.col("query"), F.col("fingerprint"))
    return (asked.withColumnRenamed("fingerprint", "query").join(table, "block")
            .withColumn("distance", distance).where(F.col("distance") <= radius)
            .select("query", "fingerprint", "distance").distinct())


def _range_of(docs: DataFrame, id_column: str) -> Column:
    """The number of an id's range, rising with the ids. About NEIGHBOURS_PER_TASK rows share a range.

    Borders are quantiles of the ids; ranges between them are of equal width. Null ids have the range -1.
    """
    ids, value = docs.where(F.col(id_column).isNotNull()), F.col(id_column)
    borders = sorted(set(ids.approxQuantile(id_column, [i / _SEGMENTS for i in range(_SEGMENTS + 1)], 0.25 / _SEGMENTS)))
    parts = ids.count() // (_SEGMENTS * NEIGHBOURS_PER_TASK) + 1

    def search(low: int, high: int) -> Column:
        if high - low > 1:
            middle = (low + high) // 2
            return F.when(value < borders[middle], search(low, middle)).otherwise(search(middle, high))
        within = F.floor((value - borders[low]) / F.lit((borders[high] - borders[low]) / parts))
        return low * parts + F.greatest(F.least(within, F.lit(parts - 1)), F.lit(0))

    return F.when(value.isNull(), -1).otherwise(search(0, len(borders) - 1) if len(borders) > 1 else 0).cast("long")


def with_next(docs: DataFrame, id_column: str, columns: list[str], output: str = "next", row: str = "row") -> DataFrame:
    """The id and ``columns`` of every row with a struct of those of the row with the next smaller id; the largest follows the smallest.

    Ids are cut into ranges, so that no task sorts them all. Only each range's last
    row looks beyond it, to the first row of the next range. Rows with equal ids follow
    each other in descending order of ``columns``, and rows without an id come last.
    A single row is followed by itself. ``row`` is a struct that tells all rows apart, equal ones too.
    """
    own = F.struct(F.col(id_column).alias("__id"), *columns)
    rows = docs.select(_range_of(docs, id_column).alias("__range"), own.alias("__own"))
    tops = rows.groupBy("__range").agg(F.max("__own").alias("__beyond"))
    downwards = Window.orderBy(F.desc("__range"))  # one number per range
    after = F.coalesce(F.lead("__range").over(downwards), F.first("__range").over(downwards))
    beyond = (tops.select("__range").withColumn("__after", after)
              .join(tops.withColumnRenamed("__range", "__after"), "__after").select("__range", "__beyond"))
    in_range = Window.partitionBy("__range").orderBy(F.desc("__own"))
    return (rows.withColumn("__number", F.row_number().over(in_range)).withColumn("__within", F.lead("__own").over(in_range))
            .join(beyond, "__range")
            .select(F.col("__own.__id").alias(id_column), *[F.col(f"__own.{c}").alias(c) for c in columns],
                    F.coalesce("__within", "__beyond").alias(output), F.struct("__range", "__number").alias(row)))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How far the fingerprint of every row of ``documents`` moves when the text's last third is replaced.

    The replacement is the beginning of the next text by descending id. Beside the
    two fingerprints stand their likeness, and the likeness to the next text's.
    For every hundredth id, ``n_near`` counts the other rows whose fingerprints differ in at most NEAR_BITS bits.
    """
    docs = (spark.read.parquet(f"{folder}/documents.parquet")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text")))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 3) as int))"), F.left(F.col("next.text"), third))
    about = ["doc_id", "row", "key", "next_id", "next_key", "n_chars", "edited_sha256"]
    both = (with_next(docs, "doc_id", ["key", "text"])
            .select("doc_id", "row", "key", F.col("next.__id").alias("next_id"), F.col("next.key").alias("next_key"),
                    F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"))
            .withColumn("edited_sha256", F.sha2("edited", 256))
            .select(*about, F.posexplode(F.array("text", "edited")).alias("version", "text")))
    prints = (fingerprints(both, [*about, "version"]).groupBy(*about)
              .agg(F.max(F.expr("if(version = 0, fingerprint, null)")).alias("fingerprint"),
                   F.max(F.expr("if(version = 1, fingerprint, null)")).alias("edited_fingerprint")))
    prints = saved(prints, "fingerprints")
    following = prints.select(F.col("doc_id").alias("i"), F.col("key").alias("k"), F.col("fingerprint").alias("next_fingerprint")).distinct()
    asked = F.col("doc_id") % 100 == 0
    copies = prints.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    near = (within_radius(prints, prints.where(asked), NEAR_BITS).join(copies, "fingerprint")
            .groupBy(F.col("query").alias("fingerprint")).agg((F.sum("copies") - 1).alias("n_near")))
    return (prints.join(following, F.col("next_id").eqNullSafe(F.col("i")) & (F.col("next_key") == F.col("k"))).join(near, "fingerprint", "left")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"), F.when(asked, F.col("n_near")).alias("n_near")))
