"""Document fingerprints from chains of content words that follow common words.

Common words occur throughout running text but hardly in menus, tables or ads.
Each of them anchors a signature: the two content words that follow, with common
words skipped. A fingerprint is the set of a text's signatures, and two texts are
as alike as their sets' Jaccard similarity. A text without any chain has its
whole content as its only signature, so that it is like itself alone.

Everything is a column expression; only ``with_next`` and ``similar_fingerprints``
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish.
ANCHORS = """
    a an and are as at be by for from have in is it not of on or that the this to was were with
    als auf das dem den der des die ein eine für ist mit nicht sich und von zu
    au aux dans des du elle est et la le les par pas pour que qui sur un une
    con de del el en es las los no para por se su una y
""".split()


def signatures(text: Column, chain: int = 2) -> Column:
    """The sorted distinct 32-bit hashes of a text's chains of ``chain`` content words. Missing text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    common = "|".join(sorted(set(ANCHORS), key=len, reverse=True))
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    marked = F.regexp_replace(words, f"(?: (?:{common})(?= ))++", " |")  # possessive: long runs need no stack
    chains = F.regexp_extract_all(marked, F.lit(r"\| (?=([^ |]+" + r"(?: \|)? [^ |]+" * (chain - 1) + "))"), F.lit(1))
    found = F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hash(c))))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.hash(F.lit("whole"), text)))


def as_text(found: Column) -> Column:
    """A fingerprint as text: its signatures in hexadecimal, in order."""
    return F.array_join(F.transform(found, lambda h: F.lower(F.hex(h.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints, 0 to 1."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def similar_fingerprints(prints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs (a, b, likeness) of different fingerprints that are alike to ``threshold`` or more.

    ``prints`` has columns ``id`` and ``signatures``. Equal fingerprints are
    compared once, under their smallest id. Two sets can only be that alike if
    their sizes are close and they share one of their first signatures in a
    common order, so sets meet by size class and by those signatures alone.
    """
    import math

    sets = prints.groupBy("signatures").agg(F.min("id").alias("id")).withColumn("n", F.size("signatures"))
    step = -math.log(threshold) or 1.0
    size_class = F.floor(F.log("n") / step)
    first = F.slice("signatures", 1, (F.col("n") - F.ceil(F.col("n") * threshold) + 1).cast("int"))
    keyed = sets.withColumn("signature", F.explode(first))
    left = keyed.select(F.col("id").alias("a"), F.col("signatures").alias("sa"), F.col("n").alias("na"), "signature",
                        F.explode(F.array(size_class, size_class + 1)).alias("size_class"))
    right = keyed.select(F.col("id").alias("b"), F.col("signatures").alias("sb"), F.col("n").alias("nb"), "signature", size_class.alias("size_class"))
    shorter = (F.col("na") < F.col("nb")) | ((F.col("na") == F.col("nb")) & (F.col("a") < F.col("b")))
    return left.join(right, ["signature", "size_class"]).where(shorter & (F.col("na") >= threshold * F.col("nb"))) \
        .withColumn("likeness", likeness(F.col("sa"), F.col("sb"))).where(F.col("likeness") >= threshold) \
        .select("a", "b", "likeness").distinct()


def with_next(docs: DataFrame, id_col: str, value: Column, name: str) -> DataFrame:
    """Add ``value`` of the next document in descending order of id; the last one's next is the first.

    Ids are split into ranges by quantiles and each range is ordered by itself.
    The largest document of a range is also handed to the range above, where it
    comes last: no task orders the whole table. Rows without an id follow the
    smallest id, and repeated ids are ordered by their value.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / ranges for i in range(1, ranges)]
    quantiles, top = docs.agg(F.percentile_approx(id_col, cuts, 10 * ranges), F.max(id_col)).first()
    bounds = sorted({*(quantiles or []), *([top] if top is not None else [])}) or [0]
    literal = F.lit(bounds)
    own = F.coalesce(F.size(F.filter(literal, lambda b: b < F.col(id_col))), F.lit(0))
    own = F.when(F.col(id_col).isNull(), 0).otherwise(own)
    guest = F.coalesce(F.array_contains(literal, F.col(id_col)), F.lit(False))
    places = F.when(guest, F.array(F.struct(own.alias("range"), F.lit(0).alias("guest")),
                                   F.struct(((own + 1) % len(bounds)).alias("range"), F.lit(1).alias("guest")))) \
        .otherwise(F.array(F.struct(own.alias("range"), F.lit(0).alias("guest"))))
    placed = docs.withColumn("__value", value).withColumn("__place", F.explode(places))
    order = Window.partitionBy("__place.range").orderBy("__place.guest", F.col(id_col).desc(), "__value")
    return placed.withColumn(name, F.lead("__value").over(order)).where("__place.guest = 0").drop("__value", "__place")


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edited copy: doc_id, text, edited, signatures, edited_signatures, near_edited, near_next.

    In the edited copy the last third of the characters is replaced by as many
    from the start of the next document in descending order of id. ``near_edited``
    and ``near_next`` are the likeness to that copy and to the next document.
    A missing text counts as empty, and an only document is its own next.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .withColumn("signatures", signatures(F.col("text")))
    paired = with_next(rows, "doc_id", F.struct("text", "signatures"), "next")
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next.text", F.lit(1), third))
    return paired.withColumn("edited", edited).withColumn("edited_signatures", signatures(F.col("edited"))) \
        .select("doc_id", "text", "edited", "signatures", "edited_signatures",
                likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
                likeness(F.col("signatures"), F.col("next.signatures")).alias("near_next"))
