"""Drop boilerplate lines by their frequency within a site.

Pages are grouped by host. A line's share is the number of the host's distinct
texts that contain it, divided by the host's number of distinct texts; lines above
the ratio are template text of that site and leave its pages. Near copies of one
document share most of their lines too, and these are content: texts made up
mostly of frequent lines don't count as evidence against a line, and no page loses
most of its words. Only line hashes, word counts and line counts are shuffled. What
remains per host is a short list, since at most (lines per page / ratio) lines of
a host can exceed the ratio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.session import Stages

NO_HOST = ""


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _words(line: Column) -> Column:
    return F.regexp_count(line, F.lit(r"\S+"))


def _hashed(lines: Column) -> Column:
    """Hash and word count of each line that isn't blank."""
    return F.filter(F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("line"), _words(line).alias("words"))),
                    lambda x: x["words"] > 0)


def _mostly(lines: Column, drop: Column, most: float) -> Column:
    """Whether the hashed lines that are in ``drop`` hold more than the share ``most`` of the words."""
    # as the element of an array, the lines are computed once and not again for each line
    return F.transform(F.array(F.struct(lines.alias("all"), drop.alias("drop"))), lambda page: F.aggregate(
        page["all"], F.lit(0.0), lambda lead, x: lead + x["words"] * (
            F.array_contains(page["drop"], x["line"]).cast("int") - most)) > 1e-6)[0]


def _frequent(texts: DataFrame, totals: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    counts = texts.select("host", F.explode(F.array_distinct(F.col("lines")["line"])).alias("line")) \
        .groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages)
    return counts.join(totals, "host").where(F.col("n") > ratio * F.col("pages")) \
        .groupBy("host").agg(F.collect_set("line").alias("drop"))


def site_boilerplate(stages: Stages, pages: DataFrame, host: Column, text: Column, ratio: float, min_pages: int,
                     most: float) -> DataFrame:
    """(host, frequent, drop): per host the hashes of its frequent lines and of those that are boilerplate.

    Frequent lines are on more than ``ratio`` of the distinct texts and on ``min_pages`` at least. For boilerplate,
    texts count only if frequent lines hold at most the share ``most`` of their words.
    """
    texts = stages.write(pages.select(F.coalesce(host, F.lit(NO_HOST)).alias("host"), _hashed(_lines(text)).alias("lines")).distinct())
    totals = stages.write(texts.groupBy("host").agg(F.count(F.lit(1)).alias("pages")))
    frequent = stages.write(_frequent(texts, totals, ratio, min_pages))
    unlike = texts.join(frequent, "host") \
        .where(~_mostly(F.col("lines"), F.array_intersect(F.col("lines")["line"], "drop"), most))
    drops = stages.write(frequent.withColumnRenamed("drop", "frequent").join(_frequent(unlike, totals, ratio, min_pages), "host", "left")
                         .select("host", "frequent", F.coalesce("drop", F.array().cast("array<bigint>")).alias("drop")))
    stages.drop(texts, totals, frequent)
    return drops


def drop_boilerplate_lines(pages: DataFrame, host: Column, text_col: str = "text", ratio: float = 0.01,
                           min_pages: int = 3, most: float = 0.5) -> DataFrame:
    """The pages with boilerplate lines removed from ``text_col``, plus ``dropped_lines`` and ``kept_whole``; other columns stay.

    A line is boilerplate on more than ``ratio`` of its host's pages; the least
    number of pages only keeps a chance repetition on a small host from counting.
    Lines end at a line feed. Blank lines are never boilerplate. Pages without
    a host form one group. A missing text stays missing. A page that would lose
    more than the share ``most`` of its words stays whole, as it is either a near
    copy of others or nothing but template; ``kept_whole`` marks it, and with
    ``most`` = 1 there are none. Repeated texts of a host count once. Existing
    columns of the two new names are replaced. An empty table gives an empty result.
    """
    drops = site_boilerplate(Stages(pages.sparkSession, "boilerplate"), pages, host, F.col(text_col), ratio, min_pages, most)
    key = "__host"
    lines = _lines(F.col(text_col))
    columns = [c for c in pages.columns if c not in ("dropped_lines", "kept_whole")]
    joined = pages.withColumn(key, F.coalesce(host, F.lit(NO_HOST))) \
        .join(drops.select(F.col("host").alias(key), F.col("frequent").alias("__frequent"), F.col("drop").alias("__drop")), key, "left")
    # hash sets find the few lines of a page that are frequent; only pages with such lines are searched further
    found = F.array_intersect(F.transform(lines, lambda line: F.xxhash64(line)), F.col("__frequent"))
    split = F.transform(F.array(F.struct(lines.alias("lines"), found.alias("found"), F.array_intersect(found, "__drop").alias("drop"))),
                        lambda page: F.when(F.size(page["found"]) > 0, F.struct(
                            _mostly(_hashed(page["lines"]), page["found"], most).alias("alike"),
                            F.when((F.size(page["drop"]) > 0) & ~_mostly(_hashed(page["lines"]), page["drop"], most), F.filter(
                                page["lines"], lambda line: ~F.array_contains(page["drop"], F.xxhash64(line)))).alias("lines"))))[0]
    clean = joined.withColumn("__split", F.when(F.col("__frequent").isNotNull(), split))
    kept = F.col("__split.lines")
    return clean.select(
        *[F.coalesce(F.array_join(kept, "\n"), F.col(c)).alias(c) if c == text_col else F.col(f"`{c}`") for c in columns],
        F.when(kept.isNull(), 0).otherwise(F.size(lines) - F.size(kept)).alias("dropped_lines"),
        F.coalesce(kept.isNull() & F.col("__split.alike"), F.lit(False)).alias("kept_whole"))
