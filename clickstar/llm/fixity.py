"""Fixity audits of web archives with Merkle trees.

Every copy of an archive hashes its own records.  Records are grouped by ranges of
offsets, ranges by larger ranges, and each group's hash covers those below it, up
to one root for a file.  Copies compare roots first and go down only where hashes
differ, so an audit of sound copies reads a few hashes for each file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from clickstar.session import stored

#: Records of an archive file, on average.
RECORDS = 500
#: Bits of an offset inside one leaf range (64 KB), and of a range inside the next larger one.
LEAF_BITS, FAN_BITS = 16, 4


def warc_record(record_id: Column, url: Column, body: Column, date: str) -> Column:
    """A WARC resource record as text; null values leave an empty address or body."""
    body = F.coalesce(body, F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(record_id.cast("string"), F.lit("none")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head, body, F.lit("\r\n\r\n"))


def archive_index(pages: DataFrame, n_files: int, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Lay out pages (page_id, url, html) as WARC records in ``n_files`` files:
    ``(file, offset, length, page_id, digest)``, with the SHA-256 of each record.

    A page's place depends on its id and address, not on its content.
    """
    record = warc_record(F.col("page_id"), F.col("url"), F.col("html"), date)
    place = F.xxhash64("page_id", "url")
    rows = pages.select("page_id", place.alias("place"), F.pmod(place, F.lit(n_files)).alias("file"), record.alias("record"))
    rows = rows.select("page_id", "place", "file", F.octet_length("record").cast("long").alias("length"), F.sha2("record", 256).alias("digest"))
    before = W.partitionBy("file").orderBy("place", "length", "digest").rowsBetween(W.unboundedPreceding, -1)
    return rows.select("file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "page_id", "digest")


def merkle_tree(index: DataFrame, levels: int) -> DataFrame:
    """Hashes of all ranges: ``(level, file, range, digest)``; level ``levels`` holds the roots."""
    def joined(digests: Column) -> Column:
        return F.sha2(F.array_join(F.transform(F.array_sort(digests), lambda d: F.concat_ws(":", d["at"].cast("string"), d["digest"])), "\n"), 256)

    # A range holds few entries: a WARC record has a head of over 100 bytes, a larger range has 16 smaller ones.
    level = index.groupBy("file", F.shiftright("offset", LEAF_BITS).alias("range")).agg(joined(F.collect_list(F.struct(F.col("offset").alias("at"), "digest"))).alias("digest"))
    tree = level = stored(level.select(F.lit(0).alias("level"), "file", "range", "digest"), "ranges")
    for n in range(1, levels + 1):
        level = level.groupBy("file", F.shiftright("range", FAN_BITS).alias("parent")).agg(joined(F.collect_list(F.struct(F.col("range").alias("at"), "digest"))).alias("digest"))
        level = level.select(F.lit(n).alias("level"), "file", F.col("parent").alias("range"), "digest")
        tree = tree.unionByName(level)
    return stored(tree, "tree")


def _different(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Keys whose digests differ, or that one side lacks."""
    both = left.select(*key, F.col("digest").alias("x")).join(right.select(*key, F.col("digest").alias("y")), key, "full")
    return both.where(~F.col("x").eqNullSafe(F.col("y"))).select(*key)


def audit(master: DataFrame, copy: DataFrame) -> DataFrame:
    """Records in which ``copy`` differs from ``master`` (both as ``archive_index`` gives them):
    ``(file, offset, page_id, length, fault)`` with the fault ``changed``, ``missing`` or ``extra``.

    A record that changes its length moves all later ones of its file, so the records of
    differing ranges are matched by page, not by offset; one that only moved is no fault.
    Of several records of a page, equal ones are matched first and the rest in file order.
    Sound or empty archives give no rows.
    """
    master, copy = stored(master, "master"), stored(copy, "copy")
    last = master.select("offset").unionByName(copy.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels = -(-max(0, last.bit_length() - LEAF_BITS) // FAN_BITS)
    trees = [merkle_tree(index, levels) for index in (master, copy)]
    suspects = _different(*[tree.where(F.col("level") == levels) for tree in trees], ["file", "range"])
    for n in range(levels - 1, -1, -1):
        suspects = suspects.withColumnRenamed("range", "parent")
        below = [
            tree.where(F.col("level") == n).withColumn("parent", F.shiftright("range", FAN_BITS)).join(suspects, ["file", "parent"], "left_semi") for tree in trees
        ]
        suspects = stored(_different(*below, ["file", "range"]), "suspects")
    sides = [
        index.withColumn("range", F.shiftright("offset", LEAF_BITS)).join(suspects, ["file", "range"], "left_semi").select(
            "file", "page_id", "digest", F.lit(name).alias("side"), F.struct("offset", "length", "digest").alias("record"))
        for name, index in (("master", master), ("copy", copy))
    ]
    nth = F.row_number().over(W.partitionBy("side", "file", "page_id", "digest").orderBy("record"))
    alone = sides[0].unionByName(sides[1]).withColumn("nth", nth).groupBy("file", "page_id", "digest", "nth").agg(
        F.count("*").alias("n_sides"), F.first("side").alias("side"), F.first("record").alias("record")).where("n_sides = 1")
    nth = F.row_number().over(W.partitionBy("side", "file", "page_id").orderBy("record"))
    pairs = alone.withColumn("nth", nth).groupBy("file", "page_id", "nth").agg(
        *[F.first(F.when(F.col("side") == name, F.col("record")), ignorenulls=True).alias(name) for name in ("master", "copy")])
    fault = F.when(F.col("copy").isNull(), "missing").when(F.col("master").isNull(), "extra").otherwise("changed")
    known = F.coalesce("master", "copy")
    return pairs.select("file", known["offset"].alias("offset"), "page_id", known["length"].alias("length"), fault.alias("fault"))
