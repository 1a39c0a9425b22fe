"""Dropping lines made from a template that many documents share.

Lines go down a tree of fixed depth: numbers become a placeholder, then the number
of words and the first words choose a leaf.  A leaf may hold several templates.  The
words that most lines of the leaf have in their place come first in each line, and
just as many of them as a template needs are the line's pattern.  A pattern found in
many documents is a template, and every line that holds its words follows it.  Those
lines leave, and the rest is searched again, because the fields of a common template
can hide the fixed words of a rare one.

A line goes when it follows a template, or when it is found in many documents itself.
The words that choose the leaf agree in any case, and a number's placeholder stands
for any number, so neither shows that a line is a template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import stored
from clickstar.sources.tables import read_table

#: Leading words that choose a leaf.
LEADING = 3
#: Documents that a template must be found in.
DOCUMENTS = 10
#: Least share of fixed words in a template, the leading ones left out.
FIXED = 0.5
#: Least number of those fixed words.
LEAST_FIXED = 2

#: Tables up to this number of rows are sent to every executor (about 100 MB); larger ones are joined by shuffling.
MOST_SENT = 2_000_000


def _sent(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= MOST_SENT else rows


def _lines(text: str) -> Column:
    """The lines of a text as (leaf, line, exact), numbered by place; null for a line without words.

    ``line`` has its numbers replaced, ``exact`` is a hash of the words as they stand.
    """
    def replaced(words: Column) -> Column:
        return F.regexp_replace(words, "[0-9]+", "0")

    def parse(line: Column) -> Column:
        words = F.array_remove(F.split(line, r"[\x20\x09-\x0D]+"), "")
        return F.get(F.transform(F.array(words), lambda w: F.when(F.size(w) > 0, F.struct(
            F.xxhash64(F.size(w), *[replaced(F.get(w, F.lit(i))) for i in range(LEADING)]).alias("leaf"),
            replaced(F.array_join(w, " ")).alias("line"), F.xxhash64(F.array_join(w, " ")).alias("exact")))), F.lit(0))

    return F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), parse)


def _is_fixed(word: Column) -> Column:
    """Whether a word holds no number."""
    return ~word.contains("0")


def _tells(line: str) -> Column:
    """Whether enough words of a line hold no number."""
    words = F.split(line, " ")
    return F.size(F.filter(words, _is_fixed)) >= FIXED * F.size(words)


def _least_fixed(n_words: Column) -> Column:
    """Fixed words that a template of so many words needs after the leading ones."""
    return F.greatest(F.lit(LEAST_FIXED), F.ceil(FIXED * (n_words - LEADING)))


def _following(counted: DataFrame, lines: DataFrame, documents: int) -> DataFrame:
    """Hashes (``id``) of those lines of ``counted`` (leaf, line, n) that follow a template."""
    words = F.split("line", " ")
    fields = F.filter(F.transform(words, lambda w, i: F.when((i >= LEADING) & _is_fixed(w), F.xxhash64("leaf", i, w))), lambda f: f.isNotNull())
    left = counted.select(F.xxhash64("line").alias("id"), "n", _least_fixed(F.size(words)).cast("int").alias("least"), fields.alias("fields"))
    left = stored(left.where(F.size("fields") >= F.col("least")), "open-lines")
    holders = lines.select(F.xxhash64("line").alias("id"), F.xxhash64("doc_id", "text_hash").alias("document"))
    found = left.select("id").where("false")
    while True:
        each = left.select("id", "n", "least", "fields", F.explode("fields").alias("field"))
        weights = stored(each.groupBy("field").agg(F.sum("n").alias("weight")).where(F.col("weight") >= documents), "weights")
        ranked = each.drop("fields").join(_sent(weights), "field").groupBy("id", "n", "least").agg(F.array_sort(F.collect_list(F.struct(-F.col("weight"), "field"))).alias("ranked"))
        pattern = F.slice(F.transform("ranked", lambda x: x["field"]), 1, F.col("least"))
        patterns = stored(ranked.where(F.size("ranked") >= F.col("least")).select("id", "n", pattern.alias("pattern")), "patterns")
        # A line in many documents is proof enough; only the documents of the others are told apart.
        shared = patterns.where(F.col("n") < documents).join(holders, "id").select("pattern", "document").distinct().groupBy("pattern").agg(F.count("*").alias("n"))
        templates = patterns.select("pattern", "n").unionByName(shared).where(F.col("n") >= documents).select("pattern", F.element_at("pattern", -1).alias("field")).distinct()
        templates = stored(templates, "templates")
        # The rarest word of a template leads to the lines that may follow it.
        follows = F.size(F.array_except("pattern", "fields")) == 0
        followers = stored(each.join(_sent(templates), "field").where(follows).select("id").distinct(), "followers")
        if followers.isEmpty():
            return found
        found = found.unionByName(followers)
        left = stored(left.join(followers, "id", "left_anti"), "open-lines")


def template_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", documents: int = DOCUMENTS) -> DataFrame:
    """``(doc_id, text_hash, places)``: the places (from 0) of lines to drop, for documents that have any."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), _lines(text).alias("lines"))
    leaves = (
        rows.select(F.explode(F.array_distinct(F.transform("lines", lambda x: x["leaf"]))).alias("leaf"))
        .where("leaf is not null").groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= documents).select("leaf")
    )
    leaves = stored(leaves, "leaves")
    lines = rows.select("doc_id", "text_hash", F.posexplode("lines").alias("place", "entry")).select("doc_id", "text_hash", "place", "entry.*").where("leaf is not null")
    lines = stored(lines.join(_sent(leaves), "leaf"), "lines")

    counted = lines.groupBy("leaf", "line", "doc_id", "text_hash").agg(F.lit(1)).groupBy("leaf", "line").agg(F.count("*").alias("n"))
    counted = stored(counted, "counted")
    following = _following(counted, lines, documents)
    recurring_lines = counted.where((F.col("n") >= documents) & _tells("line")).select(F.xxhash64("line").alias("id"))
    dropped = following.unionByName(recurring_lines).distinct()
    # Lines of little but numbers go only where the numbers recur as well.
    numbers = lines.where(~_tells("line"))
    recurring = numbers.select("exact", "doc_id", "text_hash").distinct().groupBy("exact").agg(F.count("*").alias("n")).where(F.col("n") >= documents)
    places = lines.withColumn("id", F.xxhash64("line")).join(dropped, "id", "left_semi").select("doc_id", "text_hash", "place")
    places = places.unionByName(numbers.join(recurring, "exact", "left_semi").select("doc_id", "text_hash", "place"))
    return places.groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places"))


def without_templates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", documents: int = DOCUMENTS) -> DataFrame:
    """Every row of ``docs`` as ``(doc, n_lines, n_dropped, kept)``.

    ``doc`` holds the row's own columns, whatever their names; ``kept`` is the text
    without the dropped lines.  Lines without words always stay.  A null text stays
    null and has no lines.  Rows with equal id and text count as one document.
    """
    found = template_lines(docs, doc_id, text, documents).withColumnRenamed("doc_id", "found_id")
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("hash") == F.col("text_hash")), "left")
    lines, places = F.split("text", "\n"), F.coalesce("places", F.array().cast("array<int>"))
    kept = F.when(F.col("places").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("places", i)), "\n"))
    return joined.select("doc", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
                         F.size(places).cast("long").alias("n_dropped"), kept.alias("kept"))


def drop_template_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines of recurring templates: ``doc_id, n_lines, n_dropped, text``."""
    cleaned = without_templates(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc.doc_id", "n_lines", "n_dropped", F.col("kept").alias("text"))
