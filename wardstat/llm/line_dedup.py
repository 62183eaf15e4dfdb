"""Removal of repeated multi-line passages by content-defined chunks of lines.

A hash over two lines is rolled down every text.  It chooses the boundaries of chunks:
one ends where the hashes stop following an earlier place of the corpus, and long
matches are also cut at hashes of a fixed pattern.  Boundaries thus depend on the lines
around them alone, so text inserted further up shifts none of them, and a repeated
passage of two lines or more is found wherever it stands.  A chunk is removed after its
bytes have been compared with those of the earlier place, so every line of the corpus
stays at least where it comes first.

Everything runs as built-in Spark expressions; no Python touches the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from wardstat.llm.shared import bind, packed, stored, unpacked

#: One in so many rolling hashes cuts a long match, so that copies of different extent
#: share most chunks and an often quoted text is fetched in few different pieces.
CUT = 4


def lines_of(text: Column) -> Column:
    """The text's lines; joined by line feeds they give the text."""
    return F.split(text, "\n", -1)


def pair_marks(text: Column) -> Column:
    """A hash for each line with the next one, in order; null where both are white space."""
    has_word = lambda line: line.rlike(r"\S")
    mark = lambda lines, i: bind(F.slice(lines, i, 2), lambda p: F.when(has_word(p[0]) | has_word(p[1]), F.xxhash64(p[0], p[1])))
    return bind(lines_of(text), lambda lines: F.when(F.size(lines) > 1, F.transform(F.sequence(F.lit(1), F.size(lines) - 1), lambda i: mark(lines, i))))


def chunks(docs: DataFrame) -> DataFrame:
    """Chunks whose hashes occurred before: ``doc_id``, ``line`` (the first, from 0), ``n`` lines, ``first_doc``, ``first_line``.

    Places are ordered by ``doc_id`` and line.  The earlier place may be in the same
    document.  Neighbouring chunks share a line.
    """
    marks = stored(docs.select("doc_id", F.posexplode(pair_marks(F.col("text"))).alias("line", "mark")).where("mark is not null"))
    first = marks.groupBy("mark").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    known = marks.join(first.select("mark", F.col("first.doc_id").alias("first_doc"), F.col("first.line").alias("first_line")), "mark") \
        .where("doc_id <> first_doc or line > first_line + 1").withColumn("shift", F.col("line") - F.col("first_line"))
    match = Window.partitionBy("doc_id", "first_doc", "shift").orderBy("line")
    cuts = F.count_if(F.pmod("mark", F.lit(CUT)) == 0).over(match.rowsBetween(Window.unboundedPreceding, -1))
    return known.withColumn("run", F.col("line") - F.row_number().over(match)).withColumn("cuts", cuts) \
        .groupBy("doc_id", "first_doc", "shift", "run", "cuts").agg(F.min("line").alias("line"), (F.count("*") + 1).cast("int").alias("n")) \
        .select("doc_id", "line", "n", "first_doc", (F.col("line") - F.col("shift")).alias("first_line"))


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """The chunks that are equal to their earlier place byte for byte: ``doc_id``, ``line``, ``n``."""
    suspects = stored(chunks(docs))
    firsts = suspects.select("first_doc", "first_line", "n").distinct()
    wanted = suspects.select("doc_id", "line", "n", "first_doc", "first_line", F.lit(False).alias("is_first")) \
        .union(firsts.select("first_doc", "first_line", "n", "first_doc", "first_line", F.lit(True))) \
        .groupBy("doc_id").agg(F.collect_list(F.struct("line", "n", "first_doc", "first_line", "is_first")).alias("wanted"))
    part = lambda lines, w: F.array_join(F.slice(lines, w["line"] + 1, w["n"]), "\n")
    texts = stored(docs.join(wanted, "doc_id").select("doc_id", F.explode(bind(F.struct(lines_of(F.col("text")).alias("lines"), "wanted"), lambda d: F.transform(
        d["wanted"], lambda w: F.struct(w.alias("w"), part(d["lines"], w).alias("bytes"))))).alias("s")).select("doc_id", "s.w.*", "s.bytes"))
    earlier = texts.where("is_first").select("first_doc", "first_line", "n", F.col("bytes").alias("first_bytes"))
    return texts.where("not is_first").join(earlier, ["first_doc", "first_line", "n"]).where("bytes = first_bytes").select("doc_id", "line", "n")


def without(text: Column, out: Column) -> Column:
    """What is left of a text without the lines numbered in ``out`` (ascending): ``text`` and ``lines_removed``.

    White space that is left alone before, between or after removed lines goes with them.
    """
    def cut(lines: Column, ends: Column) -> Column:
        stretch = lambda end, k: bind(F.when(k == 0, -1).otherwise(F.get(ends, k - 1)), lambda last: F.slice(lines, last + 2, end - last - 1))
        kept = F.flatten(F.filter(F.transform(ends, stretch), lambda s: F.exists(s, lambda line: line.rlike(r"\S"))))
        return bind(kept, lambda k: F.struct(F.array_join(k, "\n").alias("text"), (F.size(lines) - F.size(k)).alias("lines_removed")))

    return bind(lines_of(text), lambda lines: bind(F.array_append(out, F.size(lines)), lambda ends: cut(lines, ends)))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated multi-line passages removed from ``text``, and ``lines_removed`` (int).

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are kept as they
    are, except that one named ``lines_removed`` is replaced.  Null texts stay null
    and texts without repeated passages stay as they are, byte for byte; a text that
    only repeats others becomes empty.
    """
    kept = [c for c in docs.columns if c != "lines_removed"]
    lines = F.flatten(F.collect_list(F.sequence("line", F.col("line") + F.col("n") - 1)))
    out = repeated_chunks(docs.select("doc_id", "text")).groupBy("doc_id").agg(F.sort_array(F.array_distinct(lines)).alias("out"))
    return packed(docs).join(out, "doc_id", "left") \
        .withColumn("left", F.when(F.col("out").isNotNull(), without(F.col("text"), F.col("out")))) \
        .withColumn("text", F.when(F.col("out").isNull(), F.col("text")).otherwise(F.col("left.text"))) \
        .select(*unpacked(kept).values(), F.coalesce("left.lines_removed", F.lit(0)).alias("lines_removed"))
