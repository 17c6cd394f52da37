"""Removal of repeated passages of lines.

A passage of two or more lines occurs again exactly where each pair of
neighbouring lines in it does.  So the pairs of all texts are compared, and every
line goes that belongs to a pair seen earlier in the corpus.  What surrounds a
passage makes no difference.

Everything is expressed with DataFrame functions.  Pairs are equal when their
SHA-256 digests are, so the texts themselves are never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketflow.llm.tables import read_table, text_of

_SPACES = " \t\x0b\x0c\r"
#: Columns that this module adds while it works.
_OWN = ("_row", "_lines", "_repeated", "_starts", "_ends", "_rest")


def _lines(text: str) -> Column:
    return F.split(text_of(text), "\n", -1)


def line_pairs(docs: DataFrame) -> DataFrame:
    """``_id``, ``_row``, the place ``_at`` and the digest ``_pair`` of every two neighbouring lines of ``_text``."""
    n = F.size("_lines") - 1
    digests = F.zip_with(F.slice("_lines", 1, n), F.slice("_lines", 2, n), lambda a, b: F.when(
        F.trim(F.concat(a, b), F.lit(_SPACES)) != "", F.unhex(F.sha2(F.concat(a, F.lit("\n"), b), 256))))
    return docs.where(F.contains("_text", F.lit("\n"))).select("_id", "_row", _lines("_text").alias("_lines")).select(
        "_id", "_row", F.posexplode(digests).alias("_at", "_pair")).where("_pair IS NOT NULL")


def drop_repeated_chunks(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every line of a passage of two or more lines that also occurs earlier in the corpus.

    Earlier means in a row with a smaller id, or further up in the same text.
    The result has the columns of ``docs``, with the remaining lines as the text,
    and ``n_removed``, the number of lines taken out.

    Texts without a line break stay as they are, as do missing and empty ones, and
    blank lines that follow each other: they part paragraphs and are no passage.
    A missing id counts as smallest.  An empty table gives an empty result.
    Rows that repeat both id and text count as one document and are treated alike.
    A column of ``docs`` named ``n_removed`` is an error.
    """
    if clash := {"n_removed", *_OWN} & set(docs.columns):
        raise ValueError(f"column names taken by the result: {sorted(clash)}")
    keyed = docs.withColumn("_row", F.xxhash64(F.col(doc_id), F.col(text)))
    pairs = line_pairs(keyed.select(F.col(doc_id).alias("_id"), "_row", F.col(text).alias("_text")))
    place = F.struct("_id", "_row", "_at")
    # Rows that repeat id and text have equal places, so they do not count as repeats of each other.
    first = pairs.groupBy("_pair").agg(F.min(place).alias("_first"), F.max(place).alias("_last")).where(
        ~F.col("_first").eqNullSafe(F.col("_last"))).select("_pair", "_first")
    later = pairs.join(first, "_pair").where(~place.eqNullSafe(F.col("_first")))
    taken = later.groupBy("_row").agg(F.sort_array(F.collect_set("_at")).alias("_repeated"))
    return _without(keyed.join(taken, "_row", "left"), docs.columns, text)


def _without(marked: DataFrame, columns: list[str], text: str) -> DataFrame:
    """Take the pairs of lines that start at the places in ``_repeated`` out of the texts."""
    found = F.col("_repeated").isNotNull()
    # Runs of overlapping pairs, as the first line of each and the line after it.
    starts = F.filter("_repeated", lambda x, i: (i == 0) | (F.get("_repeated", i - 1) < x - 1))
    ends = F.transform(F.filter("_repeated", lambda x, i: (i == F.size("_repeated") - 1) | (F.get("_repeated", i + 1) > x + 1)),
                       lambda x: x + 2)
    runs = marked.withColumns({"_lines": F.when(found, _lines(text)), "_starts": starts, "_ends": ends})
    # What stays lies before, between and after the runs.
    begin = lambda k: F.when(k == 0, 0).otherwise(F.get("_ends", k - 1))
    stop = lambda k: F.coalesce(F.get("_starts", k), F.size("_lines"))
    rest = F.when(found, F.flatten(F.transform(F.sequence(F.lit(0), F.size("_starts")), lambda k: F.slice(
        "_lines", begin(k) + 1, stop(k) - begin(k)))))
    both = F.struct(F.when(found, F.array_join("_rest", "\n")).otherwise(F.col(text)).alias(text),
                    F.when(found, F.size("_lines") - F.size("_rest")).otherwise(0).alias("n_removed"))
    others = [F.col(c) for c in columns if c != text]
    # A generator keeps Spark from copying the whole expression into filters on the result.
    return runs.withColumn("_rest", rest).select(*others, F.inline_outer(F.array(both))).select(*columns, "n_removed")


def dedupe_corpus_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and how many lines that took."""
    return drop_repeated_chunks(read_table(spark, source_dir, "documents"))
