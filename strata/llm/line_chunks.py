"""Remove passages of several lines that documents share.

A rolling hash over the hashes of neighbouring lines marks boundaries: places
where it is smaller than at the place before or after.  They depend only on
the lines around them, so a passage has the same boundaries wherever it stands
and whatever comes before it.  Boundaries that occur once in all documents need
no further look.  Around the others, chunks of three lines are compared byte by
byte, and each chunk that occurred before, in a document with a smaller id or
further up, is removed.  The first occurrence of every line therefore stays.

Lines without a letter or digit, such as closing braces, do not count as lines
of a chunk, and chunks that say very little are left alone.  So unrelated
source files or lists keep the short lines that they happen to share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.sources.given import read_table

CHUNK_LINES = 3
LEAST_LETTERS = 30  # letters and digits in a chunk


def _lines(text: Column | str) -> Column:
    return F.split(text, "\n", -1)


def _full_lines(text: Column | str) -> Column:
    """The numbers, from 0, of the lines that count, with each line's hash."""
    line = F.transform(_lines(text), lambda x, i: F.struct(i.alias("at"), F.when(x.rlike(r"[\p{L}\p{N}]"), F.xxhash64(x)).alias("hash")))
    return F.filter(line, lambda x: x["hash"].isNotNull())


def boundaries(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, at, rolling`` of every boundary; ``at`` counts the lines that count, from 0."""
    full = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.transform(_full_lines("text"), lambda x: x["hash"]).alias("hashes"))
    following = F.slice("hashes", F.lit(2), F.greatest(F.size("hashes") - 1, F.lit(0)))
    rolling = F.zip_with(F.slice("hashes", F.lit(1), F.size(following)), following, lambda a, b: F.xxhash64(a, b))

    def is_boundary(place: Column, all_places: Column) -> Column:
        before, after = F.get(all_places, place["at"] - 1), F.get(all_places, place["at"] + 1)
        return F.coalesce(place["rolling"] <= before, F.lit(False)) | F.coalesce(place["rolling"] <= after, F.lit(False))

    # Of two neighbouring places at least one is a boundary, so three shared lines always share one.
    # The outer transform computes the rolling hashes once, not once a use.
    found = F.transform(
        F.array(rolling),
        lambda r: F.filter(F.transform(r, lambda x, i: F.struct(i.alias("at"), x.alias("rolling"))), lambda p: is_boundary(p, r)),
    )
    return full.select("doc_id", "text_hash", F.explode_outer(F.get(found, F.lit(0))).alias("b")).select("doc_id", "text_hash", "b.*").where("at IS NOT NULL")


def shared_chunks(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, start, end, chunk``: the chunks around boundaries that occur more than once."""
    found = boundaries(documents)
    repeated = found.groupBy("rolling").agg(F.count("*").alias("n")).where("n > 1").select("rolling")
    places = found.join(repeated, "rolling").groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("places"))
    places = places.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "places")
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    texts = texts.join(places, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    # A boundary lies between two lines; the third is the one before or after them.
    starts = F.array_distinct(F.flatten(F.transform("places", lambda at: F.array(at - 1, at))))
    parts = texts.select("doc_id", "text_hash", _lines("text").alias("lines"), F.transform(_full_lines("text"), lambda x: x["at"]).alias("full"), starts.alias("starts"))
    within = (F.col("first") >= 0) & (F.col("first") + CHUNK_LINES <= F.size("full"))
    spans = parts.withColumn("first", F.explode("starts")).where(within)
    spans = spans.withColumns({"start": F.get("full", F.col("first")), "end": F.get("full", F.col("first") + CHUNK_LINES - 1)})
    chunk = F.array_join(F.slice("lines", F.col("start") + 1, F.col("end") - F.col("start") + 1), "\n")
    chunks = spans.select("doc_id", "text_hash", "start", "end", chunk.alias("chunk"))
    return chunks.where(F.length(F.regexp_replace("chunk", r"[^\p{L}\p{N}]+", "")) >= LEAST_LETTERS)


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, spans``: the lines of each document to be removed."""
    chunks = stored(shared_chunks(documents), "chunks")
    place = F.struct("doc_id", "text_hash", "start", "end")
    first = chunks.groupBy("chunk").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("chunk", "first")
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    # Of one line repeated at once, the next chunks share lines with the first and have to stay.
    again = chunks.join(first, "chunk").where(~(same_text & (F.col("start") <= F.col("first.end"))))
    return again.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _text_outside(text: str, spans: str) -> Column:
    """The lines of ``text`` outside all ``spans``, in time linear to the number of lines; empty if only blank ones are left."""
    removed = F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["end"])))
    kept = F.array_except(F.sequence(F.lit(0), F.size(_lines(text)) - 1), removed)
    # The outer transforms split and join the text once, not once a line or use.
    rest = F.transform(F.array(_lines(text)), lambda lines: F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return F.get(F.transform(rest, lambda x: F.when(x.rlike(r"\S"), x).otherwise("")), F.lit(0))


def drop_repeated_chunks(documents: DataFrame) -> DataFrame:
    """``documents`` without passages of three or more lines that occurred before; every row and column stays.

    Lines without a letter or digit do not count as lines of a passage, but
    those inside it go with it.  Rows that share both id and text count as one document and are
    changed alike; a NULL id comes before all others.  NULL and empty texts
    stay as they are.
    """
    spans = repeated_lines(documents).select(F.col("doc_id").alias("id"), "text_hash", "spans")
    rows = documents.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(_text_outside("row.text", "spans"))
    return rows.join(spans, same, "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, text`` of every document, without repeated passages of several lines."""
    return drop_repeated_chunks(read_table(spark, base_dir, "documents").select("doc_id", "text"))
