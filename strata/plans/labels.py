"""Labels that differ only by a typing error.

Two labels one typing error apart become equal once a character is left out
of one or both.  Each label is therefore looked up by its own text and by all
its texts with one character left out, which finds every such pair by an
ordinary join instead of comparing all labels with each other.
"""

from __future__ import annotations

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.setops import union_all
from strata.plans.hiring import DEFAULT_AS_OF, HiringInputs, silver_rows


def _shortened(labels: DataFrame) -> DataFrame:
    """``label, plain, size, rest, at, left_out`` for the whole text (``at`` 0) and each character left out.

    ``rest`` is a hash, so a long label does not multiply into long rows.  Of
    equal neighbours only the last is left out, as the others give the same rest.
    """
    plain = F.translate("label", ascii_uppercase, ascii_lowercase)
    plain = labels.select("label", plain.alias("plain")).withColumn("size", F.char_length("plain"))
    places = F.explode(F.sequence(F.lit(0), F.col("size")))
    here, following = (F.substring(F.col("plain"), F.col("at") + i, F.lit(1)) for i in (0, 1))
    one = plain.withColumn("at", places).where((F.col("at") == 0) | (here != following))
    left, right = F.substring(F.col("plain"), F.lit(1), F.col("at") - 1), F.substring(F.col("plain"), F.col("at") + 1, F.col("size"))
    return one.select(
        "label",
        "plain",
        "size",
        F.xxhash64(F.when(F.col("at") == 0, F.col("plain")).otherwise(F.concat(left, right))).alias("rest"),
        "at",
        F.when(F.col("at") > 0, here).alias("left_out"),
    )


def similar_labels(labels: DataFrame) -> DataFrame:
    """``label_a, label_b``: each pair of different labels at most one typing error apart.

    A typing error is a character added, missing or replaced, or two
    neighbours swapped; upper and lower case of A-Z count as equal.
    ``label_a`` is the smaller label by code points.  NULL labels are ignored.
    """
    texts = _shortened(labels.where("label IS NOT NULL").select("label").distinct())
    a, b = texts.alias("a"), texts.alias("b")
    pairs = a.join(b, F.expr("a.rest = b.rest AND a.label < b.label"))
    swapped = F.expr("a.size = b.size AND a.at > 0 AND b.at > 0 AND abs(a.at - b.at) = 1 AND a.left_out = b.left_out")
    # The distance rules out texts that only share a hash, or lack different characters; a swap counts as two there.
    close = (F.levenshtein("a.plain", "b.plain", 1) >= 0) | (swapped & (F.levenshtein("a.plain", "b.plain", 2) >= 0))
    return pairs.where(close).select(F.col("a.label").alias("label_a"), F.col("b.label").alias("label_b")).distinct()


def misspelled_labels(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Pairs of department or job labels one typing error apart, with the clean hires of each.

    The label with few hires is probably the mistyped one.
    """
    inputs = HiringInputs.read(spark, base_dir)
    hires = silver_rows(inputs.classified(as_of)).groupBy("department_id", "job_id").agg(F.count(F.lit(1)).alias("n"))
    found = []
    for dimension in (inputs.departments, inputs.jobs):
        spec = dimension.spec
        keys = dimension.table.select(spec.key, F.col(spec.label).alias("label")).distinct()
        counts = hires.groupBy(spec.key).agg(F.sum("n").alias("n"))
        counts = keys.join(counts, spec.key, "left").groupBy("label").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("hires"))
        pairs = similar_labels(keys)
        for side in ("a", "b"):
            pairs = pairs.join(counts.select(F.col("label").alias(f"label_{side}"), F.col("hires").alias(f"hires_{side}")), f"label_{side}")
        found.append(pairs.select(F.lit(spec.name).alias("dimension"), "label_a", "label_b", "hires_a", "hires_b"))
    return union_all(found)
