"""Courses that the same people look at.

Two courses are as similar as their viewers overlap: viewers of both divided by
viewers of at least one. Shared viewers are counted per pair of courses, and a
client that looked at very many courses, such as a crawler, is in all of their pairs.
Such clients are therefore packed 64 to a word, one bit each, and a pair of
courses compares a whole word at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.ranking import row_number, top_k
from loglens.session import stored

WIDE = 100  # from this many courses on, a client is packed with others
_SPREAD = 16  # tasks that share the pairs of one word


def _viewer_words(views: DataFrame, wide: int) -> DataFrame:
    """``word, course_id, bits``: who of the up to 64 clients of a word viewed the course."""
    courses = views.groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
    place = row_number(courses.where(F.col("n") >= wide).select("ip"), ["ip"], name="place")
    packed = views.join(place, "ip").select(
        F.floor(F.col("place") / 64).cast("string").alias("word"), "course_id",
        F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("place") % 64).cast("int")).alias("bit"),
    )
    few = views.join(courses.where((F.col("n") > 1) & (F.col("n") < wide)), "ip")
    return packed.groupBy("word", "course_id").agg(F.bit_or("bit").alias("bits")).withColumn("part", F.pmod("course_id", F.lit(_SPREAD))).unionByName(
        few.select(F.concat(F.lit("ip "), "ip").alias("word"), "course_id", F.lit(1).cast("bigint").alias("bits"), F.lit(0).alias("part"))
    )


def shared_viewers(views: DataFrame, wide: int = WIDE) -> DataFrame:
    """``a, b, shared`` for every two courses ``a < b`` with a viewer in common.

    ``views`` has distinct rows of ``ip, course_id``.
    """
    words = stored(_viewer_words(views, wide), "viewer-words")
    parts = F.when(F.col("word").startswith("ip "), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(_SPREAD - 1)))
    left = words.select("word", "part", F.col("course_id").alias("a"), F.col("bits").alias("a_bits"))
    right = words.select("word", F.explode(parts).alias("part"), F.col("course_id").alias("b"), F.col("bits").alias("b_bits"))
    both = F.bit_count(F.col("a_bits").bitwiseAND(F.col("b_bits")))
    pairs = left.join(right, ["word", "part"]).where("a < b").groupBy("a", "b").agg(F.sum(both).alias("shared"))
    return pairs.where("shared > 0")


def related_courses(clicks: DataFrame, k: int = 10, wide: int = WIDE) -> DataFrame:
    """The ``k`` courses most similar to each course, by the share of viewers in common.

    ``clicks`` has ``ip`` and ``course_id``; repeated views count once. Equally
    similar courses are ranked by id, and courses without a common viewer aren't related.
    """
    views = stored(clicks.select("ip", "course_id").distinct(), "course-views")
    viewers = views.groupBy("course_id").agg(F.count(F.lit(1)).alias("n"))
    pair = lambda a, b: F.struct(F.col(a).alias("course_id"), F.col(b).alias("related_course_id"), F.col("shared").alias("shared_viewers"))
    rows = shared_viewers(views, wide).select(F.inline(F.array(pair("a", "b"), pair("b", "a"))))
    counted = rows.join(viewers.withColumnRenamed("n", "own"), "course_id").join(
        viewers.select(F.col("course_id").alias("related_course_id"), F.col("n").alias("other")), "related_course_id"
    )
    similar = counted.withColumn("similarity", F.col("shared_viewers") / (F.col("own") + F.col("other") - F.col("shared_viewers")))
    ranked = top_k(similar, ["course_id"], [F.desc("similarity"), F.asc("related_course_id")], k, tie_break=["related_course_id"])
    return ranked.select("course_id", "related_course_id", F.col("rank").cast("int").alias("rank"), "shared_viewers", "similarity")
