"""Split a large candidate group by prefix filtering, without losing any near-duplicate pair.

Pages built from one template share most of their MinHash values, so signature prefixes cannot
separate them, even if no pair meets the similarity threshold. Their shingles can. With shingles
sorted rarest first, the overlap of two documents is bounded by the number each has remaining from
their first shared shingle onward (Xiao, Wang, Lin and Yu, WWW 2008). If that shingle belongs to the
template, too few remain for such pages to meet the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountloom.operators.joins import skew_join
from accountloom.sources.scratch import materialize_with_shuffle_cleanup


def partition_candidate_group(shingles: DataFrame, min_percent: int) -> DataFrame:
    """Assign documents to regions (blocking keys), given ``(doc_id, n_shingles, shingle)`` rows.

    Returns ``(doc_id, n_shingles, region, size, pivot)``. Any two documents with a Jaccard
    similarity of at least ``min_percent`` percent share a region. A region's ``pivot`` is the
    member that can match the largest shingle set, and ``size`` is an upper bound on its member
    count.
    """
    doc_freqs = shingles.groupBy("shingle").count().filter("count > 1")
    suffix_window = Window.partitionBy("doc_id", "n_shingles").orderBy(
        F.desc("count"), "shingle"
    )
    # Size of the largest set a document can match if this is their first shared shingle.
    max_match_size = (
        f"remaining * {100 + min_percent}L div {min_percent} - n_shingles AS largest"
    )
    prefixes = materialize_with_shuffle_cleanup(
        skew_join(shingles, doc_freqs, "shingle")
        .withColumn("remaining", F.dense_rank().over(suffix_window))
        .filter(f"100L * remaining >= {min_percent} * n_shingles")
        .selectExpr("doc_id", "n_shingles", "shingle AS region", max_match_size)
    )
    # The smaller document of a matching pair must be able to match a set of its own size.
    is_anchor = F.col("largest") >= F.col("n_shingles")
    bounds = prefixes.groupBy("region").agg(
        F.count("*").alias("size"),
        F.min(F.when(is_anchor, F.col("n_shingles"))).alias("smallest"),
        F.max(F.when(is_anchor, F.struct("largest", "doc_id"))).alias("roomiest"),
    )
    return materialize_with_shuffle_cleanup(
        skew_join(prefixes, bounds.filter("size > 1"), "region")
        .filter("largest >= smallest AND n_shingles <= roomiest.largest")
        .selectExpr(
            "doc_id", "n_shingles", "region", "size", "roomiest.doc_id AS pivot"
        )
    )
