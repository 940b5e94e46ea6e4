"""Prune link candidates without pairwise comparison, for texts that share only a template.

Such texts hash to the same buckets even though none are near-duplicates. They differ in their
private shingles, which occur in no text of another component. Private shingles add to the union of
a pair but never to its intersection, which gives an upper bound on a text's Jaccard similarity to
any text of another component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, when

from linkrank.llm.minhash import MinHash
from linkrank.llm.plans import broadcast_if_small, materialize, materialize_with_metrics
from linkrank.llm.tasks import make_arrow_udf
from linkrank.plans.lineage import release
from linkrank.plans.skew import HotKeys, skew_join


def filter_link_candidates(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``members`` that may reach the threshold with another ``label`` in their group.

    Some texts cannot reach the threshold with any text that has at least as many private shingles.
    No two of these can be linked, so they all get a null ``part``. Every other text uses its label
    as its ``part``. A hash collision makes a shingle appear shared, which may cause an extra
    comparison but never a missed link.

    Args:
        members: Has ``node``, ``label`` and ``n_shingles``; other columns pass through.
        texts: The ``label`` and ``text`` of each member node.
    """
    texts = materialize(texts.select("node", "label", "text").dropDuplicates(["node"]))
    shared_counts = _count_shared_shingles(texts, minhash)
    num_shingles = col("n_shingles")
    num_shared = col("shared")
    num_private = num_shingles - num_shared
    may_match_peer = minhash.reaches_threshold(num_shared, num_shingles + num_private)
    candidates = materialize(
        members.join(shared_counts, "node")
        .filter(minhash.reaches_threshold(num_shared, num_shingles))
        .withColumn("part", when(may_match_peer, col("label")))
        .drop("shared")
    )
    release(texts, shared_counts)
    return candidates


def _count_shared_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Count the shingles of each ``node`` that are ``shared`` with another label, omitting zeros.

    Template shingles are combined map-side, and are usually few enough to broadcast.
    """
    hash_shingles_udf = make_arrow_udf(
        texts.sparkSession, MinHash.shingle_hashes, minhash, "ARRAY<BIGINT>"
    )
    shingles = texts.select(
        "node", "label", explode(hash_shingles_udf("text")).alias("shingle")
    )
    shared_shingles, metrics = materialize_with_metrics(
        shingles.groupBy("shingle")
        .agg(
            count("*").alias("texts"),
            (F.min("label") == F.max("label")).alias("is_private"),
        )
        .filter("NOT is_private"),
        count=count("*"),
    )
    hot_keys = HotKeys.from_sizes(shared_shingles, ["shingle"], col("texts"))
    join_keys = broadcast_if_small(shared_shingles.select("shingle"), metrics["count"])
    shared_counts = materialize(
        skew_join(shingles, join_keys, ["shingle"], "semi", hot_keys)
        .groupBy("node")
        .agg(count("*").alias("shared"))
    )
    release(shared_shingles)
    return shared_counts
