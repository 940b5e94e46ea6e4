"""Near-duplicate detection with MinHash and sequential Bayesian verification.

1. Compute a sketch of each text before any shuffle, and deduplicate exact copies by SHA-256.
2. Treat texts that share an LSH band as candidates. Within each bucket, compare signatures batch
   by batch and prune pairs that are unlikely to reach the similarity threshold.
3. Cluster texts using the remaining pairs. Only clustered texts are shuffled, once, and every
   edge is verified on the full shingle sets before it is accepted.

No step enumerates all pairs in a group, and bucket sizes are not capped (see ``linking`` and
``sieve``).

Null text is treated as empty, and a text without words matches nothing, not even its exact
duplicates. Every row is treated as a document, even if its ``doc_id`` is duplicated or null.
Nulls are ignored when selecting the minimum id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    min_by,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from linkrank.llm.linking import BlockingConfig, connect_within_groups
from linkrank.llm.minhash import SKETCH_SCHEMA, MinHash
from linkrank.llm.plans import (
    broadcast_if_small,
    materialize,
    text_or_empty,
    row_struct,
)
from linkrank.llm.sieve import filter_link_candidates
from linkrank.llm.tasks import make_arrow_udf
from linkrank.plans.lineage import release
from linkrank.plans.skew import SALT, HotKeys, skew_join


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the minimum id in the connected component, and ``kept`` flags that document.
    """
    distinct_texts = _cluster_distinct_texts(docs, minhash, blocking)
    hashed_docs = docs.select("doc_id", _text_digest().alias("digest"))
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    return skew_join(
        hashed_docs, distinct_texts, ["digest"], hot=_find_hot_digests(distinct_texts)
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Keep the row with the minimum id in each connected component, preserving all columns."""
    distinct_texts = _cluster_distinct_texts(docs, minhash, blocking)
    hashed_docs = docs.select(row_struct(), _text_digest().alias("digest"))
    duplicates = distinct_texts.filter("n_shingles > 0 AND (is_linked OR copies > 1)")
    duplicates = duplicates.select("digest", "label", "component_id")
    join_keys = ["digest"]
    if hot_keys := _find_hot_digests(distinct_texts):
        hashed_docs = hashed_docs.withColumn(
            SALT, hot_keys.one_salt(join_keys, ["row.doc_id"])
        )
        duplicates = duplicates.withColumn(SALT, hot_keys.every_salt(join_keys))
        join_keys = [*join_keys, SALT]
    duplicates = broadcast_if_small(duplicates, duplicates.count())
    canonical_docs = (
        hashed_docs.join(duplicates, join_keys)
        .filter(col("row.doc_id").eqNullSafe(col("component_id")))
        .groupBy("label")
        .agg(min_by("row", "digest").alias("row"))
    )
    return (
        hashed_docs.join(duplicates, join_keys, "anti")
        .select("row.*")
        .union(canonical_docs.select("row.*"))
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _find_hot_digests(distinct_texts: DataFrame) -> HotKeys:
    return HotKeys.from_sizes(distinct_texts, ["digest"], col("copies"))


def _cluster_distinct_texts(
    docs: DataFrame, minhash: MinHash, blocking: BlockingConfig
) -> DataFrame:
    """Return ``digest``, ``copies``, component ``label`` and ``component_id`` per distinct text."""
    sketches = _compute_sketches(docs, minhash)

    def filter_bucket_members(members: DataFrame) -> DataFrame:
        nodes = materialize(members.select("node", "label").distinct())
        filtered_members = filter_link_candidates(
            members, _attach_texts(nodes, docs, sketches), minhash
        )
        release(nodes)
        return filtered_members

    def filter_cluster_members(members: DataFrame) -> DataFrame:
        return filter_link_candidates(members, members, minhash)

    candidates = _get_shared_bucket_members(sketches, minhash)
    clusters = connect_within_groups(
        candidates.drop("size"),
        "signature",
        minhash.bayesian_test,
        blocking,
        filter_bucket_members,
    )
    cluster_members = materialize(
        _attach_texts(clusters, docs, sketches)
        .join(
            _find_large_cluster_buckets(clusters, candidates, blocking), "node", "left"
        )
        .withColumn("group", explode(array_compact(array("label", "bucket"))))
        .drop("label", "bucket")
    )
    release(candidates)
    labels = connect_within_groups(
        cluster_members, "text", minhash.exact_test, blocking, filter_cluster_members
    )
    linked_nodes = labels.join(sketches.select("node", "first_id"), "node")
    component_ids = linked_nodes.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    component_ids = broadcast_if_small(component_ids, labels.count())
    distinct_texts = materialize(
        sketches.join(
            skew_join(labels, component_ids, ["label"]), "node", "left"
        ).select(
            *("digest", "copies", "n_shingles"),
            col("label").isNotNull().alias("is_linked"),
            coalesce("label", "node").alias("label"),
            coalesce("component_id", "first_id").alias("component_id"),
        )
    )
    release(sketches, clusters, cluster_members, labels)
    return distinct_texts


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one MinHash sketch per distinct text, with a unique ``node`` id."""
    sketch_udf = make_arrow_udf(
        docs.sparkSession, MinHash.sketch, minhash, SKETCH_SCHEMA
    )
    return materialize(
        docs.select(
            "doc_id",
            _text_digest().alias("digest"),
            sketch_udf(text_or_empty()).alias("sketch"),
        )
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            first("sketch").alias("sketch"),
        )
        .select("digest", "first_id", "copies", "sketch.*")
        .withColumn("node", monotonically_increasing_id())
    )


def _get_shared_bucket_members(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the signatures in each LSH bucket that has more than one member.

    A matching pair shares at least ``sure_bands`` buckets and only needs to be compared in the
    smallest. Each text can therefore skip its ``sure_bands - 1`` largest buckets, which tend to be
    dominated by boilerplate.
    """
    bands = sketches.filter("n_shingles > 0").select(
        "node", explode("buckets").alias("group")
    )
    shared_buckets = materialize(
        bands.groupBy("group").agg(count("*").alias("size")).filter("size > 1")
    )
    hot_keys = HotKeys.from_sizes(shared_buckets, ["group"], col("size"))
    required_buckets = F.slice("groups", 1, size("groups") - minhash.sure_bands + 1)
    members = materialize(
        skew_join(bands, shared_buckets, ["group"], "inner", hot_keys)
        .groupBy("node")
        .agg(sort_array(collect_list(struct("size", "group"))).alias("groups"))
        .filter(size("groups") >= minhash.sure_bands)
        .join(sketches, "node")
        .select(inline(required_buckets), "node", "n_shingles", "signature")
    )
    release(shared_buckets)
    return members


def _find_large_cluster_buckets(
    clusters: DataFrame, candidates: DataFrame, blocking: BlockingConfig
) -> DataFrame:
    """Return the smallest ``bucket`` of each node in a large cluster, if it fits in one block.

    A shared template can transitively link many texts into one cluster. Also verifying within
    these buckets finds the true duplicates without searching the entire cluster.
    """
    size_threshold = blocking.tile_rows * blocking.sieve_blocks
    large_clusters = (
        clusters.groupBy("label").count().filter(col("count") > size_threshold)
    )
    nodes = clusters.join(
        broadcast_if_small(large_clusters, clusters.count() // size_threshold),
        "label",
        "semi",
    )
    return (
        candidates.filter(col("size") <= blocking.crowd_rows)
        .join(nodes, "node", "semi")
        .groupBy("node")
        .agg(min_by("group", struct("size", "group")).alias("bucket"))
    )


def _attach_texts(nodes: DataFrame, docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Join shingle count, signature and text onto materialized ``node`` and ``label`` rows."""
    members = sketches.join(nodes, "node")
    # Look up only the first copy so that a heavily duplicated text does not become a hot key.
    first_copy_keys = members.select(xxhash64("digest", "first_id").alias("copy"))
    texts = (
        docs.select("doc_id", "text", _text_digest().alias("digest"))
        .withColumn("copy", xxhash64("digest", "doc_id"))
        .join(broadcast_if_small(first_copy_keys, nodes.count()), "copy", "semi")
        .groupBy("digest")
        .agg(first("text").alias("text"))
    )
    return members.join(texts, "digest").select(
        "label", "node", "n_shingles", "signature", "text"
    )
