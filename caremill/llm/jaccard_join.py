"""Near-duplicate detection with an exact, vertically partitioned Jaccard join on word shingles.

1. Identical texts are deduplicated into a single node.
2. Shingles are counted and globally ordered, rarest first. Shingles unique to one node cannot
   contribute to an overlap, so only their count is kept, and nodes with too many are pruned.
3. Sufficiently similar sets must share a token in their prefixes under that ordering. Only such
   pairs become candidates (prefix and position filters: Xiao et al., 2008).
4. The ordering is split into equally weighted fragments, and each set into one segment per
   fragment. A pair's overlap is computed per fragment and then summed (Rong et al., 2017).

Shingles are compared by 58-bit hashes. For two texts of 20,000 words, the probability that a hash
collision inflates their overlap by one is about one in a billion.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from caremill.functions.aggregates import nulls_last, total
from caremill.functions.numbers import ceil_div
from caremill.llm.arrays import (
    pack_binary,
    flag_run_starts,
    mix64,
    find_runs,
    unpack_binary,
)
from caremill.llm.corpus import (
    Columns,
    map_groups,
    map_texts,
    apply_text_udf,
    read_documents,
    unique_column_name,
    text_as_bytes,
    with_fields,
)
from caremill.llm.texts import NON_SPACE, TextBatch
from caremill.operators.frames import create_literal_df, union_by_name
from caremill.operators.graph import connected_components
from caremill.operators.joins import lookup_join, rows_per_slice, skew_join
from caremill.storage import ScratchSpace

# A token packs a shingle's frequency class (log2 of its node count) into the bits above its hash.
_SHINGLE_HASH_BITS = 58
_MAX_FREQUENCY_CLASS = 31
_SHINGLES_PER_BUCKET = 1_500_000
_BUCKETING_CHUNK_BYTES = 4 << 20
# Minimum sample count for a hot shingle. The sampling rate makes this equal to one slice of nodes.
_HOT_SHINGLE_THRESHOLD = 20
# Caps the list sent to every task. Any shingle left out has under a millionth of all occurrences.
_MAX_HOT_SHINGLES = 1_000_000
# Pivots per token in successive passes. For limits up to 1,000, Spark selects them before the shuffle.
_PIVOTS = (1, 32, 1000)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    yields a single shingle of all its words. A null text or one without words has no shingles and
    never matches. ``fragments`` only affects how overlap counting is partitioned, not the result.
    """

    shingle_words: int = 5
    percent: int = 75
    fragments: int = 8

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100 and self.shingle_words > 0 and self.fragments > 0
        ):
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words and fragments positive."
            )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return one row per document with its near-duplicate group (connected component).

        The columns are ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id, or null
        if it has none), ``group_size``, ``text_id`` (the minimum id with the same text), the text's
        ``digest``, and ``is_first``, which flags the group's representative id and text. The cost of
        a large group of near duplicates is linear in its size.
        """
        with ScratchSpace(documents.sparkSession) as scratch:
            nodes, token_sets = self._ordered_sets(documents, scratch)
            components = self._components(token_sets, scratch).select(
                "node", "component"
            )
            labeled_nodes = scratch.save(
                nodes.join(components, "node", "left").withColumn(
                    "component", coalesce("component", "node")
                )
            )
            groups = labeled_nodes.groupBy("component").agg(
                F.min(nulls_last("least_id", "digest")).alias("first"),
                F.sum("copies").alias("group_size"),
            )
            groups_by_digest = lookup_join(
                labeled_nodes, groups, ["component"], "inner"
            )
            members = scratch.save(documents.select("doc_id", _text_digest()))
            is_empty = col("size") == 0
            first = col("first")
            is_first = first["least_id"].eqNullSafe(col("doc_id")) & (
                first["digest"] == col("digest")
            )
            return scratch.keep(
                lookup_join(members, groups_by_digest, ["digest"], "inner").select(
                    "doc_id",
                    col("size").alias("n_shingles"),
                    when(is_empty, col("doc_id"))
                    .otherwise(first["least_id"])
                    .alias("component_id"),
                    when(is_empty, 1).otherwise(col("group_size")).alias("group_size"),
                    col("least_id").alias("text_id"),
                    "digest",
                    (is_empty | is_first).alias("is_first"),
                )
            )

    def pairs(self, documents: DataFrame) -> DataFrame:
        """Return all matching pairs of distinct texts: ``doc_a``, ``doc_b``, ``overlap`` and ``similarity``.

        Each text is identified by its ``text_id``. The number of pairs can be quadratic in the size
        of a near-duplicate group, so prefer ``groups`` unless you need the individual pairs.
        """
        with ScratchSpace(documents.sparkSession) as scratch:
            nodes, token_sets = self._ordered_sets(documents, scratch)
            postings = scratch.save(self._postings(token_sets))
            posting = struct("node", "size", "rest")
            prefix_index = postings.where(self._is_host()).select(
                "token", posting.alias("host")
            )
            indexed_posting = col("host")
            candidates = (
                skew_join(prefix_index, postings, ["token"], "inner")
                .where(
                    (indexed_posting["node"] != col("node"))
                    & self._may_link(indexed_posting, posting)
                )
                .select(
                    least("host.node", "node").alias("a"),
                    greatest("host.node", "node").alias("b"),
                )
            )
            edges = self._verify(
                scratch.save(candidates.distinct()),
                scratch.save(self._segments(token_sets)),
            )
            for side in ("a", "b"):
                edges = edges.join(
                    nodes.select(
                        col("node").alias(side), col("least_id").alias(f"id_{side}")
                    ),
                    side,
                )
            ids = sort_array(array("id_a", "id_b"))
            return scratch.keep(
                edges.select(
                    ids[0].alias("doc_a"),
                    ids[1].alias("doc_b"),
                    "overlap",
                    "similarity",
                )
            )

    def _shingles(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices (ascending) and hashes of each text's distinct shingles."""
        text_indices, _, hashes = (
            texts.lower()
            .words(NON_SPACE)
            .grams(self.shingle_words, whole_if_short=True)
        )
        hashes >>= 64 - _SHINGLE_HASH_BITS
        keys = hashes + mix64(np.arange(len(texts)))[text_indices]
        order = np.argsort(keys)
        is_distinct = np.empty(len(keys), bool)
        is_distinct[order] = flag_run_starts(keys[order])
        return text_indices[is_distinct], hashes[is_distinct].view(np.int64)

    def _set_sizes(self, texts: TextBatch) -> Columns:
        return {"size": np.bincount(self._shingles(texts)[0], minlength=len(texts))}

    def _ordered_sets(
        self, documents: DataFrame, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        """Return all nodes, and the sorted shared ``tokens`` of the nodes that could have a match."""
        distinct_texts = documents.groupBy(_text_digest()).agg(
            F.min("doc_id").alias("least_id"),
            count("*").alias("copies"),
            F.first("text").alias("text"),
        )
        with_sizes = with_fields(
            distinct_texts,
            apply_text_udf(documents.sparkSession, self._set_sizes, "size bigint"),
        )
        # Materialize the node ids before using them so that task retries cannot make them inconsistent.
        texts = scratch.save(
            with_sizes.withColumn("node", monotonically_increasing_id())
        )
        nodes = scratch.save(texts.drop("text"))

        n_partitions = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_buckets = max(
            nodes.agg(total("size")).first()[0] // _SHINGLES_PER_BUCKET, n_partitions
        )
        bucket_shingles = partial(self._deal, n_buckets, self._hot_shingles(texts))
        schema = "bucket int, first_node bigint, node_steps binary, hashes binary"
        bucketed = map_texts(
            texts.select("node", "text"),
            bucket_shingles,
            schema,
            _BUCKETING_CHUNK_BYTES,
        )
        shared_tokens = (
            map_groups(
                bucketed, "bucket", _find_shared_tokens, "node bigint, token bigint"
            )
            .groupBy("node")
            .agg(collect_list("token").alias("tokens"))
        )
        token_sets = scratch.save(
            shared_tokens.join(nodes, "node")
            .where(size("tokens").cast("bigint") * 100 >= col("size") * self.percent)
            .select("node", "size", sort_array("tokens").alias("tokens"))
        )
        scratch.release(texts)
        return nodes, token_sets

    def _hot_shingles(self, texts: DataFrame) -> np.ndarray:
        """Estimate which shingles are too frequent to count in one task. This only affects performance."""
        fraction = min(_HOT_SHINGLE_THRESHOLD / rows_per_slice(texts.sparkSession), 1.0)
        sample = texts.select("text").sample(fraction, seed=0)
        shingles = map_texts(
            sample, lambda _, chunk: {"hash": self._shingles(chunk)[1]}, "hash bigint"
        )
        hot_shingles = (
            shingles.groupBy("hash")
            .count()
            .where(col("count") >= _HOT_SHINGLE_THRESHOLD)
        )
        return (
            hot_shingles.orderBy(desc("count"), "hash")
            .limit(_MAX_HOT_SHINGLES)
            .toArrow()["hash"]
            .to_numpy()
        )

    def _deal(
        self,
        n_buckets: int,
        hot_hashes: np.ndarray,
        batch: pa.RecordBatch,
        texts: TextBatch,
    ) -> Columns:
        """Pack shingles into one row per bucket. Hot hashes are bitwise inverted and bucketed by node."""
        text_indices, hashes = self._shingles(texts)
        nodes = batch["node"].to_numpy()[text_indices]
        bucket_ids = hashes % n_buckets
        if len(hot_hashes):
            is_hot = np.isin(hashes, hot_hashes)
            bucket_ids[is_hot], hashes[is_hot] = (
                mix64(nodes[is_hot]) % n_buckets,
                ~hashes[is_hot],
            )
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable"
        )
        bucket_ids = bucket_ids[order]
        nodes = nodes[order]
        starts, sizes = find_runs(flag_run_starts(bucket_ids))
        node_deltas = np.diff(nodes, prepend=0)
        node_deltas[starts] = 0
        return {
            "bucket": bucket_ids[starts],
            "first_node": nodes[starts],
            "node_steps": pack_binary(sizes, node_deltas),
            "hashes": pack_binary(sizes, hashes[order]),
        }

    def _postings(self, token_sets: DataFrame) -> DataFrame:
        """Return one row per node and prefix ``token``, with ``rest`` counting the tokens from there on."""
        n_shared = size("tokens")
        length = (n_shared - ceil_div(col("size") * self.percent, 100) + 1).cast("int")
        prefixes = token_sets.select(
            "node",
            "size",
            n_shared.alias("shared"),
            F.slice("tokens", 1, length).alias("prefix"),
        )
        exploded = prefixes.select(
            "node", "size", "shared", posexplode("prefix").alias("place", "token")
        )
        return exploded.select(
            "token",
            "node",
            "size",
            (col("shared") - col("place")).cast("bigint").alias("rest"),
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check whether ``overlap`` meets the threshold for two sets whose sizes sum to ``total_size``."""
        return overlap * 100 >= (total_size - overlap) * self.percent

    def _may_link(self, left: Column, right: Column) -> Column:
        """Check whether two postings could match if this is their first shared token (position filter)."""
        return self._is_enough(
            least(left["rest"], right["rest"]), left["size"] + right["size"]
        )

    def _is_host(self) -> Column:
        """Check whether a posting could match a set at least as large, as one side of every match must."""
        return self._is_enough(col("rest"), 2 * col("size"))

    def _segments(self, token_sets: DataFrame) -> DataFrame:
        """Split each node's tokens by ``fragment``, a quantile range of the global token ordering."""
        quantiles = [i / self.fragments for i in range(self.fragments)]
        tokens = token_sets.select(explode("tokens").alias("token"))
        split_points = tokens.agg(percentile_approx("token", quantiles, 100)).first()[
            0
        ] or [0]
        bounds = pairwise([-1, *split_points[1:], 2**63 - 1])

        def filter_token_range(low: int, high: int) -> Column:
            return F.filter("tokens", lambda token: (token > low) & (token <= high))

        fragments = array(*[filter_token_range(low, high) for low, high in bounds])
        segments = token_sets.select(
            "node", "size", posexplode(fragments).alias("fragment", "tokens")
        )
        return segments.where(size("tokens") > 0)

    def _verify(self, candidates: DataFrame, segments: DataFrame) -> DataFrame:
        """Return the pairs ``(a, b)`` whose overlap, summed across fragments, meets the threshold."""
        # Force a sort-merge join: near-duplicate segments compress so well that Spark might broadcast them.
        left, right = (
            segments.toDF(side, f"size_{side}", "fragment", f"tokens_{side}").hint(
                "merge"
            )
            for side in "ab"
        )
        overlap = col("overlap")
        total_size = col("sizes")
        return (
            lookup_join(candidates, left, ["a"], "inner")
            .join(right, ["b", "fragment"])
            .groupBy("a", "b", (col("size_a") + col("size_b")).alias("sizes"))
            .agg(F.sum(size(array_intersect("tokens_a", "tokens_b"))).alias("overlap"))
            .where(self._is_enough(overlap, total_size))
            .select(
                "a",
                "b",
                "overlap",
                (overlap / (total_size - overlap)).alias("similarity"),
            )
        )

    def _components(self, token_sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Compute the ``component`` of each matched ``node`` without enumerating all pairs in a group.

        Each pass compares a few pivots per token with that token's other nodes, then drops the pivots.
        A token stays active until its remaining nodes are all connected or none passes ``_is_host``.
        Every edge is therefore either verified or redundant, as its nodes are already connected.
        """
        segments = scratch.save(self._segments(token_sets))
        components = create_literal_df(
            token_sets.sparkSession,
            [],
            "node bigint, component bigint, component_size bigint",
        )
        defaults = {"component": col("node"), "component_size": lit(1).cast("bigint")}
        postings = scratch.save(self._postings(token_sets).withColumns(defaults))
        for n_pivots in chain(_PIVOTS, repeat(_PIVOTS[-1])):
            paired = scratch.save(self._meet_pivots(postings, n_pivots))
            scratch.release(postings)
            if paired.isEmpty():
                break
            candidates = scratch.save(
                paired.select(
                    explode("partners").alias("a"), col("node").alias("b")
                ).distinct()
            )
            edges = scratch.save(self._verify(candidates, segments).select("a", "b"))
            if not edges.isEmpty():
                components = connected_components(
                    union_by_name(
                        [edges, components.select("node", "component").toDF("a", "b")]
                    )
                )
            relabeled = (
                paired.where(~col("is_pivot"))
                .drop("partners", "is_pivot")
                .join(components, "node", "left")
            )
            postings = scratch.save(
                relabeled.withColumns(
                    {name: coalesce(name, defaults[name]) for name in defaults}
                )
            )
            scratch.release(paired, candidates, edges)
        return components

    def _meet_pivots(self, postings: DataFrame, n_pivots: int) -> DataFrame:
        """Return the postings of active tokens, each with its candidate pivots in ``partners``.

        Pivots are selected from the smallest components first. Nodes in a token's largest component
        are never pivots, since nothing is left to compare once the other nodes are dropped.
        """
        # Sort each component contiguously, so an active token's first and last nodes are in different components.
        group = (
            when(col("component_size") > 1, col("component"))
            .otherwise(0)
            .alias("group")
        )
        position_ratio = (col("size") / col("rest")).alias("lateness")
        posting = struct(
            "component_size", group, position_ratio, "node", "size", "rest", "component"
        )
        selected_pivots = (
            postings.select("token", posting.alias("pivot"))
            .withColumn(
                "turn", row_number().over(Window.partitionBy("token").orderBy("pivot"))
            )
            .where(col("turn") <= n_pivots)
            .groupBy("token")
            .agg(collect_list("pivot").alias("pivots"))
        )
        is_active = (F.min("component") != F.max("component")) & bool_or(
            self._is_host()
        )
        active_tokens = (
            postings.groupBy("token")
            .agg(is_active.alias("is_open"), F.max(posting).alias("last"))
            .where("is_open")
        )
        eligible_pivots = F.filter(
            "pivots", lambda pivot: pivot["component"] != col("last.component")
        )
        pivots_by_token = selected_pivots.join(active_tokens, "token").select(
            "token", eligible_pivots.alias("pivots")
        )

        def is_candidate(pivot: Column) -> Column:
            is_canonical_pair = ~col("is_pivot") | (pivot["node"] < posting["node"])
            return (
                is_canonical_pair
                & (pivot["component"] != posting["component"])
                & self._may_link(pivot, posting)
            )

        return (
            lookup_join(postings, pivots_by_token, ["token"], "inner")
            .withColumn("is_pivot", array_contains("pivots.node", col("node")))
            .withColumn("partners", F.filter("pivots", is_candidate)["node"])
            .select("token", "node", "size", "rest", "is_pivot", "partners")
        )


def _text_digest() -> Column:
    return unhex(sha2(text_as_bytes(), 256)).alias("digest")


def _find_shared_tokens(bucket: pa.Table) -> Columns:
    """Count nodes per shingle in a bucket and return ``(node, token)`` rows for shared or hot shingles."""
    sizes, node_deltas = unpack_binary(bucket["node_steps"], np.int64)
    nodes = np.cumsum(node_deltas)
    nodes += np.repeat(
        bucket["first_node"].to_numpy() - nodes[np.cumsum(sizes) - sizes], sizes
    )
    hashes = unpack_binary(bucket["hashes"], np.int64)[1]
    order = np.argsort(hashes)
    hashes = hashes[order]
    counts = find_runs(flag_run_starts(hashes))[1]
    counts = np.repeat(counts, counts)
    is_shared = (counts > 1) | (hashes < 0)
    nodes = nodes[order[is_shared]]
    hashes = hashes[is_shared]
    counts = counts[is_shared]
    frequency_classes = np.where(
        hashes < 0, _MAX_FREQUENCY_CLASS, np.log2(counts).astype(np.int64)
    )
    tokens = frequency_classes << _SHINGLE_HASH_BITS | np.maximum(hashes, ~hashes)
    order = np.argsort(nodes)
    return {"node": nodes[order], "token": tokens[order]}


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, breaking ties by minimum digest.

    Rows with the same id and text are deduplicated. Documents without words are ungrouped and kept.
    """
    key_col = unique_column_name(documents, "key")
    keys_to_keep = (
        join.groups(documents)
        .where("is_first")
        .select(struct("doc_id", "digest").alias(key_col))
        .distinct()
    )
    deduplicated = documents.withColumn(
        key_col, struct("doc_id", _text_digest())
    ).dropDuplicates([key_col])
    return deduplicated.join(keys_to_keep, key_col, "left_semi").drop(key_col)


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    groups = JaccardJoin().groups(read_documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")
