"""Near-duplicate document clustering with bottom-k MinHash sketches.

Documents with identical shingle sets collapse into one node. An inverted index of sketch values
generates candidate pairs, the union sketch estimates their similarity, and the full shingle sets
verify it. A group is a connected component of the verified links.

A posting list may contain a third of the corpus, so it is never expanded into all pairs:

1. Prefix filtering indexes a node only under its rarest values, using enough of them to find every
   node whose sketch could pass the estimate. Widely shared passages are therefore rarely indexed.
2. Each member is compared with the most representative node of its list (the leader), which
   connects clusters of copies.
3. Lists that still span several components are resolved exactly. Their nodes are reindexed under
   the rarest shingles of their full sets, where a shingle's rank bounds the overlap and therefore
   the size of any match. Pivots are compared with the members of other components that satisfy this
   bound, then removed from the list. The pivot sample grows each round until so few members remain
   outside the list's largest component that all of them can be pivots.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from leadline.functions.sql import exprs
from leadline.llm.corpus import (
    DOCUMENT_KEY,
    Columns,
    annotate,
    keyed,
    exclude_documents,
)
from leadline.llm.sketches import SimilarityConfig, build_shingle_sets
from leadline.llm.spans import let
from leadline.llm.verification import LinkVerifier
from leadline.operators.bloom import BloomFilter
from leadline.operators.components import connected_components
from leadline.operators.joins import lookup, sparse_join, with_group_totals
from leadline.session import checkpoint
from leadline.storage.scratch import MaterializeFn, scratch_tables

_POSTING_COLUMNS = ["value", "node", "size", "max_partner"]
_LINKS_PER_TASK = 250_000


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    pivots: int = 256,
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width
    yields one shingle. A null or empty text yields none and forms its own group. ``kept`` is true
    where ``doc_id`` equals ``component_id``, so duplicate rows get the same result. Rows that share
    only an id are separate documents. A null id is the ``component_id`` only if the group has no
    other id. Texts are never truncated, other columns are ignored, and empty input gives empty
    output.

    ``pivots`` is the pivot count per posting list in the first exact round; it does not affect the
    result.
    """
    return _assign_group_keys(docs, similarity, pivots).selectExpr(
        "key.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "key.doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    pivots: int = 256,
) -> DataFrame:
    """Keep exactly one row with the minimum id from each group, preserving all columns.

    Exact duplicate rows are deduplicated too. Texts without words are kept once per id and text.
    """
    dedup_decisions = checkpoint(
        _assign_group_keys(docs, similarity, pivots)
        .groupBy("key")
        .agg(*exprs("bool_or(key = first) AS stays", "count(*) AS copies"))
        .filter("NOT stays OR copies > 1")
    )
    unique_docs = exclude_documents(docs, dedup_decisions)
    duplicate_keys = dedup_decisions.filter("stays").select("key")
    if duplicate_keys.isEmpty():
        return unique_docs
    deduplicated = (
        sparse_join(keyed(docs), duplicate_keys, ["key"], "left_semi")
        .groupBy("key")
        .agg(*exprs("min_by(doc, xxhash64(string(doc))) AS doc"))
    )
    return unique_docs.union(deduplicated.select("doc.*"))


def _assign_group_keys(
    docs: DataFrame, similarity: SimilarityConfig, pivots: int
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with its group's minimum key as ``first``."""
    texts = docs.selectExpr(f"{DOCUMENT_KEY} AS key", "text")
    with scratch_tables(docs.sparkSession) as materialize:
        sketches = materialize(_compute_sketches(texts, similarity))
        nodes = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(
                *exprs(
                    "min(key) AS key",
                    "first(n_shingles) AS size",
                    "first(sketch) AS sketch",
                )
            )
            .selectExpr("*", "monotonically_increasing_id() AS node")
        )
        candidates = materialize(_select_prefix_values(nodes, similarity, materialize))
        n_shingles = candidates.selectExpr("coalesce(sum(size), 0)").first()[0]
        verifier = LinkVerifier(
            materialize(_load_shingle_sets(texts, candidates, similarity)),
            n_shingles,
            similarity,
        )
        labels = _LinkSearch(verifier, similarity.min_percent, materialize).components(
            candidates, pivots
        )
        members = _attach_components(nodes.drop("sketch"), labels)
        group_keys = with_group_totals(
            members, ["component"], "node", "min(key) AS first"
        ).drop("key")
        joined = lookup(sketches.drop("sketch"), group_keys, ["fingerprint"])
        return checkpoint(
            joined.selectExpr("key", "n_shingles", "coalesce(first, key) AS first")
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Columns:
        shingle_sets = build_shingle_sets(batch, similarity.shingle_words)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles.values.to_numpy())
            for shingles in shingle_sets
        ]
        return (
            shingle_sets.value_lengths(),
            fingerprints,
            pc.list_slice(shingle_sets, 0, similarity.sketch_size),
        )

    schema = "n_shingles BIGINT, fingerprint BINARY, sketch ARRAY<BIGINT>"
    return annotate(texts, schema, sketch_batch).drop("text")


def _find_shared_values(
    nodes: DataFrame, values_col: str, materialize: MaterializeFn
) -> DataFrame:
    """Return each node's shared values by descending frequency, and the sum of the frequencies."""
    postings = nodes.selectExpr("node", f"explode({values_col}) AS value")
    shared_values = materialize(
        postings.groupBy("value")
        .agg(*exprs("count(*) AS holders"))
        .filter("holders > 1")
    )
    # Most values occur in only one node, so filter them out before the second shuffle.
    postings = postings.filter(
        BloomFilter(shared_values, ["value"], shared_values.count()).may_hold()
    )
    sorted_values_expr = (
        "sort_array(collect_list(struct(holders, value)), false).value AS commonest"
    )
    with_counts = lookup(postings, shared_values, ["value"], "inner")
    return with_counts.groupBy("node").agg(
        *exprs(sorted_values_expr, "sum(holders) AS company")
    )


def _select_prefix_values(
    nodes: DataFrame, similarity: SimilarityConfig, materialize: MaterializeFn
) -> DataFrame:
    """Select each node's rarest sketch ``values`` for indexing, excluding those unique to it.

    Two sketches that share ``m`` values must share one outside the ``m - 1`` most frequent of each.
    """
    sketch_length = f"least(size, {similarity.sketch_size})"
    min_overlap = f"int(ceil({sketch_length} * {similarity.min_matches} / {similarity.sketch_size}))"
    return (
        _find_shared_values(nodes, "sketch", materialize)
        .join(nodes.select("node", "key", "size"), "node")
        .filter(f"size(commonest) >= {min_overlap}")
        .selectExpr(
            "node",
            "key",
            "size",
            f"slice(commonest, {min_overlap}, {similarity.sketch_size}) AS values",
            f"company / {sketch_length} AS typicality",
        )
    )


def _load_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute the full ``shingles`` from text for candidate nodes, the only ones that need them."""
    candidate_texts = sparse_join(
        texts, candidates.select("key", "node"), ["key"], "inner"
    )
    return annotate(
        candidate_texts.select("node", "text").dropDuplicates(["node"]),
        "shingles ARRAY<BIGINT>",
        lambda batch: [build_shingle_sets(batch, similarity.shingle_words)],
    ).drop("text")


@dataclass(frozen=True)
class _LinkSearch:
    """Searches the posting lists for enough links to determine every connected component."""

    verifier: LinkVerifier
    percent: int
    keep: MaterializeFn

    def components(self, candidates: DataFrame, pivots: int) -> DataFrame:
        """Return the ``component`` of every ``node``, omitting nodes that are their own label."""
        postings = candidates.selectExpr(
            "explode(values) AS value", "node", "size", "typicality"
        )
        leader_expr = (
            "max_by(struct(node, size), struct(typicality, -size, node)) AS leader"
        )
        with_leaders = with_group_totals(
            postings, ["value"], "node", leader_expr, "count(*) AS members"
        )
        followers = self.keep(with_leaders.filter("node <> leader.node"))
        labels = _find_components(
            self.keep(self.verifier.links(self._leader_requests(followers)))
        )
        unresolved = self._relisted(
            _attach_components(followers.filter("members > 2"), labels)
        )
        while not unresolved.isEmpty():
            unresolved = self._unsettled(
                _attach_components(unresolved.select(_POSTING_COLUMNS), labels)
            )
            random_rank = f"shiftrightunsigned(xxhash64(node, {pivots}), 1) / pow(2, 63) * members"
            is_pivot = f"if(outsiders > {pivots}, {random_rank} <= {pivots}, component <> largest)"
            unresolved = unresolved.selectExpr("*", f"{is_pivot} AS pivot")
            links = self.keep(
                self.verifier.among(unresolved).links(self._pivot_requests(unresolved))
            )
            if not links.isEmpty():
                labels = _find_components(links.union(labels))
            unresolved = unresolved.filter(f"outsiders > {pivots} AND NOT pivot")
            pivots *= 16
        return labels

    def _leader_requests(self, followers: DataFrame) -> DataFrame:
        size_filter = f"100 * least(size, leader.size) >= {self.percent} * greatest(size, leader.size)"
        return (
            followers.filter(size_filter)
            .selectExpr("leader.node AS asker", "node", self.verifier.bucket)
            .groupBy("bucket", "asker")
            .agg(*exprs("collect_set(struct(node, node AS component)) AS partners"))
            .withColumnRenamed("asker", "node")
        )

    def _relisted(self, followers: DataFrame) -> DataFrame:
        """Reindex nodes by their full shingle sets where a posting list spans several components.

        If the rarest shingle two sets share is the n-th most frequent in one of them, their overlap
        is at most n, which meets the threshold only for sets of up to ``max_partner`` shingles.
        """
        mixed_expr = "min(component) < max(component) AS mixed"
        postings = self.keep(followers.select("value", "node", "component"))
        unresolved = with_group_totals(postings, ["value"], "node", mixed_expr).filter(
            "mixed"
        )
        nodes = self.keep(unresolved.select("node").distinct())
        shingle_sets = self.keep(
            sparse_join(self.verifier.sets, nodes, ["node"], "left_semi")
        )
        min_overlap = f"int(ceil(size * {self.percent} / 100))"
        max_partner_size = (
            f"{100 + self.percent}L * ({min_overlap} + rarer) div {self.percent} - size"
        )
        return self.keep(
            _find_shared_values(shingle_sets, "shingles", self.keep)
            .join(
                shingle_sets.selectExpr("node", "bigint(size(shingles)) AS size"),
                "node",
            )
            .selectExpr(
                "*",
                f"posexplode(slice(commonest, {min_overlap}, int(size))) AS (rarer, value)",
            )
            .selectExpr("value", "node", "size", f"{max_partner_size} AS max_partner")
        )

    def _pivot_requests(self, postings: DataFrame) -> DataFrame:
        by_bucket = postings.groupBy(
            "value", *exprs(self.verifier.bucket, "size AS their_size")
        ).agg(
            *exprs(
                "max(max_partner) AS their_max_partner",
                "collect_list(struct(node, max_partner, component, pivot)) AS others",
            )
        )
        is_candidate = (
            "size <= other.max_partner AND other.component <> component"
            " AND (other.node > node OR NOT other.pivot)"
        )
        partner_struct = (
            "named_struct('node', other.node, 'component', other.component)"
        )
        # Deduplicate by sorting, because array_distinct is quadratic on structs.
        distinct_partners = let(
            "met",
            "sort_array(flatten(found))",
            "filter(met, (other, n) -> n = 0 OR other <> met[n - 1])",
        )
        return (
            postings.filter("pivot")
            .join(by_bucket, "value")
            .filter("their_size <= max_partner AND size <= their_max_partner")
            .selectExpr(
                "bucket", "node", f"filter(others, other -> {is_candidate}) AS others"
            )
            .filter("size(others) > 0")
            .groupBy("bucket", "node")
            .agg(
                *exprs(
                    f"collect_set(transform(others, other -> {partner_struct})) AS found"
                )
            )
            .selectExpr("bucket", "node", f"{distinct_partners} AS partners")
        )

    def _unsettled(self, postings: DataFrame) -> DataFrame:
        """Return the postings of lists that span several components, with per-list statistics."""
        postings = self.keep(postings)
        list_stats = (
            postings.groupBy("value", "component")
            .agg(*exprs("count(*) AS members"))
            .groupBy("value")
            .agg(
                *exprs(
                    "max_by(component, struct(members, component)) AS largest",
                    "sum(members) - max(members) AS outsiders",
                    "sum(members) AS members",
                )
            )
            .filter("outsiders > 0")
        )
        return self.keep(lookup(postings, list_stats, ["value"], "inner"))


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.selectExpr("0 AS tenant", "node", "peer")
    return connected_components(edges, links.count() // _LINKS_PER_TASK + 1).drop(
        "tenant"
    )


def _attach_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "node", "left").selectExpr(
        *df.columns, "coalesce(component, node) AS component"
    )
