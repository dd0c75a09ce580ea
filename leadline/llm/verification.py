"""Verify candidate document pairs without shuffling a shingle set once per pair.

Documents are hashed into buckets of bounded size. A request compares one document with a list of
partners in one bucket, so its values are shuffled to that bucket once, regardless of the number of
partners. Buckets are assigned to tasks round-robin, because hash partitioning so few keys would
cause skew.
"""

from collections.abc import Callable, Iterator
from copy import copy
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from leadline.llm.corpus import Columns, map_batches
from leadline.llm.sketches import (
    SimilarityConfig,
    intersection_and_union_sizes,
    count_union_sketch_matches,
)
from leadline.llm.words import to_list_array
from leadline.operators.bloom import BloomFilter
from leadline.session import get_shuffle_partitions

Test = Callable[[np.ndarray, list[np.ndarray]], np.ndarray]

_REQUESTS_SCHEMA = "bucket BIGINT, node BIGINT, partners ARRAY<STRUCT<node: BIGINT, component: BIGINT>>"
_SHINGLES_PER_BUCKET = 1 << 20


class LinkVerifier:
    """Verifies links against a materialized table of each candidate ``node``'s full ``shingles``."""

    def __init__(
        self, sets: DataFrame, n_shingles: int, similarity: SimilarityConfig
    ) -> None:
        self.sets = sets
        self._similarity = similarity
        n_cores = sets.sparkSession.sparkContext.defaultParallelism
        n_buckets = max(2 * n_cores, ceil(n_shingles / _SHINGLES_PER_BUCKET))
        self.bucket = f"pmod(xxhash64(node), {n_buckets}) AS bucket"
        self._tasks = min(n_buckets, get_shuffle_partitions(sets.sparkSession))

    def among(self, nodes: DataFrame) -> Self:
        """Return a verifier for requests limited to ``nodes``, Bloom-filtered to shuffle less."""
        verifier = copy(self)
        verifier.sets = self.sets.filter(
            BloomFilter(nodes, ["node"], nodes.count()).may_hold()
        )
        return verifier

    def links(self, requests: DataFrame) -> DataFrame:
        """Return an edge from each ``node`` to each component (``peer``) with a verified match."""
        sketch_size = self._similarity.sketch_size
        min_percent = self._similarity.min_percent
        min_matches = self._similarity.min_matches

        def is_likely_similar(
            sketch: np.ndarray, others: list[np.ndarray]
        ) -> np.ndarray:
            matches, sample_sizes = count_union_sketch_matches(
                sketch, others, sketch_size
            )
            return sketch_size * matches >= min_matches * sample_sizes

        def is_similar(shingles: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
            intersection, union = intersection_and_union_sizes(shingles, others)
            return 100 * intersection >= min_percent * union

        candidates = self._passing(
            requests, f"slice(shingles, 1, {sketch_size})", is_likely_similar
        )
        verified = self._passing(candidates, "shingles", is_similar)
        return verified.selectExpr(
            "node", "explode(array_distinct(partners.component)) AS peer"
        )

    def _passing(
        self, requests: DataFrame, values_expr: str, predicate: Test
    ) -> DataFrame:
        """Filter each request's partners by ``predicate``, dropping requests with none left."""

        def filter_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            current_bucket, lookup = None, {}
            for batch in batches:
                rows, matches = [], []
                for row, (bucket, node, hashes, partners) in enumerate(
                    zip(*batch.columns)
                ):
                    if bucket != current_bucket:
                        current_bucket, lookup = bucket, {}
                    if not partners.is_valid:
                        lookup[node.as_py()] = hashes.values.to_numpy()
                        continue
                    others = [
                        lookup[partner] for partner in partners.values.field(0).tolist()
                    ]
                    if (mask := predicate(hashes.values.to_numpy(), others)).any():
                        rows.append(row)
                        matches.append(partners.values.filter(mask))
                if rows:
                    filtered = to_list_array(
                        np.array(list(map(len, matches))), pa.concat_arrays(matches)
                    )
                    yield batch["bucket"].take(rows), batch["node"].take(rows), filtered

        build_rows = self.sets.selectExpr(self.bucket, "node", f"{values_expr} AS held")
        probe_rows = requests.join(build_rows.drop("bucket"), "node")
        sorted_rows = (
            build_rows.unionByName(probe_rows, allowMissingColumns=True)
            .repartitionById(self._tasks, expr("int(bucket)"))
            .sortWithinPartitions("bucket", isnotnull("partners"))
        )
        return map_batches(sorted_rows, _REQUESTS_SCHEMA, filter_partners)
