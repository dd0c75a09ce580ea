"""Bin packing of tokenized documents into as few training sequences as possible.

Only documents longer than a sequence are split. Pieces that fill a whole sequence skip the search.
The rest are hash-partitioned into shards of bounded size, so every shard has the same length
distribution regardless of input skew. Each shard is packed by an island-model genetic algorithm,
with the islands running in separate tasks. Between epochs, a shuffle migrates each island's best
packing to the next island in the ring. A shard stops when it reaches its lower bound or when no
island reduces its sequence count during an epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leadline.functions.sql import exprs, explode_variants
from leadline.llm.corpus import TEXT, Columns, map_batches, split_text_batches
from leadline.llm.encoders import ENCODING_BATCH_BYTES, ID_BYTES, broadcast_encoder
from leadline.llm.genetic import Island
from leadline.llm.tokens import ChunkingConfig, encode_documents
from leadline.llm.words import (
    sizes_to_offsets,
    to_binary_array,
    to_list_array,
    concat_ranges,
    utf8_bytes,
)
from leadline.operators.rows import union_by_name
from leadline.session import checkpoint, get_shuffle_partitions

_PIECES_SCHEMA = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, token_ids BINARY"
)
_PACKINGS_SCHEMA = """shard BIGINT, island INT, lengths ARRAY<INT>, packings ARRAY<ARRAY<INT>>,
    gained BOOLEAN, optimal BOOLEAN"""


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Genetic search parameters. ``generations`` is the number of generations between migrations.

    Each shard wastes half a sequence on average due to rounding.
    """

    shard_pieces: int = 32_768
    islands: int = 3
    generations: int = 12
    population: int = 6
    seed: int = 0


def split_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    eos_id: int = 0,
    chunking: ChunkingConfig = ChunkingConfig(chars=1 << 18),
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``token_ids`` (little-endian uint32). A null or empty text yields one piece containing only
    ``eos_id``. Every row is a document, even with a null or duplicate id; other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches, ENCODING_BATCH_BYTES):
            data, offsets = utf8_bytes(
                encode_documents(get_encoder(), batch["text"], chunking)
            )
            token_ids = np.insert(
                np.frombuffer(data, np.uint32), offsets[1:] // ID_BYTES, eos_id
            )
            doc_lengths = np.diff(offsets) // ID_BYTES + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            pieces = to_binary_array(
                token_ids.astype("<u4", copy=False),
                sizes_to_offsets(lengths) * ID_BYTES,
            )
            yield batch["doc_id"].take(
                doc_indices
            ), piece_indices, piece_indices * capacity, lengths, pieces

    return map_batches(
        docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text"),
        _PIECES_SCHEMA,
        tokenize_and_split,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    config: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Pack pieces contiguously by ``length``, adding ``sequence_id`` and ``offset`` to every row.

    Existing columns with those names are replaced; all others are preserved. Duplicate rows are
    separate pieces, and empty input gives empty output. Raises ``ValueError`` if a length is not
    between 1 and ``capacity``. No shard uses more sequences than best-fit decreasing would. Ties in
    length are broken by input order, so placement is deterministic for the same rows in the same
    partitions.
    """
    piece_structs = pieces.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS piece"
    )
    items = checkpoint(
        piece_structs.selectExpr("piece", "monotonically_increasing_id() AS item")
    )
    n_partial, n_invalid = items.selectExpr(
        f"count_if(piece.length < {capacity})",
        f"count_if((piece.length BETWEEN 1 AND {capacity}) IS NOT TRUE)",
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces do not have a length between 1 and {capacity}"
        )
    partial_pieces = items.filter(f"piece.length < {capacity}")
    n_shards = max(1, ceil(n_partial / config.shard_pieces))
    placements = _search_placements(partial_pieces, n_shards, capacity, config)
    packed = partial_pieces.join(placements, "item").select(
        "piece", "sequence_id", "offset"
    )
    full_pieces = items.filter(f"piece.length = {capacity}").selectExpr(
        "piece", "item", "0L"
    )
    return packed.union(full_pieces).select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces_expr = (
        "sort_array(collect_list(struct(offset, doc_id, token_ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(*exprs(sorted_pieces_expr))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (ids, piece) -> concat(ids, piece)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _search_placements(
    items: DataFrame, n_shards: int, capacity: int, config: GeneticSearchConfig
) -> DataFrame:
    """Return the ``sequence_id`` and ``offset`` of each ``item`` in its shard's best packing."""
    shards = checkpoint(
        items.groupBy(*exprs(f"pmod(xxhash64(item), {n_shards}) AS shard"))
        .agg(
            *exprs(
                "sort_array(collect_list(struct(item, int(piece.length) AS length))) AS held"
            )
        )
        .selectExpr("shard", "held.item AS items", "held.length AS lengths")
    )
    islands = shards.selectExpr(
        "shard",
        f"explode(sequence(0, {config.islands - 1})) AS island",
        "lengths",
        "CAST(array() AS ARRAY<ARRAY<INT>>) AS packings",
    )
    n_partitions = min(
        n_shards * config.islands, get_shuffle_partitions(items.sparkSession)
    )
    converged = []
    shard_window = "OVER (PARTITION BY shard)"
    continue_expr = f"bool_or(gained) {shard_window} AND NOT bool_or(optimal) {shard_window} AS going_on"
    while not converged or not islands.isEmpty():
        evolved = _evolve(
            _migrate(islands, config.islands, n_partitions),
            len(converged),
            capacity,
            config,
        )
        with_status = checkpoint(evolved.selectExpr("*", continue_expr))
        converged.append(with_status.filter("NOT going_on"))
        islands = with_status.filter("going_on")
    bin_window = "OVER (PARTITION BY shard, bin ORDER BY item)"
    return (
        union_by_name(converged)
        .groupBy("shard")
        .agg(*exprs("min_by(packings[0], (array_max(packings[0]), island)) AS bins"))
        .join(shards, "shard")
        .selectExpr(
            "shard", "inline(arrays_zip(items, lengths, bins)) AS (item, length, bin)"
        )
        .selectExpr(
            "item",
            f"first(item) {bin_window} AS sequence_id",
            f"sum(length) {bin_window} - length AS offset",
        )
    )


def _migrate(islands: DataFrame, n_islands: int, n_partitions: int) -> DataFrame:
    """Copy each island's best packing into the population of the next island in the ring."""
    routes = [
        {"home": "island", "travellers": "packings"},
        {"home": f"(island + 1) % {n_islands}", "travellers": "slice(packings, 1, 1)"},
    ]
    return (
        islands.selectExpr("shard", "lengths", explode_variants(routes))
        .repartition(n_partitions, "shard", "home")
        .groupBy("shard", "home")
        .agg(*exprs("first(lengths)", "sort_array(flatten(collect_list(travellers)))"))
        .toDF("shard", "island", "lengths", "packings")
    )


def _evolve(
    islands: DataFrame, epoch: int, capacity: int, config: GeneticSearchConfig
) -> DataFrame:
    """Run one epoch. The search is seeded, so a retried task produces the same packings."""

    def evolve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard, island_id, lengths, packings in zip(*batch.columns, strict=True):
                seed = config.seed, shard.as_py(), island_id.as_py(), epoch
                island = Island(lengths.values.to_numpy(), capacity, seed)
                parents = [packing.values.to_numpy() for packing in packings] or [
                    island.founder()
                ]
                population = island.evolve(
                    parents, config.population, config.generations
                )
                new_packings = to_list_array(
                    np.full(len(population), len(lengths)), np.concatenate(population)
                )
                last_bin = population[0].max()
                status_flags = [last_bin < min(map(np.max, parents))], [
                    last_bin < island.fewest
                ]
                yield [shard], [island_id], [lengths], to_list_array(
                    np.array([len(population)]), new_packings
                ), *status_flags

    return map_batches(islands, _PACKINGS_SCHEMA, evolve_partition)
