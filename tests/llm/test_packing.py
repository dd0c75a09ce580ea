import struct
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest

from leadline.llm import queries
from leadline.llm.genetic import Island, bin_count_lower_bound
from leadline.llm.packing import (
    GeneticSearchConfig,
    assemble_sequences,
    split_documents,
    pack_pieces,
)
from tests.llm.corpora import (
    collect_multiset,
    documents,
    edge_case_rows,
    stored,
    table,
    with_conflicting_columns,
)
from tests.llm.test_tokens import library


def reference_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*library(queries.TOKENIZER)(text or ""), 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_tokens), struct.pack(
                f"<{len(piece_tokens)}I", *piece_tokens
            )


def count_sequences(rows, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def test_crossover_injects_full_bins_and_reinserts_displaced_items_by_best_fit():
    island = Island(np.array([6, 4, 5, 5, 3, 3]), 10, [0])
    child = island.cross(
        np.array([0, 1, 1, 2, 0, 3]), donor=np.array([0, 0, 1, 1, 2, 3])
    )
    bins = {
        frozenset(np.flatnonzero(child == bin_id).tolist()) for bin_id in set(child)
    }
    assert bins == {frozenset({0, 1}), frozenset({2, 3}), frozenset({4, 5})}


@pytest.mark.parametrize(
    ("lengths", "fewest"),
    [([5, 5, 5], 2), ([6, 6, 6], 3), ([7, 7, 4, 4, 4], 4), ([10, 1], 2)],
)
def test_bin_count_lower_bound(lengths, fewest):
    assert bin_count_lower_bound(np.array(lengths), 10) == fewest


def test_genetic_search_beats_best_fit_decreasing_and_is_deterministic(uncoalesced):
    lengths = np.random.default_rng(0).integers(20, 101, 900)
    pieces_df = table(
        uncoalesced, enumerate(lengths.tolist()), "item BIGINT, length BIGINT"
    )
    config = GeneticSearchConfig(shard_pieces=450)
    packed_rows = pack_pieces(pieces_df, 150, config).collect()
    assert sorted(row.item for row in packed_rows) == list(range(900))
    greedy_bin_count = Island(lengths, 150, [0]).founder().max() + 1
    assert count_sequences(packed_rows, 150) <= min(
        greedy_bin_count - 2, bin_count_lower_bound(lengths, 150) + 2
    )
    assert sorted(pack_pieces(pieces_df, 150, config).collect()) == sorted(packed_rows)


def test_small_inputs_reach_brute_force_optimum():
    def min_bin_count(lengths, loads=()):
        if not lengths:
            return len(loads)
        first, *rest = lengths
        feasible_bins = (n for n, load in enumerate(loads) if load + first <= 30)
        updated_loads = (
            (*loads[:n], loads[n] + first, *loads[n + 1 :]) for n in feasible_bins
        )
        return min(
            min_bin_count(rest, candidate)
            for candidate in (*updated_loads, (*loads, first))
        )

    n_improved = 0
    for lengths in np.random.default_rng(0).integers(6, 17, (100, 9)):
        island = Island(lengths, 30, [0])
        best = island.evolve(
            [island.founder()],
            GeneticSearchConfig.population,
            GeneticSearchConfig.generations,
        )[0]
        assert np.bincount(best, lengths).max() <= 30
        assert best.max() + 1 == min_bin_count(lengths.tolist())
        n_improved += best.max() < island.founder().max()
    assert n_improved >= 5


def test_default_config_packs_hard_full_shard_near_lower_bound(spark):
    lengths = np.random.default_rng(0).integers(
        273, 1366, GeneticSearchConfig.shard_pieces
    )
    pieces_df = with_conflicting_columns(
        table(spark, zip(lengths.tolist()), "given BIGINT")
    )
    pieces_df = pieces_df.select(
        pieces_df.given.alias("length"), "offset", "sequence_id", "piece"
    )
    packed_df = pack_pieces(pieces_df)
    assert packed_df.columns == ["length", "piece", "sequence_id", "offset"]
    assert (
        count_sequences(packed_df.collect(), 2048)
        <= bin_count_lower_bound(lengths, 2048) + 1
    )


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [*edge_case_rows(), *[(7, "one hot document")] * 500]
    pieces_df = split_documents(documents(spark, rows), queries.TOKENIZER, 512)
    packed_df = pack_pieces(pieces_df, 512, GeneticSearchConfig(shard_pieces=100))
    expected = list(reference_pieces(rows, 512))
    assert collect_multiset(packed_df, *pieces_df.columns) == Counter(expected)
    count_sequences(packed_df.collect(), 512)
    unpacked = Counter(
        (doc_id, row.token_ids[4 * start : 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 512])
    )
    assert unpacked == Counter((piece[0], piece[-1]) for piece in expected)


def test_document_at_exact_capacity_is_not_split(spark):
    pieces_df = split_documents(
        documents(spark, [(1, "a b c"), (2, "a b c d")]), queries.TOKENIZER, 4
    )
    assert sorted(collect_multiset(pieces_df, "doc_id", "start", "length")) == [
        (1, 0, 4),
        (2, 0, 4),
        (2, 4, 1),
    ]


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert queries.packing_layout(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, [(0,), (None,), (11,), (10,)], "length BIGINT"), 10)


def test_sample_packs_into_near_minimal_sequence_count(spark, sample):
    packed_rows = queries.packed_documents(spark, sample).collect()
    pieces = list(reference_pieces(stored(sample, "documents", "doc_id", "text"), 2048))
    assert Counter(r[:5] for r in packed_rows) == Counter(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )
    assert (
        count_sequences(packed_rows, 2048)
        <= ceil(sum(piece[3] for piece in pieces) / 2048) + 1
    )
