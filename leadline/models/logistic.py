"""Binary logistic regression with weights in a DataFrame, for models too large for the driver.

MLlib broadcasts all weights and collects the full gradient in every iteration. Here each block of
examples is joined to only the weights it uses, and only dot products are collected. This is
vector-free L-BFGS, from Chen, Wang and Zhou, "Large-scale L-BFGS using MapReduce" (2014).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    expr,
    monotonically_increasing_id,
    unwrap_udt,
)

from leadline.functions.sql import exprs, literal
from leadline.operators.joins import lookup
from leadline.session import checkpoint, get_shuffle_partitions

_INTERCEPT_INDEX = -1
_BLOCK_ROWS = 1 << 17
# Number of recent iterates whose differences are used to estimate curvature.
_LBFGS_HISTORY_POINTS = 7
# A step must achieve at least this fraction of the loss decrease predicted by its slope.
_ARMIJO_CONSTANT = 1e-4


def fit_weights(
    examples: DataFrame, prior_precision: float, tolerance: float, max_iterations: int
) -> DataFrame:
    """Fit a ``weight`` per ``feature`` from sparse ``_features``, ``label`` and sample ``weight``.

    Every weight except the intercept has a Gaussian prior. The fit converges once the relative
    loss decrease over three steps is within ``tolerance``. Shuffle volume is lowest when adjacent
    rows share features.
    """
    blocks = _pack_blocks(
        examples.select(*_features_with_intercept(), "label", "weight")
    )
    # The weights are co-partitioned with the blocks, so the blocks are shuffled only once.
    num_partitions = min(get_shuffle_partitions(blocks.sparkSession), blocks.count())
    blocks = blocks.repartition(num_partitions, "block").persist()
    try:
        state = _initialize_weights(blocks, prior_precision)
        history, losses, trial, step, slope = [], [], "origin", 1.0, 0.0
        for n in range(max_iterations):
            history_cols = [f"{prefix}{i}" for prefix in "wg" for i in history]
            state = state.selectExpr(
                "feature", "blocks", "scale", "prior", *history_cols, f"{trial} AS w"
            )
            state = _evaluate_loss_and_gradient(state, blocks, num_partitions)
            state = state.withColumnsRenamed({"w": f"w{n}", "g": f"g{n}"})
            new_history = [*history, n][-_LBFGS_HISTORY_POINTS:]
            loss, gram = _loss_and_gram_matrix(state, _lbfgs_basis(new_history))
            if history and loss > losses[-1] + _ARMIJO_CONSTANT * step * slope:
                step /= 3
            else:
                history, losses, step = new_history, [*losses, loss], 1.0
                coeffs = _lbfgs_direction(gram)
                slope = coeffs @ gram[-1]
                improvement = losses[-4] - loss if len(losses) > 3 else np.inf
                if improvement <= tolerance * loss or -slope <= tolerance**2 * loss:
                    return state.selectExpr("feature", f"w{n} * scale AS weight")
                terms = zip(coeffs.tolist(), _lbfgs_basis(history), strict=True)
                direction = " + ".join(
                    f"{literal(coeff)} * ({vector})" for coeff, vector in terms
                )
            trial = f"w{history[-1]} + {literal(step)} * ({direction})"
    finally:
        blocks.unpersist()
    raise RuntimeError(f"the fit did not converge in {max_iterations} iterations")


def with_probabilities(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace ``_features`` with class probabilities (``chances``), ignoring unseen features."""
    indexed = df.select(
        "*", *_features_with_intercept(), monotonically_increasing_id().alias("_row")
    )
    indexed = checkpoint(indexed.drop("_features"))
    terms = indexed.selectExpr(
        "_row", "inline(arrays_zip(_indices, _values)) AS (feature, value)"
    )
    margins = (
        lookup(terms, weights, ["feature"], "inner")
        .groupBy("_row")
        .agg(*exprs("sum(value * weight) AS _margin"))
    )
    probabilities = expr("array(1 / (1 + exp(_margin)), 1 / (1 + exp(-_margin)))")
    scored = indexed.join(margins, "_row").withColumn("chances", probabilities)
    return scored.drop("_row", "_indices", "_values", "_margin")


def _features_with_intercept() -> list[Column]:
    """Return the sparse feature indices and values, with the intercept appended."""
    sparse = unwrap_udt("_features")
    return [
        array_append(sparse["indices"], _INTERCEPT_INDEX).alias("_indices"),
        array_append(sparse["values"], 1.0).alias("_values"),
    ]


def _pack_blocks(examples: DataFrame) -> DataFrame:
    """Pack consecutive examples into blocks of binary arrays.

    Each block lists its distinct ``features`` and their weighted sums of squares (``mass``).
    """

    def build_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        indices, values, labels, weights = pa.Table.from_batches(batches).columns
        sizes = pc.list_value_length(indices).to_numpy()
        weights = weights.to_numpy()
        values = pc.list_flatten(values).to_numpy()
        features, positions = np.unique(
            pc.list_flatten(indices).to_numpy(), return_inverse=True
        )
        block = {
            "features": features.astype(np.int32),
            "mass": np.bincount(positions, np.repeat(weights, sizes) * values**2),
            "positives": (weights * labels.to_numpy()).sum(),
            "sizes": sizes.astype(np.int32).tobytes(),
            "places": positions.astype(np.int32).tobytes(),
            "amounts": values.astype(np.float32).tobytes(),
            "labels": labels.to_numpy().astype(np.int8).tobytes(),
            "weights": weights.tobytes(),
        }
        return pa.RecordBatch.from_pylist([block])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= _BLOCK_ROWS:
                yield build_block(buffered)
                buffered = []
        if buffered:
            yield build_block(buffered)

    schema = """features ARRAY<INT>, mass ARRAY<DOUBLE>, positives DOUBLE, sizes BINARY,
        places BINARY, amounts BINARY, labels BINARY, weights BINARY"""
    blocks = examples.mapInArrow(pack_partition, schema).withColumn(
        "block", monotonically_increasing_id()
    )
    return checkpoint(blocks)


def _initialize_weights(blocks: DataFrame, prior_precision: float) -> DataFrame:
    """Return each feature's block IDs, prior, preconditioning ``scale`` and initial weight."""
    base_rate = blocks.selectExpr("sum(positives) / sum(mass[0])").first()[0]
    intercept = literal(float(np.log(base_rate / (1 - base_rate))))
    return (
        blocks.selectExpr(
            "block", "inline(arrays_zip(features, mass)) AS (feature, mass)"
        )
        .groupBy("feature")
        .agg(*exprs("collect_list(block) AS blocks", "sum(mass) AS mass"))
        .selectExpr(
            "*",
            f"if(feature = {_INTERCEPT_INDEX}, 0D, {literal(prior_precision)}) AS prior",
        )
        .selectExpr(
            "*",
            f"1 / sqrt({literal(base_rate * (1 - base_rate))} * mass + prior) AS scale",
        )
        .selectExpr(
            "*", f"if(feature = {_INTERCEPT_INDEX}, {intercept} / scale, 0) AS origin"
        )
    )


def _evaluate_loss_and_gradient(
    state: DataFrame, blocks: DataFrame, num_partitions: int
) -> DataFrame:
    """Add the gradient ``g`` at the scaled weights ``w``, and partial sums of the ``loss``."""

    def compute_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        dtypes = [np.int32, np.int32, np.float32, np.int8, np.float64]
        for feature_weights, *arrays in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            buffers = (array.as_buffer() for array in arrays)
            sizes, positions, values, labels, sample_weights = map(
                np.frombuffer, buffers, dtypes
            )
            features, coeffs = (
                field.to_numpy() for field in feature_weights.values.flatten()
            )
            order = np.argsort(features)
            margins = np.add.reduceat(
                coeffs[order][positions] * values, np.cumsum(sizes) - sizes
            )
            log_normalisers = np.logaddexp(0, margins)
            errors = sample_weights * (np.exp(margins - log_normalisers) - labels)
            gradient = np.bincount(positions, np.repeat(errors, sizes) * values)
            losses = np.zeros(len(features))
            losses[0] = (sample_weights * (log_normalisers - labels * margins)).sum()
            yield pa.record_batch(
                {"feature": features[order], "slope": gradient, "loss": losses}
            )

    block_weights = (
        state.selectExpr(
            "explode(blocks) AS block", "struct(feature, w * scale) AS weight"
        )
        .repartition(num_partitions, "block")
        .groupBy("block")
        .agg(*exprs("collect_list(weight) AS sent"))
    )
    gradients = (
        blocks.join(block_weights.hint("shuffle_hash"), "block")
        .select("sent", "sizes", "places", "amounts", "labels", "weights")
        .mapInArrow(compute_gradients, "feature INT, slope DOUBLE, loss DOUBLE")
        .groupBy("feature")
        .agg(*exprs("sum(slope) AS slope", "sum(loss) AS loss"))
    )
    penalised = ["(slope + prior * w * scale) * scale AS g"]
    penalised.append("loss + prior * pow(w * scale, 2) / 2 AS loss")
    joined = state.join(gradients.hint("shuffle_hash"), "feature")
    return checkpoint(joined.selectExpr(*state.columns, *penalised))


def _lbfgs_basis(history: list[int]) -> list[str]:
    """Return SQL expressions for the weight deltas, gradient deltas and latest gradient."""
    deltas = [
        f"{prefix}{b} - {prefix}{a}" for prefix in "wg" for a, b in pairwise(history)
    ]
    return [*deltas, f"g{history[-1]}"]


def _loss_and_gram_matrix(
    state: DataFrame, basis: list[str]
) -> tuple[float, np.ndarray]:
    """Return the total loss and the pairwise dot products of the basis vectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + len(basis) ** 2)
        for batch in batches:
            columns = np.array([column.to_numpy() for column in batch.columns])
            sums += np.append(
                columns[0].sum(), np.einsum("in,jn", columns[1:], columns[1:])
            )
        yield pa.record_batch({"sums": [sums]})

    vectors = state.selectExpr(
        "loss", *(f"{vector} AS v{n}" for n, vector in enumerate(basis))
    )
    partial_sums = vectors.mapInArrow(
        compute_partial_sums, "sums ARRAY<DOUBLE>"
    ).collect()
    sums = np.sum([row.sums for row in partial_sums], axis=0)
    return sums[0], sums[1:].reshape(len(basis), -1)


def _lbfgs_direction(gram: np.ndarray) -> np.ndarray:
    """Compute the search direction as basis coefficients, using the two-loop recursion."""
    num_steps = len(gram) // 2
    pairs = [(s, s + num_steps) for s in range(num_steps) if gram[s, s + num_steps] > 0]
    coeffs, alphas = -np.eye(len(gram))[-1], {}
    for s, y in reversed(pairs):
        alphas[s] = gram[s] @ coeffs / gram[s, y]
        coeffs[y] -= alphas[s]
    if pairs:
        s, y = pairs[-1]
        coeffs *= gram[s, y] / gram[y, y]
    for s, y in pairs:
        coeffs[s] += alphas[s] - gram[y] @ coeffs / gram[s, y]
    return coeffs
