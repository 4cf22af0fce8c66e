"""Sample a corpus so that its tokens match target proportions by source, language and topic simultaneously.

Token counts are aggregated into cells, one per combination of column values. Iterative proportional
fitting (raking) then finds a factor for every value, such that sampling each cell with the product of its
factors yields all the target marginals. Cells, weights and factors are DataFrames, so columns may have
any cardinality. When they are measured to be small enough, the same algorithm runs on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions.schemas import field
from docferry.llm.columns import unique_column_name
from docferry.llm.tables import save
from docferry.operators.joins import MAX_BROADCAST_BYTES, fits_broadcast, salted_join

MAX_ITERATIONS = 1_000
# Raking stops when the maximum relative error is below TOLERANCE, or after PATIENCE iterations without progress.
TOLERANCE, PATIENCE = 1e-9, 50
# Targets are considered met if no relative error exceeds this.
CONVERGENCE_TOLERANCE = 1e-3


class TargetsNotMetError(ValueError):
    """Raking did not converge to the target proportions, most likely because they conflict."""


@dataclass(frozen=True)
class Target:
    """Target weights for the values of one column; they need not sum to 1."""

    weights: Mapping[str, float]
    # Combined weight of all unlisted values, including null.
    rest: float = 0.0


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture, with one DataFrame of ``value, factor, expected_tokens`` per column.

    Values not listed in a ``Target`` are grouped under null. ``miss`` is the maximum relative error
    between any value's expected tokens and its target.
    """

    targets: Mapping[str, Target | DataFrame]
    factors: Mapping[str, DataFrame]
    miss: float


def aggregate_token_counts(
    docs: DataFrame, columns: Sequence[str], tokens: str = "n_tokens"
) -> DataFrame:
    """Materialize token totals by ``columns``, usable as ``docs`` in ``tempered_target`` and ``fit_mixture``."""
    return save(
        docs.groupBy(*map(field, columns)).agg(
            F.sum(_token_count(tokens)).alias(tokens)
        )
    )


def tempered_target(
    docs: DataFrame, column: str, exponent: float, tokens: str = "n_tokens"
) -> DataFrame:
    """Weight each value by its token count raised to ``exponent``: 1 keeps the proportions, 0 makes them uniform.

    Returns one ``value, weight`` row for every value that has tokens, including null.
    """
    sizes = docs.groupBy(field(column).cast("string").alias("value")).agg(
        F.sum(_token_count(tokens)).alias("size")
    )
    return sizes.filter("size > 0").select(
        "value", F.pow("size", exponent).alias("weight")
    )


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target | DataFrame],
    keep_share: float,
    tokens: str = "n_tokens",
    max_bytes: int = MAX_BROADCAST_BYTES,
    last_prevails: bool = False,
) -> Mixture:
    """Fit sampling probabilities that retain ``keep_share`` of the tokens and meet all ``targets``.

    A target may be a DataFrame of ``value, weight``, in which null is an ordinary value. If the cells
    or a target exceed ``max_bytes``, raking runs on the executors, with the same result.

    Sampling is without replacement, so a value with too few tokens is sampled in full and its shortfall
    is redistributed proportionally. Raises ``TargetsNotMetError`` if the targets cannot all be met.
    With ``last_prevails``, the last column's target takes priority instead, and ``miss`` and ``expected_tokens``
    show how far the others deviate. Null or negative token counts are treated as zero; other columns are ignored.
    """
    if not 0 < keep_share <= 1:
        raise ValueError(
            f"keep_share must lie above 0 and not above 1, not {keep_share}"
        )
    strata = [
        _stratum(column, target).alias(f"stratum_{i}")
        for i, (column, target) in enumerate(targets.items())
    ]
    cells = save(docs.groupBy(*strata).agg(F.sum(_token_count(tokens)).alias("size")))
    weights = [
        _target_weights(docs.sparkSession, target) for target in targets.values()
    ]
    if all(fits_broadcast(df, max_bytes) for df in (cells, *weights)):
        factors, max_error = _rake_in_memory(cells, weights, keep_share)
    else:
        factors, max_error = _rake_distributed(cells, weights, keep_share, max_bytes)
    if max_error > CONVERGENCE_TOLERANCE and not last_prevails:
        raise TargetsNotMetError(
            f"a value of {', '.join(targets)} still misses its target by {max_error:.2%}"
        )
    return Mixture(targets, dict(zip(targets, factors, strict=True)), max_error)


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    id: str = "doc_id",
    seed: int = 0,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add each row's sampling ``probability`` and a ``sampled`` flag.

    A column's factors are broadcast if they fit in ``max_bytes``; otherwise a salted join shuffles the rows.

    Sampling uses a hash of the id and the seed, so it is deterministic across retries, and rows with equal
    or null ids get the same random number. Values with no target weight are never sampled. Text is not read,
    and a document without tokens is sampled like the rest of its cell. Existing columns with an output
    name are overwritten; all others are preserved. Empty input returns an empty DataFrame.
    """
    strata = [_stratum(column, target) for column, target in mixture.targets.items()]
    factors = [mixture.factors[column] for column in mixture.targets]
    can_broadcast = [fits_broadcast(df, max_bytes) for df in factors]
    probability_df = _with_probability(docs, strata, factors, can_broadcast, field(id))
    random_value = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"mixture {seed}"), field(id)), 11
    ) / float(2**53)
    return probability_df.withColumn("sampled", random_value < F.col("probability"))


def rake(
    values: np.ndarray, sizes: np.ndarray, weights: Sequence[np.ndarray], budget: float
) -> tuple[list[np.ndarray], list[np.ndarray], float]:
    """Return the fitted factors and expected tokens for each dimension, and the maximum relative error.

    Cell ``c`` has ``sizes[c]`` tokens and the value ``values[d][c]`` in dimension ``d``.
    """
    factors = [(dim_weights > 0).astype(float) for dim_weights in weights]

    def compute_marginals(dimension: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each value's expected tokens, in total and from cells with a probability below 1."""
        product = np.prod(
            [factor[value] for factor, value in zip(factors, values, strict=True)],
            axis=0,
        )
        cell_tokens = sizes * np.minimum(product, 1.0)
        parts = cell_tokens, cell_tokens * (product < 1)
        return tuple(
            np.bincount(values[dimension], part, len(weights[dimension])).astype(float)
            for part in parts
        )

    def fit_dimension(d: int, limit: float | None) -> float:
        expected, uncapped = compute_marginals(d)
        residual = targets[d] - expected
        adjustable = np.where(residual > 0, uncapped, expected)
        scale = 1 + np.divide(
            residual, adjustable, out=np.zeros_like(expected), where=adjustable > 0
        )
        if limit:
            factors[d] = np.where(
                factors[d] > 0, np.clip(factors[d] * scale, 1 / limit, limit), 0.0
            )
        return np.divide(
            np.abs(residual),
            targets[d],
            out=np.zeros_like(expected),
            where=targets[d] > 0,
        ).max()

    dimensions = range(len(weights))
    targets = [
        _allocate_budget(budget, weights[d], compute_marginals(d)[0])
        for d in dimensions
    ]
    max_error = _run_raking_iteration(dimensions, fit_dimension)
    return factors, [compute_marginals(d)[0] for d in dimensions], max_error


def _run_raking_iteration(
    dimensions: Sequence[int], fit_dimension: Callable[[int, float | None], float]
) -> float:
    """Iteratively fit each dimension and return the maximum remaining relative error.

    If the fit does not converge, the last dimension takes priority. ``fit_dimension`` updates a dimension's
    factors, unless its limit is None, and returns the maximum relative error from before the update.
    """

    def run_until_stable(active_dimensions: Sequence[int], limit: float) -> float:
        errors = []
        for _ in range(MAX_ITERATIONS):
            errors.append(max(fit_dimension(d, limit) for d in active_dimensions))
            if errors[-1] < TOLERANCE or (
                len(errors) > PATIENCE and errors[-1] > 0.999 * errors[-PATIENCE]
            ):
                break
        return errors[-1]

    # Clip the factors, since conflicting targets would make them diverge.
    if (max_error := run_until_stable(dimensions, 1e12)) > CONVERGENCE_TOLERANCE:
        run_until_stable(dimensions[-1:], 1e100)
        max_error = max(fit_dimension(d, None) for d in dimensions)
    return float(max_error)


def _rake_in_memory(
    cells: DataFrame, weights: Sequence[DataFrame], keep_share: float
) -> tuple[list[DataFrame], float]:
    """Run ``rake`` on the driver. The last index of each dimension is reserved for values without a weight."""
    weight_maps = [dict(df.orderBy("value").collect()) for df in weights]
    index_maps = [
        {value: index for index, value in enumerate(mapping)} for mapping in weight_maps
    ]
    encoded_cells = [
        (
            *(
                indices.get(value, len(indices))
                for indices, value in zip(index_maps, strata, strict=True)
            ),
            size,
        )
        for *strata, size in cells.collect()
    ]
    matrix = np.array(sorted(encoded_cells), dtype=np.int64).reshape(
        len(encoded_cells), len(weights) + 1
    )
    values = matrix[:, :-1].T
    sizes = matrix[:, -1].astype(float)
    *fitted, max_error = rake(
        values,
        sizes,
        [np.array([*mapping.values(), 0.0]) for mapping in weight_maps],
        keep_share * sizes.sum(),
    )
    factor_dfs = [
        _create_value_table(
            cells.sparkSession,
            list(mapping),
            factor=factors[:-1],
            expected_tokens=expected[:-1],
        )
        for mapping, factors, expected in zip(weight_maps, *fitted, strict=True)
    ]
    return factor_dfs, max_error


def _rake_distributed(
    cells: DataFrame, weights: Sequence[DataFrame], keep_share: float, max_bytes: int
) -> tuple[list[DataFrame], float]:
    """Run the ``rake`` algorithm with joins and aggregations, collecting only scalar aggregates to the driver."""
    dimensions = range(len(weights))
    strata = [F.col(f"stratum_{d}") for d in dimensions]
    factor_dfs = [
        df.withColumn("factor", (F.col("weight") > 0).cast("double")) for df in weights
    ]
    can_broadcast = [fits_broadcast(df, max_bytes) for df in factor_dfs]
    factor = F.col("factor")
    expected = F.col("reached")
    cell_tokens = F.col("size") * F.col("probability")

    def compute_marginals(d: int) -> DataFrame:
        probability_df = _with_probability(
            cells, strata, factor_dfs, can_broadcast, F.xxhash64(*strata)
        )
        uncapped = F.when(F.col("probability") < 1, cell_tokens)
        sums = probability_df.groupBy(strata[d]).agg(
            F.sum(cell_tokens).alias("reached"), F.sum(uncapped).alias("free")
        )
        return (
            factor_dfs[d]
            .join(sums, F.col("value").eqNullSafe(strata[d]), "left")
            .fillna(0.0, ["reached", "free"])
        )

    def fit_dimension(d: int, limit: float | None) -> float:
        residual = F.col("wanted") - expected
        adjustable = F.when(residual > 0, F.col("free")).otherwise(expected)
        scale = 1 + F.when(adjustable > 0, residual / adjustable).otherwise(0.0)
        clipped = (
            F.least(F.greatest(factor * scale, F.lit(1 / limit)), F.lit(limit))
            if limit
            else factor
        )
        updated = F.when(factor > 0, clipped).otherwise(0.0)
        error = F.try_divide(F.abs(residual), "wanted")
        factor_dfs[d] = save(
            compute_marginals(d).select(
                "value", "wanted", updated.alias("factor"), error.alias("miss")
            )
        )
        return factor_dfs[d].agg(F.max("miss")).first()[0] or 0.0

    budget = keep_share * (cells.agg(F.sum("size")).first()[0] or 0)
    for d in dimensions:
        available = save(compute_marginals(d))
        factor_dfs[d] = available.select(
            "value",
            "factor",
            _allocate_budget_column(budget, available).alias("wanted"),
        )
    max_error = _run_raking_iteration(dimensions, fit_dimension)
    return [
        save(
            compute_marginals(d).select(
                "value", "factor", expected.alias("expected_tokens")
            )
        )
        for d in dimensions
    ], max_error


def _allocate_budget(
    budget: float, weights: np.ndarray, available: np.ndarray
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, capping each value at its available tokens."""
    exhausted = (available == 0) | (weights == 0)
    while not exhausted.all():
        allocations = (
            weights * (budget - available[exhausted].sum()) / weights[~exhausted].sum()
        )
        overallocated = ~exhausted & (allocations > available)
        if not overallocated.any():
            return np.where(exhausted, available, allocations)
        exhausted |= overallocated
    return available


def _allocate_budget_column(budget: float, values: DataFrame) -> Column:
    """Build the Column equivalent of ``_allocate_budget`` from ``weight`` and ``reached`` (available tokens)."""
    weight = F.col("weight")
    available = F.col("reached")
    tokens_per_weight, previous_count = 0.0, None
    while True:
        is_active = (available > 0) & (weight * tokens_per_weight <= available)
        aggregations = (
            F.count_if(is_active),
            F.sum(F.when(is_active, weight)),
            F.sum(F.when(~is_active, available)),
        )
        count, active_weight, allocated = values.agg(*aggregations).first()
        if count in (0, previous_count):
            return F.least(weight * tokens_per_weight, available)
        tokens_per_weight = max(
            tokens_per_weight, (budget - (allocated or 0.0)) / active_weight
        )
        previous_count = count


def _with_probability(
    df: DataFrame,
    strata: Sequence[Column],
    factors: Sequence[DataFrame],
    can_broadcast: Sequence[bool],
    salt_by: Column,
) -> DataFrame:
    """Add ``probability``, the product of each row's factors capped at 1, using broadcast joins where allowed."""

    def to_null_safe_key(value: Column) -> Column:
        return F.coalesce(F.concat(F.lit("="), value), F.lit(""))

    # Wrap the input columns in a struct to avoid name collisions with the join columns.
    join_keys = [
        to_null_safe_key(stratum).alias(f"key_{d}") for d, stratum in enumerate(strata)
    ]
    joined = df.select(F.struct("*").alias("row"), salt_by.alias("spread"), *join_keys)
    product = F.lit(1.0)
    for d, factor_df in enumerate(factors):
        lookup = factor_df.select(
            to_null_safe_key(F.col("value")).alias(f"key_{d}"),
            F.col("factor").alias(f"factor_{d}"),
        )
        if can_broadcast[d]:
            joined = joined.join(F.broadcast(lookup), f"key_{d}", "left")
        else:
            joined = salted_join(joined, lookup, f"key_{d}", "spread", "left")
        product = product * F.coalesce(f"factor_{d}", F.lit(0.0))
    temp_column = unique_column_name(df, "product")
    joined = joined.select("row.*", product.alias(temp_column))
    return joined.withColumn(
        "probability", F.least(F.col(temp_column), F.lit(1.0))
    ).drop(temp_column)


def _target_weights(spark: SparkSession, target: Target | DataFrame) -> DataFrame:
    """Return one ``value, weight`` row for each stratum of the target."""
    if isinstance(target, Target):
        return _create_value_table(
            spark,
            [*target.weights, None],
            weight=[*target.weights.values(), target.rest],
        )
    weight = F.coalesce(F.sum(F.col("weight").cast("double")), F.lit(0.0))
    return save(
        target.groupBy(F.col("value").cast("string").alias("value")).agg(
            weight.alias("weight")
        )
    )


def _create_value_table(
    spark: SparkSession, values: Sequence[str | None], **numbers: Sequence[float]
) -> DataFrame:
    columns = {name: pa.array(column, pa.float64()) for name, column in numbers.items()}
    return spark.createDataFrame(
        pa.table({"value": pa.array(values, pa.string()), **columns})
    )


def _stratum(column: str, target: Target | DataFrame) -> Column:
    """Cast the column to string, mapping values not listed in a ``Target`` to null."""
    value = field(column).cast("string")
    return (
        F.when(value.isin(list(target.weights)), value)
        if isinstance(target, Target)
        else value
    )


def _token_count(tokens: str) -> Column:
    return F.greatest(field(tokens).cast("long"), F.lit(0))
