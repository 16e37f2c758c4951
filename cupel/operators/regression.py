"""Ridge regression on a few numeric features and a set of tags."""

import sys
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.tags import tag_set
from cupel.operators.joins import skew_join
from cupel.operators.tags import aggregate_by_tags
from cupel.sources.scratch import materialize

# Pickle the solver by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INTERCEPT = "intercept"

_COEFFICIENT_SCHEMA = "is_tag boolean, term string, coefficient double, rows bigint"


def fit_ridge(
    df: DataFrame,
    label: Column,
    numeric_features: Mapping[str, Column],
    tags: Column,
    *,
    by: Sequence[str] = (),
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a model per group, minimising squared error plus ``penalty`` times squared coefficients.

    Output columns are ``by``, ``is_tag``, ``term``, ``coefficient`` and ``rows`` (the number of rows
    with that term). Features are not scaled and the intercept is not penalised. Values and tags
    must not be null.

    Spark sums the pairwise products of all terms in one pass. One task per group then solves the
    sparse normal equations, which have one entry per co-occurring tag pair regardless of row count.
    """
    values = [
        F.lit(1.0),
        *(value.cast("double") for value in (*numeric_features.values(), label)),
    ]
    products = {
        f"p{i}_{j}": values[i] * values[j]
        for i, j in combinations_with_replacement(range(len(values)), 2)
    }
    tag_set_sums = df.groupBy(*by, tag_set(tags).alias("tags")).agg(
        *(F.sum(product).alias(name) for name, product in products.items())
    )
    sums = aggregate_by_tags(tag_set_sums, by, "tags", list(products))
    terms = [INTERCEPT, *numeric_features]

    def solve(group_sums: pa.Table) -> pa.Table:
        model = _solve_ridge(group_sums, terms, penalty)
        return pa.table(
            {key: pa.repeat(group_sums[key][0], len(model["term"])) for key in by}
            | model
        )

    schema = (
        "".join(f"`{key}` {dtype}, " for key, dtype in sums.select(*by).dtypes)
        + _COEFFICIENT_SCHEMA
    )
    return materialize(sums.groupBy(*by).applyInArrow(solve, schema))


def predict(
    df: DataFrame,
    keys: Sequence[str],
    model: DataFrame,
    numeric_features: Mapping[str, Column],
    tags: Column,
) -> DataFrame:
    """Score rows with an ungrouped model, returning ``keys`` and ``prediction``.

    ``keys`` must uniquely identify each row. Unseen tags are ignored, and an empty model predicts
    null.
    """

    def build_term(is_tag: bool, name: str | Column, value: float | Column) -> Column:
        fields = {"is_tag": is_tag, "term": name, "_value": F.lit(value).cast("double")}
        return F.struct(
            *(F.lit(field_value).alias(field) for field, field_value in fields.items())
        )

    numeric_terms = F.array(
        *(
            build_term(False, *item)
            for item in {INTERCEPT: 1.0, **numeric_features}.items()
        )
    )
    tag_terms = F.transform(tag_set(tags), lambda tag: build_term(True, tag, 1.0))
    terms = df.select(*keys, F.inline(F.concat(numeric_terms, tag_terms)))
    return (
        skew_join(terms, model.drop("rows"), ["is_tag", "term"], "left")
        .groupBy(*keys)
        .agg(F.sum(F.col("_value") * F.col("coefficient")).alias("prediction"))
    )


def conjugate_gradients(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve a sparse, symmetric positive definite system by the conjugate gradient method.

    The matrix is in coordinate (COO) format, with only one entry of each symmetric pair given.
    Raises ``ArithmeticError`` if the solver does not converge.
    """
    size = len(rhs)
    on_diagonal = row_indices == col_indices
    scale = np.bincount(row_indices[on_diagonal], values[on_diagonal], size) ** -0.5
    values = values * scale[row_indices] * scale[col_indices] / (1 + on_diagonal)
    solution, residual = np.zeros(size), rhs * scale
    direction, error = residual, residual @ residual
    tolerance = error * 1e-28
    for _ in range(100 + 10 * size):
        if error <= tolerance:
            return solution * scale
        matvec = np.bincount(row_indices, values * direction[col_indices], size)
        matvec += np.bincount(col_indices, values * direction[row_indices], size)
        step = error / (direction @ matvec)
        solution = solution + step * direction
        residual = residual - step * matvec
        error, previous_error = residual @ residual, error
        direction = residual + error / previous_error * direction
    raise ArithmeticError(
        "the normal equations did not converge; are all values finite?"
    )


def _solve_ridge(sums: pa.Table, terms: Sequence[str], penalty: float) -> dict:
    """Solve for one group's coefficients, ordered as numeric terms followed by tags."""
    (total,) = sums.filter(pc.field("tag_a").is_null()).to_pylist()
    pair_sums = sums.filter(pc.field("tag_a").is_valid())
    tag_sums = pair_sums.filter(pc.field("tag_a") == pc.field("tag_b")).sort_by("tag_a")
    tags = tag_sums["tag_a"].combine_chunks()
    label_index = len(terms)
    coef_indices = np.arange(len(terms) + len(tags))

    def get_tag_indices(column: str) -> np.ndarray:
        return len(terms) + pc.index_in(pair_sums[column], tags).to_numpy()

    entries = [(get_tag_indices("tag_a"), get_tag_indices("tag_b"), pair_sums["p0_0"])]
    entries.append((coef_indices[1:], coef_indices[1:], penalty))
    for i in range(len(terms)):
        entries += [([i], j, total[f"p{i}_{j}"]) for j in range(i, len(terms))]
        entries.append((i, coef_indices[len(terms) :], tag_sums[f"p0_{i}"]))
    matrix = map(
        np.concatenate, zip(*(np.broadcast_arrays(*entry) for entry in entries))
    )
    rhs = np.append(
        [total[f"p{i}_{label_index}"] for i in range(label_index)],
        tag_sums[f"p0_{label_index}"],
    )
    return {
        "is_tag": coef_indices >= len(terms),
        "term": [*terms, *tags.to_pylist()],
        "coefficient": conjugate_gradients(*matrix, rhs),
        "rows": np.append([total["p0_0"]] * len(terms), tag_sums["p0_0"]).astype(
            np.int64
        ),
    }
