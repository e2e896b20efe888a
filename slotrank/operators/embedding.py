"""Item embeddings by truncated singular value decomposition of the uncentred binary item-by-tag matrix.

For a small tag vocabulary, the tag-by-tag Gram matrix is computed in one pass and its eigenvectors form the basis.
Larger vocabularies stay distributed, and block Krylov iteration computes the same basis using joins.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    min_by,
    sequence,
    signum,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from slotrank.operators.joins import attach, attach_by_item, inner_join
from slotrank.sources.staging import stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DIMENSIONS = 10
MAX_GRAM_TAGS = 1024
MAX_ITERATIONS = 500

# Relative tolerances for treating an eigenvalue as zero, two loadings as tied, and a direction as linearly dependent.
_RANK_TOLERANCE = 1e-13
_TIE_TOLERANCE = 1e-7
_LINEAR_DEPENDENCE_TOLERANCE = 1e-6

# An eigenvector's error is bounded by its residual divided by the eigengap. Gaps are clamped to a minimum,
# since close eigenvalues within the search subspace are resolved to the square of the residual.
_VECTOR_TOLERANCE = 1e-6
_MIN_EIGENGAP = 1e-3

# The search subspace restarts from this many blocks of leading Ritz vectors, which bounds the width of its rows.
_RESTART_BLOCKS = 6


def embedding_columns(dimensions: int = DIMENSIONS) -> list[str]:
    return [f"prop_svd_{component}" for component in range(1, dimensions + 1)]


def _entries(tagged_items: DataFrame) -> DataFrame:
    return tagged_items.select("item_id", explode("tags").alias("tag"))


def _sum_vectors_by_key(
    entries: DataFrame, vectors: DataFrame, join_key: str, group_key: str, width: int
) -> DataFrame:
    total = expr(f"array({', '.join(f'sum(vector[{i}])' for i in range(width))})")
    return (
        inner_join(entries, vectors, [join_key])
        .groupBy(group_key)
        .agg(total.alias("vector"))
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.astype(float).ravel()
    )


def tag_basis(
    tagged_items: DataFrame,
    dimensions: int = DIMENSIONS,
    max_gram_tags: int = MAX_GRAM_TAGS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each tag's loadings on the leading singular vectors. The ``item_tags`` input is read several times.

    Each vector's largest loading is positive, with ties broken by tag order. Components beyond the rank are 0.
    Raises ``ArithmeticError`` if the iterative solver is needed and does not converge within ``max_iterations``.
    """
    distinct_tags = _entries(tagged_items).select("tag").distinct()
    tags = [
        row.tag
        for row in distinct_tags.orderBy("tag").limit(max_gram_tags + 1).collect()
    ]
    if len(tags) <= max_gram_tags:
        return _compute_basis_from_gram(
            tagged_items, pa.array(tags, pa.string()), dimensions
        )
    return _compute_basis_by_krylov(_entries(tagged_items), dimensions, max_iterations)


def project_onto_basis(
    tagged_items: DataFrame,
    basis: DataFrame,
    dimensions: int = DIMENSIONS,
    max_gram_tags: int = MAX_GRAM_TAGS,
) -> DataFrame:
    """Project each item onto a ``tag_basis``, which may come from another catalogue. Unknown tags are ignored."""
    local_basis = basis.limit(max_gram_tags + 1).toArrow()
    if len(local_basis) <= max_gram_tags:
        vectors = tagged_items.withColumn(
            "vector", _projection_column(local_basis, dimensions)
        )
    else:
        vectors = attach(
            tagged_items,
            _sum_vectors_by_key(
                _entries(tagged_items), basis, "tag", "item_id", dimensions
            ),
            ["item_id"],
        )
    coordinates = [
        get("vector", index).alias(name)
        for index, name in enumerate(embedding_columns(dimensions))
    ]
    return vectors.select("item_id", *coordinates).fillna(0.0)


def compute_tag_embedding(
    tagged_items: DataFrame,
    dimensions: int = DIMENSIONS,
    max_gram_tags: int = MAX_GRAM_TAGS,
) -> DataFrame:
    """Project each item onto the ``tag_basis`` of its own catalogue."""
    return project_onto_basis(
        tagged_items,
        tag_basis(tagged_items, dimensions, max_gram_tags),
        dimensions,
        max_gram_tags,
    )


def with_embedding(slots: DataFrame, embedding: DataFrame) -> DataFrame:
    """Add the embedding to slots; unknown items get the zero vector."""
    return attach_by_item(
        slots,
        embedding,
        defaults={name: 0.0 for name in embedding.columns if name != "item_id"},
    )


def _compute_gram_matrix(
    df: DataFrame, to_matrix: Callable[[pa.Array], np.ndarray], width: int
) -> np.ndarray:
    """Compute the Gram matrix of a single-column DataFrame."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            matrix = to_matrix(batch.column(0))
            total += matrix.T @ matrix
        cells = np.flatnonzero(np.tril(total))
        yield pa.record_batch({"cell": cells, "value": total.ravel()[cells]})

    cell_sums = (
        df.mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    gram = np.zeros(width * width)
    gram[cell_sums.column(0).to_numpy()] = cell_sums.column(1).to_numpy()
    lower = gram.reshape(width, width)
    return lower + np.tril(lower, -1).T


def _leading_eigenpairs(
    symmetric_matrix: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues above ``tolerance`` times the largest, in descending order, and their eigenvectors."""
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    indices = np.flatnonzero(eigenvalues > tolerance * eigenvalues.max(initial=0.0))[
        ::-1
    ]
    return eigenvalues[indices], eigenvectors[:, indices]


def _nonzero_indices(
    tag_lists: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the nonzero entries in the item-by-tag matrix."""
    rows = np.repeat(
        np.arange(len(tag_lists)), pc.list_value_length(tag_lists).to_numpy()
    )
    columns = (
        pc.index_in(tag_lists.flatten().cast(pa.string()), vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    return rows[columns >= 0], columns[columns >= 0]


def _projection_column(basis: pa.Table, dimensions: int) -> Column:
    vocabulary = basis["tag"].combine_chunks().cast(pa.string())
    axes = np.reshape(basis["vector"].to_pylist(), (-1, dimensions)).T

    @arrow_udf("array<double>")
    def project_tags(tag_lists: pa.Array) -> pa.Array:
        # Summing in tag order gives items with equal tags exactly equal coordinates.
        rows, tags = _nonzero_indices(tag_lists, vocabulary)
        return _to_list_array(
            np.column_stack(
                [np.bincount(rows, axis[tags], len(tag_lists)) for axis in axes]
            )
        )

    return project_tags("tags")


def _compute_basis_from_gram(
    tagged_items: DataFrame, vocabulary: pa.Array, dimensions: int
) -> DataFrame:
    def encode_multi_hot(tag_lists: pa.Array) -> np.ndarray:
        matrix = np.zeros((len(tag_lists), len(vocabulary)))
        matrix[_nonzero_indices(tag_lists, vocabulary)] = 1
        return matrix

    _, eigenvectors = _leading_eigenpairs(
        _compute_gram_matrix(
            tagged_items.select("tags"), encode_multi_hot, len(vocabulary)
        ),
        _RANK_TOLERANCE,
    )
    basis = np.zeros((len(vocabulary), dimensions))
    for component, vector in enumerate(eigenvectors.T[:dimensions]):
        max_index = np.argmax(
            np.abs(vector) >= np.abs(vector).max() * (1 - _TIE_TOLERANCE)
        )
        basis[:, component] = vector * np.sign(vector[max_index])
    return tagged_items.sparkSession.createDataFrame(
        pa.table({"tag": vocabulary, "vector": _to_list_array(basis)})
    ).coalesce(1)


def _to_numpy_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _multiply_by_matrix(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    @arrow_udf("array<double>")
    def multiply(rows: pa.Array) -> pa.Array:
        return _to_list_array(_to_numpy_matrix(rows) @ matrix)

    return vectors.withColumn("vector", multiply("vector"))


def _ritz_pairs(
    inner_products: np.ndarray, projected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given V'V and V'AV, return the Ritz values of A and the coefficients of the Ritz vectors in the columns of V."""
    norms = np.sqrt(np.diag(inner_products))
    scales = 1 / np.where(norms > 0, norms, np.inf)
    gram_eigenvalues, eigenvectors = _leading_eigenpairs(
        inner_products * np.outer(scales, scales), _LINEAR_DEPENDENCE_TOLERANCE
    )
    orthonormal = scales[:, None] * eigenvectors / np.sqrt(gram_eigenvalues)
    ritz_values, eigenvectors = _leading_eigenpairs(
        orthonormal.T @ projected @ orthonormal,
        _RANK_TOLERANCE / np.sqrt(_LINEAR_DEPENDENCE_TOLERANCE),
    )
    return ritz_values, orthonormal @ eigenvectors


def _has_converged(
    residuals: DataFrame, eigenvalues: np.ndarray, dimensions: int
) -> bool:
    leading = eigenvalues[:dimensions]
    norms = np.sqrt(
        residuals.agg(
            *(F.sum(col("vector")[i] ** 2) for i in range(len(leading)))
        ).first()
    )
    spacings = -np.diff(eigenvalues, prepend=np.inf, append=0)
    eigengaps = np.maximum(
        np.minimum(spacings[:-1], spacings[1:])[:dimensions], _MIN_EIGENGAP * leading
    )
    return bool(
        (
            norms
            <= np.maximum(_VECTOR_TOLERANCE * eigengaps, _RANK_TOLERANCE * leading[0])
        ).all()
    )


def _compute_basis_by_krylov(
    entries: DataFrame, dimensions: int, max_iterations: int
) -> DataFrame:
    """Run block Krylov iteration with thick restarts on the Gram matrix A, without materialising A.

    Each iteration multiplies one block of vectors by A, aggregating by item and then by tag. Ritz vectors are
    extracted from the span of all blocks so far, and their residuals form the next block. For clustered
    eigenvalues, this needs about the square root of the number of iterations of the block power method.
    """
    # Oversample so that the leading vectors converge faster.
    block_size = 3 * dimensions
    random_vector = transform(
        sequence(lit(1), lit(block_size)), lambda i: xxhash64("tag", i) / 2.0**63
    )
    # Each tag's row holds its entries in the new block, the retained vectors, and A times the retained vectors.
    subspace = entries.select("tag").distinct().withColumn("vector", random_vector)
    n_new = block_size
    n_retained = 0
    for _ in range(max_iterations):
        by_item = _sum_vectors_by_key(
            entries,
            subspace.withColumn("vector", F.slice("vector", 1, n_new)),
            "tag",
            "item_id",
            n_new,
        )
        products = _sum_vectors_by_key(
            entries, by_item, "item_id", "tag", n_new
        ).withColumnRenamed("vector", "image")
        subspace = stage(
            subspace.join(products, "tag").select(
                "tag", concat("vector", "image").alias("vector")
            ),
            "tag-space",
        )
        n_vectors = n_new + n_retained
        inner_products, projected = np.hsplit(
            _compute_gram_matrix(
                subspace.select("vector"), _to_numpy_matrix, 2 * n_vectors
            )[:n_vectors],
            2,
        )
        ritz_values, weights = _ritz_pairs(
            inner_products, np.roll(projected, n_new, axis=1)
        )
        ritz_values = ritz_values[: _RESTART_BLOCKS * block_size]
        weights = weights[:, : _RESTART_BLOCKS * block_size]
        vectors = np.vstack([weights, 0 * weights])
        products = np.vstack([0 * weights, np.roll(weights, -n_new, axis=0)])
        subspace = stage(
            _multiply_by_matrix(
                subspace,
                np.hstack(
                    [
                        (products - vectors * ritz_values)[:, :block_size],
                        vectors,
                        products,
                    ]
                ),
            ),
            "tag-space",
        )
        n_new = min(block_size, len(ritz_values))
        n_retained = len(ritz_values)
        if _has_converged(subspace, ritz_values, dimensions):
            break
    else:
        raise ArithmeticError(
            f"The tag embedding has not settled after {max_iterations} iterations"
        )

    basis = subspace.withColumn("vector", F.slice("vector", n_new + 1, n_retained))
    digits = round(-np.log10(_TIE_TOLERANCE))
    loadings = [get("vector", component) for component in range(dimensions)]
    signs = [
        zeroifnull(min_by(signum(x), struct(-F.round(F.abs(x), digits), "tag")))
        for x in loadings
    ]
    return _multiply_by_matrix(
        basis, np.eye(n_retained, dimensions) * basis.agg(*signs).first()
    )
