import numpy as np
import pytest

from slotrank.operators.catalogue import item_tags
from slotrank.operators.embedding import (
    embedding_columns,
    tag_basis,
    compute_tag_embedding,
)
from slotrank.queries import catalogue, slots
from slotrank.sources.inputs import Inputs
from slotrank.sources.staging import stage
from tests.made_up import write_inputs
from tests.support import assert_same_rows, run_sql


def compute_dense_svd_embedding(folder, dimensions=10):
    tags_by_item = {}
    for row in run_sql(folder, "SELECT * FROM item_metadata"):
        tags_by_item.setdefault(row["item_id"], set()).update(
            filter(None, (row["properties"] or "").split("|"))
        )
    vocabulary = sorted(set().union(*tags_by_item.values()))
    matrix = np.array(
        [[tag in tags for tag in vocabulary] for tags in tags_by_item.values()], float
    )
    embeddings = np.zeros((len(matrix), dimensions))
    if vocabulary:
        _, singular_values, right_vectors = np.linalg.svd(matrix, full_matrices=False)
        for component, vector in enumerate(
            right_vectors[singular_values > 1e-9][:dimensions]
        ):
            embeddings[:, component] = (
                matrix @ vector * np.sign(vector[np.abs(vector).round(9).argmax()])
            )
    columns = embedding_columns(dimensions)
    return [
        {"item_id": item, **dict(zip(columns, row))}
        for item, row in zip(tags_by_item, embeddings.tolist())
    ]


def write_item_metadata(folder, *properties):
    return write_inputs(
        folder,
        item_metadata=[
            {"item_id": str(i), "properties": p} for i, p in enumerate(properties)
        ],
    )


def compute_iterative_embedding(spark, folder, dimensions):
    return compute_tag_embedding(
        stage(item_tags(Inputs(spark, folder).items()), "tags"),
        dimensions,
        max_gram_tags=1,
    )


def test_components_beyond_rank_are_zero_and_first_tag_breaks_ties(spark, tmp_path):
    folder = write_item_metadata(tmp_path, "a|c", "b|c", "a|c", "c|b|b", None)
    assert_same_rows(
        catalogue.item_tag_embedding(spark, folder), compute_dense_svd_embedding(folder)
    )
    assert_same_rows(
        compute_iterative_embedding(spark, folder, 10),
        compute_dense_svd_embedding(folder),
        tolerance=1e-8,
    )


def test_close_singular_values_converge_or_raise(spark, tmp_path):
    def write_items_with_tag_counts(name, counts):
        return write_item_metadata(
            tmp_path / name, *(f"tag {count}" for count in counts for _ in range(count))
        )

    two_close_folder = write_items_with_tag_counts("two", [400, 399, *range(1, 8)])
    assert_same_rows(
        compute_iterative_embedding(spark, two_close_folder, 2),
        compute_dense_svd_embedding(two_close_folder, 2),
        tolerance=1e-6,
    )
    all_close_df = item_tags(
        Inputs(spark, write_items_with_tag_counts("all", range(60, 100))).items()
    )
    with pytest.raises(ArithmeticError, match="settled"):
        tag_basis(stage(all_close_df, "tags"), 1, max_gram_tags=1, max_iterations=4)


def test_clustered_spectrum_converges_in_under_a_third_of_subspace_iteration_passes(
    spark,
):
    matrix = np.random.default_rng(0).random((3000, 150)) < 0.02
    rows = [
        (str(item), [f"{tag:03}" for tag in np.flatnonzero(row)])
        for item, row in enumerate(matrix)
    ]
    tags_df = stage(
        spark.createDataFrame(rows, "item_id string, tags array<string>").coalesce(2),
        "tags",
    )
    gram = matrix.T.astype(float) @ matrix
    n_passes = 30
    expected = np.abs(np.linalg.eigh(gram)[1][:, :-5:-1])

    actual = (
        tag_basis(tags_df, 4, max_gram_tags=1, max_iterations=n_passes)
        .orderBy("tag")
        .collect()
    )
    np.testing.assert_allclose(
        np.abs([row.vector for row in actual]), expected, atol=1e-7
    )
    subspace = np.random.default_rng(1).random((150, 12))
    for _ in range(3 * n_passes):
        subspace = np.linalg.svd(gram @ subspace, full_matrices=False)[0]
    assert np.abs(np.abs(subspace[:, :4]) - expected).max() > 1e-6


def test_catalogue_without_tags_has_zero_embeddings(spark, tmp_path):
    folder = write_item_metadata(tmp_path, None, "", "|")
    assert_same_rows(
        catalogue.item_tag_embedding(spark, folder), compute_dense_svd_embedding(folder)
    )
