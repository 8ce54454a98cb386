"""Test projections, nearest neighbors, rules and topics against brute-force reference implementations."""

import numpy as np
import pandas as pd

from mercastat.jobs.catalog.complaints import complaint_terms, complaint_topics
from mercastat.jobs.catalog.similarity import (
    embedding_neighbors,
    embedding_projection,
    product_pca,
)
from mercastat.sources.output import JobOutput
from tests.jobs.runs import parametrize_jobs
from tests.support import PRODUCTS, assert_close, to_sorted_pandas, standardize

VALID_EMBEDDINGS = "FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64 ORDER BY vec_id"


def assert_principal_components(result, centered):
    _, singular_values, components = np.linalg.svd(centered, full_matrices=False)
    signed_components = [pc * np.sign(pc[np.abs(pc).argmax()]) for pc in components[:2]]
    assert_close(
        result[["pc_1", "pc_2"]], centered @ np.transpose(signed_components), atol=1e-6
    )
    assert_close(
        result.explained_share,
        (singular_values[:2] ** 2).sum() / (singular_values**2).sum(),
    )


@parametrize_jobs(product_pca)
def test_product_pca(run, data):
    result = run.rows("product_id")
    products = data.sql(f"""
        SELECT product_id, round(avg(price), 6) AS mean_price, round(avg(freight_value), 6) AS freight,
               product_weight_g, volume, product_category_name
        FROM order_items NATURAL JOIN {PRODUCTS} WHERE product_weight_g < 30000
        GROUP BY ALL HAVING mean_price < 2000 ORDER BY product_id
    """).dropna().set_index("product_id")
    tercile_bounds = np.sort(products.mean_price)[
        np.array([1, 2]) * (len(products) - 1) // 3
    ]
    tercile = np.searchsorted(tercile_bounds, products.mean_price)
    assert result.product_id.tolist() == products.index.tolist()
    assert (
        result.price_class.tolist()
        == np.array(["low", "mid", "high"])[tercile].tolist()
    )
    assert_principal_components(
        result, standardize(pd.get_dummies(products, drop_first=True))
    )


@parametrize_jobs(embedding_projection)
def test_embedding_projection(run, data):
    result = run.rows("vec_id")
    embeddings = data.sql(VALID_EMBEDDINGS)
    vectors = np.stack(embeddings.embedding).astype(float)
    assert result[["vec_id", "label"]].equals(embeddings[["vec_id", "label"]])
    assert_principal_components(result, vectors - vectors.mean(axis=0))


@parametrize_jobs(embedding_neighbors)
def test_embedding_neighbors(run, data):
    result = run.rows("vec_id", "rank")
    embeddings = data.sql(VALID_EMBEDDINGS)
    embeddings = embeddings[embeddings.embedding.map(np.any)]
    vectors = np.stack(embeddings.embedding).astype(float)
    ids = embeddings.vec_id.to_numpy()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T - 3 * np.eye(len(ids))
    query_idx = np.searchsorted(ids, result.vec_id)
    neighbor_idx = np.searchsorted(ids, result.neighbor_id)
    assert result.vec_id.tolist() == np.repeat(ids, 5).tolist()
    assert not result.duplicated(["vec_id", "neighbor_id"]).any()
    assert_close(result.similarity, similarities[query_idx, neighbor_idx])
    assert (
        result.similarity >= np.sort(similarities)[query_idx, -5] - 1e-9
    ).mean() >= 0.95
    assert result.sort_values(
        ["vec_id", "similarity", "neighbor_id"], ascending=[True, False, True]
    ).equals(result)


@parametrize_jobs(complaint_topics)
def test_topics_outperform_unigram_baseline(spark, run, data, tmp_path):
    output = JobOutput(spark, str(tmp_path))
    complaint_terms(spark, data.dir, output)
    document_weights = to_sorted_pandas(output.read("document_weights"))
    doc_term_matrix = document_weights.pivot_table(
        "weight", ["review_id", "order_id"], "term", "sum", fill_value=0
    )
    result = run.rows("topic", "rank")
    topics = result.pivot(index="term", columns="topic", values="probability")
    assert topics.index.tolist() == doc_term_matrix.columns.tolist() and (
        topics > 0
    ).all(axis=None)
    assert_close(topics.sum(), [1, 1, 1])
    assert result.groupby("topic").probability.is_monotonic_decreasing.all()
    assert (
        result[result["rank"] <= 8].groupby("topic").term.agg(frozenset).nunique() == 3
    )
    term_totals = doc_term_matrix.sum()
    assert (doc_term_matrix @ np.log(topics)).max(axis=1).sum() > term_totals @ np.log(
        term_totals / term_totals.sum()
    )
