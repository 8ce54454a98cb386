"""PCA projections of products and nearest-neighbor search over product image embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import money_sum
from mercastat.functions.vectors import is_finite_vector
from mercastat.jobs import job
from mercastat.operators.components import with_table_components, with_vector_components
from mercastat.operators.frames import summarize
from mercastat.operators.neighbors import most_similar
from mercastat.operators.quantiles import with_quantile_bucket
from mercastat.plans.marketplace import Marketplace, with_volume
from mercastat.session import materialize
from mercastat.sources.tables import read_table

DIMENSIONS = 64


def _read_valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding", DIMENSIONS)
    )


@job
def product_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project sold products to 2D using PCA on price, freight, size and category, labeled by price class."""
    marketplace = Marketplace(spark, data_dir)
    category_col = "product_category_name"
    numeric_cols = ["price", "freight_value", "product_weight_g", "volume_cm3"]
    mean_exprs = {
        name: F.round(F.try_divide(money_sum(name), F.count(name)), 6)
        for name in ("price", "freight_value")
    }
    product_means = summarize(
        marketplace.table("order_items"), ["product_id"], **mean_exprs
    )
    products = with_volume(marketplace.table("products")).join(
        product_means, "product_id"
    )
    products = products.filter("price < 2000 AND product_weight_g < 30000").select(
        "product_id", category_col, *numeric_cols
    )
    products = with_quantile_bucket(
        materialize(products.dropna()), "price", ["low", "mid", "high"], "price_class"
    )
    projected = with_table_components(products, numeric_cols, category_col)
    return projected.select(
        "product_id", "pc_1", "pc_2", "explained_share", "price_class"
    )


@job
def embedding_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project image embeddings to 2D to check whether they cluster by label."""
    return with_vector_components(
        _read_valid_embeddings(spark, data_dir), "embedding"
    ).drop("embedding")


@job
def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors per image by cosine similarity, searching only nearby clusters."""
    return most_similar(
        _read_valid_embeddings(spark, data_dir), "vec_id", "embedding", k=5
    )
