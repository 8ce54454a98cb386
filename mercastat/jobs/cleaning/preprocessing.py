"""Feature preprocessing: imputation of product measurements and transformation of skewed prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.jobs import job
from mercastat.operators.density import histogram
from mercastat.operators.describe import missing_values
from mercastat.operators.frames import number
from mercastat.operators.imputation import (
    fit_chained_imputation,
    impute_knn,
    fill_nulls,
    medians,
)
from mercastat.operators.transforms import box_cox, fit_box_cox, robust_scaler
from mercastat.plans.marketplace import LINE_KEY
from mercastat.session import map_concurrently, materialize
from mercastat.sources.output import JobOutput
from mercastat.sources.tables import read_table

MEASURES = [
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]


@job
def product_imputation(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Impute each missing product weight or dimension by median, k-nearest neighbors and chained regression.

    Also writes the null counts per measure (``gaps``) and the imputed table for each of the three methods.
    """
    products = read_table(spark, data_dir, "products").select("product_id", *MEASURES)
    imputers = {
        "by_median": lambda: fill_nulls(products, medians(products, MEASURES)),
        "by_neighbors": lambda: materialize(
            impute_knn(products, "product_id", MEASURES)
        ),
        "by_regression": lambda: products.withColumns(
            fit_chained_imputation(products, MEASURES)
        ),
    }
    imputed_by_method = dict(
        zip(
            imputers,
            map_concurrently(spark, lambda imputer: imputer(), imputers.values()),
        )
    )
    if output:
        output.write("gaps", missing_values(products.select(*MEASURES)))
        for method, imputed in imputed_by_method.items():
            output.write(f"completed_{method}", imputed)

    incomplete = products.filter(F.greatest(*map(F.isnull, MEASURES)))
    for method, imputed in imputed_by_method.items():
        incomplete = incomplete.join(
            imputed.select("product_id", F.array(*MEASURES).alias(method)), "product_id"
        )
    measure_arrays = incomplete.withColumns(
        {"measure": F.lit(MEASURES), "known": F.array(*MEASURES)}
    )
    exploded = measure_arrays.select(
        "product_id", F.inline(F.arrays_zip("measure", "known", *imputers))
    )
    return exploded.filter("known IS NULL").drop("known")


@job
def price_transforms(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Apply a log transform, a fitted Box-Cox transform and robust scaling to positive prices.

    Also writes ``histograms`` of the price before and after each transform.
    """
    lines = read_table(spark, data_dir, "order_items").filter("price > 0")
    boxcox_lambda = fit_box_cox(lines, "price")
    transformed = lines.select(
        *LINE_KEY,
        "price",
        F.log1p("price").alias("log_price"),
        box_cox("price", boxcox_lambda).alias("boxcox_price"),
        number(boxcox_lambda).alias("boxcox_lambda"),
        robust_scaler(lines, "price").alias("robust_price"),
    )
    if output:
        unpivoted = transformed.unpivot(
            [], ["price", "log_price", "boxcox_price", "robust_price"], "scale", "value"
        )
        output.write("histograms", histogram(unpivoted, "value", 60, ["scale"]))
    return transformed
