"""Data quality checks to run before any analysis."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.jobs import job
from mercastat.operators.describe import missing_values
from mercastat.operators.sampling import sample_rows
from mercastat.plans.marketplace import LINE_KEY
from mercastat.sources.tables import read_table

INSPECTED_TABLES = (
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
)
SAMPLE_SIZE = 3000


@job
def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column null counts and the number of complete rows in the order and product tables."""
    reports = (
        missing_values(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in INSPECTED_TABLES
    )
    return reduce(DataFrame.union, reports)


@job
def order_line_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 3000 order lines without nulls, for scatter plots or ad hoc analysis."""
    lines = read_table(spark, data_dir, "order_items").select(
        *LINE_KEY, "seller_id", "price", "freight_value"
    )
    return sample_rows(lines.dropna(), LINE_KEY, SAMPLE_SIZE)
