"""Analysis tables built from orders, order lines, payments and reviews."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import money_sum, sum_or_zero
from mercastat.functions.dates import days_between
from mercastat.operators.joins import find_hot_keys, salted_join
from mercastat.sources.tables import read_table, table_size_bytes

LINE_KEY = ["order_id", "order_item_id"]
CUSTOMER_KEY = "customer_unique_id"

# Inclusive date range of the months with complete data.
STABLE_DATE_RANGE = ("2017-01-01", "2018-08-31")

# Maps each lookup table to its join key and the referencing table used to detect hot keys.
_LOOKUPS = {
    "shop_customers": ("customer_id", "shop_orders"),
    "products": ("product_id", "order_items"),
    "sellers": ("seller_id", "order_items"),
    "category_translation": ("product_category_name", "products"),
}
_BROADCAST_BYTES = 10 << 20


@dataclass(frozen=True)
class Marketplace:
    """Provides access to the marketplace tables in a data directory.

    Lines, payments and reviews are aggregated to one row per order before any join on ``order_id``, so large orders are
    reduced map-side and joins do not fan out. Columns a job does not use are pruned.
    """

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a source table as stored."""
        return read_table(self.spark, self.data_dir, name)

    def look_up(
        self, df: DataFrame, name: str, row_key: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df``, whose rows are identified by ``row_key``, to the customer, product, seller or category table.

        Small lookup tables are broadcast. Larger ones use a shuffle join that salts hot keys, such as bestsellers.
        """
        lookup_df = self.table(name)
        join_key, referencing_table = _LOOKUPS[name]
        if table_size_bytes(lookup_df) <= _BROADCAST_BYTES:
            return df.join(F.broadcast(lookup_df), join_key, how)
        return salted_join(
            df,
            lookup_df,
            [join_key],
            row_key,
            how,
            find_hot_keys(self.table(referencing_table), [join_key]),
        )

    def orders(self) -> DataFrame:
        """Return one row per order, with its three timestamps and the fractional days between them.

        ``days`` runs from purchase to delivery, ``promise_days`` from purchase to estimated delivery and ``delay_days``
        from estimated to actual delivery. ``is_late`` is false if either delivery timestamp is null.
        """
        column_renames = {
            "order_purchase_timestamp": "purchased_at",
            "order_delivered_customer_date": "delivered_at",
            "order_estimated_delivery_date": "estimated_at",
        }
        derived_cols = {
            "days": days_between("purchased_at", "delivered_at"),
            "promise_days": days_between("purchased_at", "estimated_at"),
            "delay_days": days_between("estimated_at", "delivered_at"),
            "is_late": F.expr("coalesce(delivered_at > estimated_at, false)"),
        }
        return (
            self.table("shop_orders")
            .withColumnsRenamed(column_renames)
            .withColumns(derived_cols)
        )

    def customer_orders(self) -> DataFrame:
        """Return orders that match a customer, with the unique customer ID, postal code prefix and state."""
        return self.look_up(self.orders(), "shop_customers", ["order_id"])

    def order_values(self) -> DataFrame:
        """Return the total payment ``value`` of each order that has payments."""
        return (
            self.table("order_payments")
            .groupBy("order_id")
            .agg(money_sum("payment_value").alias("value"))
        )

    def card_payments(self) -> DataFrame:
        """Return the total credit card ``payment`` and ``is_installment`` for orders where that flag is not null."""
        is_installment = F.max("payment_installments") > 1
        return (
            self.table("order_payments")
            .filter("payment_type = 'credit_card'")
            .groupBy("order_id")
            .agg(
                money_sum("payment_value").alias("payment"),
                is_installment.alias("is_installment"),
            )
            .filter("is_installment IS NOT NULL")
        )

    def review_scores(self) -> DataFrame:
        """Return one ``review_score`` per order, taken from the review with the lowest ID."""
        score = F.min_by("review_score", "review_id").alias("review_score")
        return self.table("order_reviews").groupBy("order_id").agg(score)

    def product_lines(self, how: str = "inner") -> DataFrame:
        """Return order lines with product attributes and volume. ``how="left"`` keeps unmatched lines."""
        return with_volume(
            self.look_up(
                self.table("order_items"), "products", ["_metadata.row_index"], how
            )
        )

    def line_totals(self) -> DataFrame:
        """Aggregate lines per order: ``price``, ``freight``, ``item_count`` and the first line's seller and product."""
        return self.table("order_items").groupBy("order_id").agg(*_line_aggregates())

    def parcel_totals(self, how: str = "left") -> DataFrame:
        """Return :meth:`line_totals` plus ``weight`` (g) and ``volume`` (cm3). An inner join drops unknown products."""
        return (
            self.product_lines(how)
            .groupBy("order_id")
            .agg(*_line_aggregates(), *parcel_aggregates())
        )

    def category_reviews(self) -> DataFrame:
        """Return reviewed orders with the first line's product and its English ``category``."""
        reviewed_df = self.look_up(
            self.line_totals().join(self.review_scores(), "order_id"),
            "products",
            ["order_id"],
        )
        translated_df = self.look_up(reviewed_df, "category_translation", ["order_id"])
        return translated_df.withColumnRenamed(
            "product_category_name_english", "category"
        )


def with_volume(products: DataFrame) -> DataFrame:
    """Add ``volume_cm3``, computed from the product's length, height and width."""
    return products.withColumn(
        "volume_cm3", F.expr("product_length_cm * product_height_cm * product_width_cm")
    )


def first_line_value(column: str) -> Column:
    """Return an aggregate that takes ``column`` from the order line with the lowest ``order_item_id``."""
    return F.min_by(column, "order_item_id").alias(column)


def parcel_aggregates() -> list[Column]:
    """Return aggregates for the total ``weight`` and ``volume`` of an order's product lines, treating nulls as 0."""
    return [
        sum_or_zero("product_weight_g").alias("weight"),
        sum_or_zero("volume_cm3").alias("volume"),
    ]


def _line_aggregates() -> list[Column]:
    return [
        money_sum("price").alias("price"),
        money_sum("freight_value").alias("freight"),
        F.max("order_item_id").alias("item_count"),
        first_line_value("seller_id"),
        first_line_value("product_id"),
    ]
