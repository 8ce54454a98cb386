"""Input table schemas and readers. Each table is a ``NAME.parquet`` file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession

SHOP_SCHEMAS = {
    "shop_orders": (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
    ),
    "order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double"
    ),
    "order_payments": (
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double"
    ),
    "order_reviews": "review_id string, order_id string, review_score int, review_comment_message string",
    "shop_customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_state string"
    ),
    "sellers": "seller_id string, seller_zip_code_prefix string, seller_state string",
    "products": (
        "product_id string, product_category_name string, product_description_lenght int, product_photos_qty int, "
        "product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double"
    ),
    "geolocation": "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double",
    "category_translation": "product_category_name string, product_category_name_english string",
}

SCHEMAS = SHOP_SCHEMAS | {
    "card_transactions": (
        "txn_id bigint, txn_time timestamp_ntz, v1 double, v2 double, amount double, model_score double, is_fraud int"
    ),
    "baskets": (
        "basket_id bigint, created_at timestamp_ntz, experiment string, arm string, converted boolean, "
        "articles array<string>"
    ),
    "order_export": "line_id bigint, line_text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def table_size_bytes(df: DataFrame) -> int:
    """Return the total file size of a table loaded by :func:`read_table`, using plan statistics instead of a scan."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream, with at most ``files_per_batch`` files per micro-batch."""
    # The file source treats a plain path as a directory; a glob pattern also matches single-file tables.
    pattern = f"{data_dir}/{name}.{{parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )
