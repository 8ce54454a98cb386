"""Test datasets readable by both Spark and DuckDB. All modified or added values below are synthetic."""

from pathlib import Path

import duckdb
import pandas as pd

from mercastat.sources.tables import SCHEMAS

EMPTY = {name: f"FROM {name} LIMIT 0" for name in SCHEMAS}

DIRTY = {
    "shop_orders": """
        SELECT * REPLACE (
            CASE hash(order_id) % 40 WHEN 0 THEN 'nobody' WHEN 1 THEN min(customer_id) OVER () ELSE customer_id END
                AS customer_id,
            CASE hash(order_id, 1) % 25 WHEN 0 THEN 'Delivered ' WHEN 1 THEN 'canceled' ELSE order_status END
                AS order_status,
            CASE WHEN order_purchase_timestamp BETWEEN '2017-05-30' AND '2017-07-02' THEN NULL
                 WHEN hash(order_id, 2) % 3 = 0 THEN date_trunc('day', order_purchase_timestamp)
                 ELSE order_purchase_timestamp END AS order_purchase_timestamp,
            CASE hash(order_id, 3) % 12 WHEN 0 THEN order_estimated_delivery_date
                 ELSE order_delivered_customer_date END AS order_delivered_customer_date
        ) FROM shop_orders ORDER BY hash(order_id)
    """,
    "shop_customers": """
        SELECT * REPLACE (
            if(hash(customer_id) % 3 = 0, 'wholesaler', customer_unique_id) AS customer_unique_id,
            if(hash(customer_id, 1) % 50 = 0, 'sp', customer_state) AS customer_state
        ) FROM shop_customers
    """,
    "order_items": """
        WITH lines AS (SELECT *, hash(order_id, order_item_id) AS h FROM order_items)
        SELECT * EXCLUDE (h) REPLACE (
            CASE WHEN h % 3 = 0 THEN min(product_id) OVER () WHEN h % 31 = 0 THEN 'gone' ELSE product_id END
                AS product_id,
            CASE WHEN h % 3 = 0 THEN min(seller_id) OVER () WHEN h % 37 = 0 THEN 'gone' ELSE seller_id END AS seller_id,
            CASE WHEN h % 3 = 0 THEN 49.9 WHEN h % 23 = 0 THEN NULL WHEN h % 101 = 0 THEN -0.01 ELSE price END AS price,
            CASE WHEN h % 3 = 0 THEN 9.9 WHEN h % 29 = 0 THEN NULL ELSE freight_value END AS freight_value
        ) FROM lines
        UNION ALL
        SELECT * EXCLUDE (h) REPLACE (
            (SELECT min(order_id) FROM order_reviews) AS order_id,
            (1000 + row_number() OVER (ORDER BY h))::INTEGER AS order_item_id
        ) FROM lines WHERE h % 5 = 0
    """,
    "order_payments": """
        SELECT * REPLACE (
            CASE hash(order_id) % 30 WHEN 0 THEN NULL WHEN 1 THEN 'Boleto' ELSE payment_type END AS payment_type,
            if(hash(order_id, 1) % 30 = 0, NULL, payment_installments) AS payment_installments,
            CASE WHEN hash(order_id, 2) % 3 = 0 THEN 59.8 WHEN hash(order_id, 3) % 30 = 0 THEN NULL
                 WHEN hash(order_id, 4) % 60 = 0 THEN -12.5 ELSE payment_value END AS payment_value
        ) FROM order_payments
        UNION ALL SELECT 'unknown order', 1, 'voucher', 1, 1000.0
    """,
    "order_reviews": """
        FROM order_reviews
        UNION ALL FROM order_reviews WHERE hash(order_id) % 4 = 0
        UNION ALL SELECT DISTINCT '0', order_id, 1, 'ÇÃO ção_1 "x",' || chr(13) || chr(10) || ' \\ ½½ 🙂 '
        FROM order_reviews WHERE hash(order_id, 1) % 60 = 0
    """,
    "products": """
        SELECT * REPLACE (
            CASE WHEN hash(product_id, 1) % 9 = 0 AND product_id > min(product_id) OVER () THEN NULL
                 WHEN hash(product_id) % 3 = 0 THEN 500 ELSE product_weight_g END AS product_weight_g,
            CASE WHEN hash(product_id, 2) % 7 = 0 AND product_id > min(product_id) OVER () THEN NULL
                 WHEN hash(product_id) % 3 = 0 THEN 20 ELSE product_length_cm END AS product_length_cm,
            if(hash(product_id) % 3 = 0, 10, product_height_cm) AS product_height_cm,
            if(hash(product_id) % 3 = 0, 15, product_width_cm) AS product_width_cm
        ) FROM products
    """,
    "card_transactions": """
        SELECT t.* REPLACE (
            if(txn_id % 3 = 0, 0.0, round(v1, 1)) AS v1,
            if(txn_time < '2017-02-01', NULL, v2) AS v2,
            CASE WHEN txn_id % 3 = 0 THEN 0.5 WHEN txn_id % 7 = 0 THEN round(model_score, 1)
                 WHEN txn_id % 97 = 0 THEN 1.5 ELSE model_score END AS model_score,
            CASE WHEN txn_id % 89 = 0 THEN 2 WHEN month(txn_time) = 5 THEN 0 ELSE is_fraud END AS is_fraud
        ) FROM card_transactions t, range(3) copies(copy)
        WHERE (copy = 0 OR txn_id % 5 = 0) AND day(txn_time) != 13
    """,
    "baskets": """
        SELECT b.* REPLACE (if(basket_id % 17 = 0, 'a', arm) AS arm)
        FROM baskets b, range(2) copies(copy) WHERE copy = 0 OR basket_id % 3 = 0
    """,
    "embeddings": """
        SELECT * REPLACE (
            CASE WHEN vec_id % 3 = 0 THEN first(embedding) OVER (ORDER BY vec_id)
                 WHEN vec_id = 1 THEN NULL
                 WHEN vec_id = 2 THEN embedding[:63]
                 WHEN vec_id = 4 THEN embedding[:63] || [NULL]
                 WHEN vec_id = 5 THEN embedding[:63] || ['nan'::FLOAT]
                 WHEN vec_id = 7 THEN embedding[:63] || ['-inf'::FLOAT]
                 WHEN vec_id = 8 THEN [0 * x FOR x IN embedding]
                 ELSE embedding END::FLOAT[] AS embedding
        ) FROM embeddings
    """,
}

_UNIFORM_ROWS = {
    "shop_orders": """
        'o' || i, 'c' || i, 'delivered', TIMESTAMP '2017-06-01 10:00:00', TIMESTAMP '2017-06-05 10:00:00',
        TIMESTAMP '2017-06-09' FROM range(40) t(i)
    """,
    "shop_customers": "'c' || i, 'p' || i, '01000', 'SP' FROM range(40) t(i)",
    "order_items": "'o' || i, 1, 'p', 's', NULL, 19.9, 7.1 FROM range(40) t(i)",
    "order_payments": "'o' || i, 1, 'credit_card', 1, 27.1 FROM range(40) t(i)",
    "order_reviews": "'r' || i, 'o' || i, 1, 'bad' FROM range(40) t(i)",
    "sellers": "'s', '01000', 'SP'",
    "products": "'p', 'toys', 100, 1, 300, 10, 10, 10 UNION ALL BY NAME SELECT 'unsold' AS product_id",
    "category_translation": "'toys', 'toys'",
    "geolocation": "'01000', -23.5, -46.6",
    "card_transactions": "i, TIMESTAMP '2017-06-01', 0.1, 0.1, 9.9, 0.3, 0 FROM range(40) t(i)",
    "baskets": "i, TIMESTAMP '2018-02-01', 'trial', 'A', true, ['mug'] FROM range(40) t(i)",
    "order_export": "1, NULL",
    "embeddings": "i, [0.1 FOR _ IN range(64)]::FLOAT[], 1 FROM range(3) t(i)",
}
UNIFORM = {
    name: f"FROM {name} WHERE false UNION ALL SELECT {rows}"
    for name, rows in _UNIFORM_ROWS.items()
}


class Dataset:
    """A data directory whose tables are registered as DuckDB views."""

    def __init__(self, data_dir: Path) -> None:
        self.dir = str(data_dir)
        self.connection = duckdb.connect()
        for name in SCHEMAS:
            self.connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )

    def sql(self, query: str) -> pd.DataFrame:
        """Run a query in DuckDB."""
        return self.connection.sql(query).to_arrow_table().to_pandas()

    def export(self, query: str, path: Path) -> None:
        """Write the result of a query as a Parquet file."""
        path.parent.mkdir(parents=True, exist_ok=True)
        self.connection.execute(f"COPY ({query}) TO '{path}' (FORMAT parquet)")

    def derive(self, output_dir: Path, overrides: dict[str, str]) -> "Dataset":
        """Copy the dataset to ``output_dir``, replacing each table in ``overrides`` with the result of its query."""
        for name in SCHEMAS:
            self.export(
                overrides.get(name, f"FROM {name}"), output_dir / f"{name}.parquet"
            )
        return Dataset(output_dir)
