WITH lines AS (
    SELECT order_id, order_item_id, price, freight_value,
           min(price) OVER () AS price_low, max(price) OVER () - min(price) OVER () AS price_span,
           min(freight_value) OVER () AS freight_low,
           max(freight_value) OVER () - min(freight_value) OVER () AS freight_span
    FROM order_items WHERE price IS NOT NULL AND freight_value IS NOT NULL
), candidates AS (
    SELECT *, coalesce((price - price_low) / nullif(price_span, 0) * 40, 0) AS u,
           coalesce((freight_value - freight_low) / nullif(freight_span, 0) * 23, 0) AS v,
           (floor(2 * u) + dx)::INTEGER AS cell_x, (floor(2 * v) + dy)::INTEGER AS cell_y
    FROM lines, range(-1, 3) across(dx), range(-1, 3) up(dy)
), nearest AS (
    SELECT * FROM candidates WHERE (cell_x + cell_y) % 2 = 0 AND cell_x BETWEEN 0 AND 80 AND cell_y BETWEEN 0 AND 46
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_item_id ORDER BY (u - cell_x / 2) ^ 2 + 3 * (v - cell_y / 2) ^ 2, cell_x, cell_y
    ) = 1
)
SELECT cell_x, cell_y, any_value(price_low + price_span * cell_x / 80) AS center_price,
       any_value(freight_low + freight_span * cell_y / 46) AS center_freight, count(*) AS n_lines
FROM nearest
GROUP BY cell_x, cell_y
