WITH shipments AS (
    SELECT seller_state AS sender, customer_state AS receiver
    FROM order_items JOIN shop_orders USING (order_id) JOIN sellers USING (seller_id)
    JOIN shop_customers USING (customer_id)
), hubs AS (
    SELECT receiver AS state, count(*) AS n_received FROM shipments GROUP BY receiver
    ORDER BY n_received DESC, state LIMIT 10
), edges AS (
    SELECT sender, receiver, count(*) AS weight FROM shipments
    WHERE sender != receiver AND sender IN (SELECT state FROM hubs) AND receiver IN (SELECT state FROM hubs)
    GROUP BY sender, receiver HAVING weight > 100
), degrees AS (
    SELECT state, n_received,
           count(*) FILTER (sender = state)::INTEGER AS out_degree,
           count(*) FILTER (receiver = state)::INTEGER AS in_degree,
           coalesce(sum(weight) FILTER (sender = state), 0)::BIGINT AS out_weight,
           coalesce(sum(weight) FILTER (receiver = state), 0)::BIGINT AS in_weight
    FROM hubs LEFT JOIN edges ON state IN (sender, receiver)
    GROUP BY state, n_received
), graph AS (
    SELECT count(*) - 1 AS other_nodes FROM degrees WHERE out_degree + in_degree > 0
)
SELECT degrees.*, out_degree / other_nodes AS out_centrality, in_degree / other_nodes AS in_centrality
FROM degrees LEFT JOIN graph ON out_degree + in_degree > 0
