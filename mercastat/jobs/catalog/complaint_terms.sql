WITH complaints AS MATERIALIZED (
    SELECT row_number() OVER () AS id, count(*) OVER () AS n, lower(review_comment_message) AS message
    FROM order_reviews WHERE review_score = 1 AND review_comment_message IS NOT NULL
), counts AS (
    SELECT id, n, term, count(*) AS occurrences
    FROM (SELECT id, n, unnest(regexp_extract_all(message, '[\p{L}\p{N}_]{2,}')) AS term FROM complaints)
    GROUP BY id, n, term
), vocabulary AS (
    SELECT term, count(*) AS n_documents, sum(occurrences)::BIGINT AS n_occurrences,
           1 + ln((1 + n) / (1 + n_documents)) AS idf
    FROM counts GROUP BY term, n HAVING n_documents BETWEEN 10 AND 0.85 * n
    ORDER BY n_occurrences DESC, term LIMIT 1000
), weights AS (
    SELECT vocabulary.*, occurrences * idf / sqrt(sum((occurrences * idf) ^ 2) OVER (PARTITION BY id)) AS weight
    FROM counts JOIN vocabulary USING (term)
)
SELECT term, n_documents, n_occurrences, idf, sum(weight) AS total_weight,
       row_number() OVER (ORDER BY round(sum(weight), 6) DESC, term)::INTEGER AS rank
FROM weights
GROUP BY term, n_documents, n_occurrences, idf
