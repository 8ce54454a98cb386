WITH counts AS (
    SELECT DISTINCT model_score AS threshold,
           count(*) FILTER (is_fraud = 1) OVER flagged AS tp, count(*) FILTER (is_fraud = 0) OVER flagged AS fp,
           count(*) FILTER (is_fraud = 1) OVER () - tp AS fn, count(*) FILTER (is_fraud = 0) OVER () - fp AS tn
    FROM (SELECT DISTINCT * FROM card_transactions WHERE model_score IS NOT NULL AND is_fraud IN (0, 1))
    WINDOW flagged AS (ORDER BY model_score DESC)
), rates AS (
    SELECT *, tp / nullif(tp + fn, 0) AS recall, fp / nullif(fp + tn, 0) AS false_positive_rate,
           tp / (tp + fp) AS "precision", 2 * tp / (2 * tp + fp + fn) AS f1, (tp + tn) / (tp + fp + fn + tn) AS accuracy
    FROM counts
), slices AS (
    SELECT *, (false_positive_rate - lag(false_positive_rate, 1, 0) OVER w) * (recall + lag(recall, 1, 0) OVER w) / 2
                  AS roc_slice,
           (recall - lag(recall, 1, 0) OVER w) * "precision" AS pr_slice
    FROM rates WINDOW w AS (ORDER BY threshold DESC)
)
SELECT * EXCLUDE (roc_slice, pr_slice), sum(roc_slice) OVER () AS roc_auc, sum(pr_slice) OVER () AS average_precision
FROM slices
