-- The RFM scores of every customer under three lookbacks.
WITH measured AS (
    SELECT
        lookback,
        user_id,
        min(age) AS days_since_last_order,
        count(*) FILTER (age < lookback) AS rfm_frequency,
        sum(if(age < lookback, order_revenue, 0))::DECIMAL(20, 2) AS rfm_monetary
    FROM (SELECT *, unnest([90, 180, 365]) AS lookback FROM customer_orders)
    GROUP BY ALL
), placed AS (
    SELECT
        *,
        row_number() OVER (everyone ORDER BY days_since_last_order DESC, user_id) - 1 AS r,
        row_number() OVER (everyone ORDER BY rfm_frequency, user_id) - 1 AS f,
        row_number() OVER (everyone ORDER BY rfm_monetary, user_id) - 1 AS m,
        greatest(count(*) OVER everyone - 1, 1) AS steps
    FROM measured
    WINDOW everyone AS (PARTITION BY lookback)
)
SELECT
    * EXCLUDE (r, f, m, steps),
    least(5 * r // steps + 1, 5)::INT AS rfm_recency_score,
    least(5 * f // steps + 1, 5)::INT AS rfm_frequency_score,
    least(5 * m // steps + 1, 5)::INT AS rfm_monetary_score
FROM placed
