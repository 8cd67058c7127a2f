WITH active AS (
    SELECT DISTINCT user_address, date_trunc('month', feed_day)::DATE AS active_month,
           min(date_trunc('month', feed_day)::DATE) OVER (PARTITION BY user_address) AS cohort_month
    FROM credited
),
grid AS (
    SELECT cohort_month, cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, last_month))) AS months_since
    FROM (SELECT cohort_month, count(DISTINCT user_address) AS cohort_size,
                 max(max(active_month)) OVER () AS last_month
          FROM active GROUP BY cohort_month)
)
SELECT cohort_month, months_since::INT AS months_since, cohort_size,
       count(user_address) AS active_accounts, count(user_address) / cohort_size AS retention
FROM grid
LEFT JOIN (SELECT *, date_diff('month', cohort_month, active_month) AS months_since FROM active)
    USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
