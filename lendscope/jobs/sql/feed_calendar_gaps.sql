WITH needed AS (
    SELECT feed, unnest(generate_series(first_day, DATE '2025-03-01', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT unnest(['balances', 'reserves', 'emodes']) AS feed, DATE '2023-01-27' AS first_day
          UNION ALL
          SELECT unnest(['supply', 'borrow', 'withdraw', 'repay']), DATE '2024-08-27')
),
absent AS (
    FROM needed
    EXCEPT SELECT 'balances', snapshot_day FROM balances
    EXCEPT SELECT 'reserves', snapshot_day FROM reserves
    EXCEPT SELECT 'emodes', file_day FROM emodes
    EXCEPT SELECT event_type, feed_day FROM actions
)
SELECT feed, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS missing_days,
       strftime(min(day), '%Y-%b-%d') AS first_date_param
FROM (SELECT *, day - row_number() OVER (PARTITION BY feed ORDER BY day)::INT AS run FROM absent)
GROUP BY feed, run
