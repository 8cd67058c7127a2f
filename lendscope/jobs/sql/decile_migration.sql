WITH placed AS (
    SELECT day, user_address, account_totals.deposit_usd, decile
    FROM account_totals LEFT JOIN ranked USING (day, user_address)
)
SELECT coalesce(earlier.decile, 0) AS from_decile, coalesce(later.decile, 0) AS to_decile,
       count(*) AS accounts, coalesce(sum(earlier.deposit_usd), 0) AS from_usd,
       coalesce(sum(later.deposit_usd), 0) AS to_usd
FROM (FROM placed WHERE day = (SELECT min(snapshot_day) FROM balances)) AS earlier
FULL JOIN (FROM placed WHERE day = '2025-03-01') AS later USING (user_address)
WHERE earlier.decile IS NOT NULL OR later.decile IS NOT NULL
GROUP BY from_decile, to_decile
