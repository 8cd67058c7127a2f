SELECT user_address, decile, deposit_usd, debt_usd,
       count(*) OVER peers / least(25, count(*) OVER peers) AS weight
FROM ranked
WHERE day = '2025-03-01'
WINDOW peers AS (PARTITION BY decile)
QUALIFY row_number() OVER (PARTITION BY decile ORDER BY sha256(user_address)) <= 25
