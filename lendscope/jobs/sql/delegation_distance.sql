WITH RECURSIVE reached(user_address, hops, nearest_defaulter) USING KEY (user_address) AS (
    SELECT user_address, 0, user_address
    FROM account_totals WHERE day = '2025-03-01' AND debt_usd > 100 AND deposit_usd = 0
    UNION ALL
    SELECT there, min(hops) + 1, min(nearest_defaulter)
    FROM reached JOIN links ON here = user_address
    WHERE there NOT IN (SELECT user_address FROM recurring.reached)
    GROUP BY there
)
FROM reached
