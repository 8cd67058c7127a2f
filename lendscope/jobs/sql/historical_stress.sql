WITH moves AS (
    SELECT later.day AS scenario_day, later.underlying_asset, later.price / earlier.price AS ratio
    FROM reserve_terms AS later
    JOIN reserve_terms AS earlier
        ON earlier.underlying_asset = later.underlying_asset AND earlier.day = later.day - 1
    WHERE earlier.price > 0 AND later.price IS NOT NULL
      AND later.day <= '2025-03-01'
),
scenarios AS (SELECT DISTINCT scenario_day, DATE '2025-03-01' AS day FROM moves),
toppled AS (
    SELECT day, scenario_day, user_address
    FROM scenarios
    JOIN weighted_holdings USING (day)
    LEFT JOIN moves USING (scenario_day, underlying_asset)
    GROUP BY ALL
    HAVING sum(coalesce(ratio, 1) * weighted_usd) < sum(coalesce(ratio, 1) * debt_usd)
)
SELECT scenario_day, count(user_address) AS accounts, coalesce(sum(debt_usd), 0) AS debt_usd
FROM scenarios
LEFT JOIN (FROM toppled JOIN health USING (day, user_address)
           WHERE deposit_usd > 100 AND health_factor >= 1) USING (scenario_day)
GROUP BY scenario_day
