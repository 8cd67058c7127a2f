WITH scenarios AS (
    SELECT snapshot_day AS day, underlying_asset AS moved,
           unnest([-50, -30, -10, 10, 30, 50]) AS shock_pct
    FROM reserves WHERE snapshot_day = '2025-03-01'
),
toppled AS (
    SELECT day, moved, shock_pct, user_address
    FROM (SELECT *, if(underlying_asset = moved, 1 + shock_pct / 100, 1) AS scale
          FROM scenarios JOIN weighted_holdings USING (day))
    GROUP BY ALL
    HAVING sum(scale * weighted_usd) / nullif(sum(scale * debt_usd), 0) < 1
)
SELECT moved AS underlying_asset, shock_pct, count(user_address) AS accounts,
       coalesce(sum(debt_usd), 0) AS debt_usd
FROM scenarios
LEFT JOIN (FROM toppled JOIN health USING (day, user_address)
           WHERE deposit_usd > 100 AND health_factor >= 1) USING (moved, shock_pct)
GROUP BY moved, shock_pct
