WITH terms AS (
    SELECT snapshot_day AS day, underlying_asset, price_usd AS p,
           try_cast(liquidity_index AS DOUBLE) * 1e-27 AS i
    FROM reserves
    WHERE liquidity_index SIMILAR TO '[0-9]+' AND NOT isnan(price_usd)
      AND snapshot_day IN (SELECT day FROM snapshot_days)
),
amounts AS (
    SELECT DISTINCT snapshot_day AS day, user_address, underlying_asset,
           coalesce(scaled_atoken_balance SIMILAR TO '[0-9]+', false) AS readable,
           try_cast(scaled_atoken_balance AS DOUBLE) / pow(10, decimals) AS q
    FROM balances
),
nights AS (
    SELECT day, underlying_asset, coalesce(earlier.q, 0) AS q0, coalesce(later.q, 0) AS q1
    FROM amounts AS later
    FULL JOIN (SELECT * REPLACE (day + 1 AS day) FROM amounts) AS earlier
        USING (day, user_address, underlying_asset)
    WHERE earlier.readable IS NOT FALSE AND later.readable IS NOT FALSE
)
SELECT day, underlying_asset,
       sum(greatest((q1 - q0) * later.i * later.p, 0)) AS inflow_usd,
       sum(greatest((q0 - q1) * later.i * later.p, 0)) AS outflow_usd,
       coalesce(sum(q0 * (later.i - earlier.i) * later.p), 0) AS interest_usd,
       coalesce(sum(q0 * earlier.i * (later.p - earlier.p)), 0) AS price_effect_usd
FROM terms AS later
JOIN (SELECT * REPLACE (day + 1 AS day) FROM terms) AS earlier USING (day, underlying_asset)
LEFT JOIN nights USING (day, underlying_asset)
GROUP BY day, underlying_asset
