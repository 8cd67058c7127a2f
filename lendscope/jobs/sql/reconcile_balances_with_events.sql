WITH states AS (
    SELECT DISTINCT snapshot_day AS day, user_address, underlying_asset,
           [scaled_atoken_balance, scaled_variable_debt] AS amounts
    FROM balances
),
changes AS (
    SELECT day, user_address, underlying_asset, true AS changed
    FROM states AS later
    FULL JOIN (SELECT * REPLACE (day + 1 AS day) FROM states) AS earlier
        USING (day, user_address, underlying_asset)
    WHERE coalesce(later.amounts, ['0', '0']) IS DISTINCT FROM coalesce(earlier.amounts, ['0', '0'])
),
moves AS (
    SELECT DISTINCT make_timestamp(epoch_us(block_time))::DATE AS day, user_address,
           underlying_asset, true AS active
    FROM credited
)
SELECT day, underlying_asset, count(*) FILTER (changed AND active) AS explained,
       count(*) FILTER (active IS NULL) AS changed_only,
       count(*) FILTER (changed IS NULL) AS active_only
FROM changes FULL JOIN moves USING (day, user_address, underlying_asset)
WHERE day IN (SELECT next_day FROM snapshot_days WHERE next_day = day + 1)
GROUP BY day, underlying_asset
