WITH busiest AS (
    SELECT user_address
    FROM (SELECT DISTINCT user_address FROM balances) LEFT JOIN credited USING (user_address)
    GROUP BY user_address
    ORDER BY count(feed_day) DESC, user_address
    LIMIT 1
)
SELECT user_address, day, underlying_asset, deposit_usd, debt_usd,
       deposit_usd / nullif(sum(deposit_usd) OVER (PARTITION BY day), 0) AS collateral_share,
       (SELECT count(*) FROM credited
        WHERE credited.user_address = holdings.user_address AND feed_day = day
          AND credited.underlying_asset = holdings.underlying_asset) AS event_count
FROM holdings JOIN busiest USING (user_address)
