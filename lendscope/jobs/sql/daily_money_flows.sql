WITH dated AS (
    SELECT DISTINCT block_number, log_index, event_type, user_address, underlying_asset, amount,
           make_timestamp(epoch_us(block_time))::DATE AS day
    FROM credited
),
priced AS (
    SELECT day, user_address, event_type,
           if(amount SIMILAR TO '[0-9]+', amount, NULL)::DOUBLE / pow(10, decimals) * price AS usd,
           (SELECT max(earlier.day) FROM snapshot_days AS earlier WHERE earlier.day < dated.day)
               AS ranked_on
    FROM dated
    LEFT JOIN reserve_terms USING (day, underlying_asset)
    LEFT JOIN (SELECT underlying_asset, max(decimals) AS decimals FROM balances GROUP BY ALL)
        USING (underlying_asset)
)
SELECT day, coalesce(decile, 0) AS decile, count(*) AS event_count,
       count(*) - count(usd) AS unvalued_events, count(DISTINCT user_address) AS accounts,
       coalesce(sum(usd) FILTER (event_type = 'supply'), 0) AS supplied_usd,
       coalesce(sum(usd) FILTER (event_type = 'withdraw'), 0) AS withdrawn_usd,
       coalesce(sum(usd) FILTER (event_type = 'borrow'), 0) AS borrowed_usd,
       coalesce(sum(usd) FILTER (event_type = 'repay'), 0) AS repaid_usd
FROM priced
LEFT JOIN (SELECT day AS ranked_on, user_address, decile FROM ranked) USING (ranked_on, user_address)
GROUP BY ALL
