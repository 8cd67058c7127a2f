WITH dated_events AS (SELECT *, make_timestamp(epoch_us(block_time))::DATE AS day FROM credited),
falls AS (
    SELECT earlier.day + 1 AS day, earlier.user_address, earlier.underlying_asset,
           unnest(['withdraw', 'repay']) AS event_type,
           unnest([earlier.deposit - if(later.day IS NULL, 0, later.deposit),
                   earlier.debt - if(later.day IS NULL, 0, later.debt)]) AS fall
    FROM token_balances AS earlier
    LEFT JOIN token_balances AS later
        ON later.day = earlier.day + 1 AND later.user_address = earlier.user_address
       AND later.underlying_asset = earlier.underlying_asset
),
losses AS (
    SELECT day, user_address,
           sum(fall * owing::DOUBLE * 1e-27 * price) FILTER (event_type = 'repay') AS repaid_usd,
           sum(fall * earning::DOUBLE * 1e-27 * price) FILTER (event_type = 'withdraw')
               AS seized_usd
    FROM falls
    JOIN reserve_terms USING (day, underlying_asset)
    ANTI JOIN dated_events USING (day, user_address, underlying_asset, event_type)
    WHERE fall > 0 AND day IN (SELECT day FROM snapshot_days)
    GROUP BY day, user_address
),
weak AS (
    SELECT day + 1 AS day, user_address, health_factor AS previous_factor
    FROM health
    ANTI JOIN (FROM valued WHERE deposit_usd IS NULL OR debt_usd IS NULL) USING (day, user_address)
    WHERE health_factor < 1.25
),
whole_feeds AS (
    SELECT day FROM dated_events WHERE event_type IN ('repay', 'withdraw')
    GROUP BY day, event_type
    HAVING epoch(day + 1) - max(epoch_us(block_time) // 1000000)
           <= greatest(864000 / count(*), 3600)
)
SELECT *, (SELECT count(*) = 2 FROM whole_feeds WHERE whole_feeds.day = losses.day)
              AS feeds_complete
FROM losses JOIN weak USING (day, user_address)
WHERE repaid_usd > 0 AND seized_usd / repaid_usd BETWEEN 0.5 AND 2
