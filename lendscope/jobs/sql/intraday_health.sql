WITH replayed AS (
    SELECT DISTINCT block_number, log_index, event_type, user_address, underlying_asset, amount,
           make_timestamp(epoch_us(block_time))::DATE - 1 AS day
    FROM credited
    WHERE make_timestamp(epoch_us(block_time))::DATE - 1 IN (SELECT snapshot_day FROM balances)
),
modes AS (
    SELECT day, user_address, emode
    FROM (SELECT DISTINCT day, user_address FROM replayed)
    JOIN emodes ON active_user_address = user_address AND file_day <= day
    QUALIFY row_number() OVER (PARTITION BY day, user_address
        ORDER BY snapshot_block DESC, file_day DESC, emode DESC NULLS LAST) = 1
),
moves AS (
    SELECT block_number, log_index, day, user_address,
           coalesce(if(amount SIMILAR TO '[0-9]+', amount, NULL)::DOUBLE / pow(10, decimals)
                    * if(isnan(price_usd), NULL, price_usd), 0) AS usd,
           CASE event_type WHEN 'supply' THEN usd WHEN 'withdraw' THEN -usd ELSE 0 END AS deposited,
           CASE event_type WHEN 'borrow' THEN usd WHEN 'repay' THEN -usd ELSE 0 END AS borrowed,
           if(emode = 0, coalesce(liquidation_threshold, 0) * 1e-4, 0.95::DOUBLE) AS threshold
    FROM replayed
    LEFT JOIN modes USING (day, user_address)
    LEFT JOIN (SELECT *, snapshot_day AS day FROM reserves) USING (day, underlying_asset)
    LEFT JOIN (SELECT underlying_asset, max(decimals) AS decimals FROM balances GROUP BY ALL)
        USING (underlying_asset)
),
after_each AS (
    SELECT block_number, log_index, moves.day + 1 AS day, user_address,
           coalesce(deposit_usd, 0) + sum(deposited) OVER so_far AS deposit_usd,
           coalesce(debt_usd, 0) + sum(borrowed) OVER so_far AS debt_usd,
           coalesce(weighted_usd, 0) + sum(threshold * deposited) OVER so_far AS weighted_usd
    FROM moves LEFT JOIN health USING (day, user_address)
    WINDOW so_far AS (PARTITION BY moves.day, user_address ORDER BY block_number, log_index)
)
SELECT *, if(debt_usd > 100, weighted_usd / debt_usd, NULL) AS health_factor FROM after_each
