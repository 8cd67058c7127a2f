SELECT day, underlying_asset, event_type, count(*) AS event_count,
       count(*) FILTER (feed_day > day) AS late_events,
       sum(if(amount SIMILAR TO '[0-9]+', amount, '0')::DOUBLE) AS base_units
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(block_time))::DATE AS day FROM actions)
WHERE event_type IN ('supply', 'borrow', 'withdraw', 'repay')
GROUP BY day, underlying_asset, event_type
