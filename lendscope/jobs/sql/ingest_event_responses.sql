SELECT response_id, record_no, day AS feed_day, event_type,
       record ->> 'user' AS user_address,
       record ->> 'onBehalfOf' AS on_behalf_of,
       record ->> 'reserve' AS underlying_asset,
       record ->> 'amount' AS amount,
       try_cast(regexp_extract(record ->> 'blockNumber', '^-?[0-9]+$') AS BIGINT) AS block_number,
       try_cast(regexp_extract(record ->> 'logIndex', '^-?[0-9]+$') AS BIGINT) AS log_index,
       make_timestamp(1000000 * try_cast(regexp_extract(record ->> 'timestamp', '^-?[0-9]+$')
                                         AS BIGINT)) AS block_time,
       if(event_type IN ('supply', 'borrow'), on_behalf_of, user_address) AS credited_address
FROM page_records
WHERE feed = 'events' AND event_type IN ('supply', 'borrow', 'withdraw', 'repay')
