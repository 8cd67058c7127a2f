WITH fetched AS (
    SELECT day AS feed_day, event_type,
           try_cast(record ->> 'blockNumber' AS BIGINT) AS block_number,
           try_cast(record ->> 'logIndex' AS BIGINT) AS log_index
    FROM page_records
    WHERE feed = 'events' AND block_number IS NOT NULL AND log_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY block_number, log_index
        ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
)
SELECT feed_day, event_type, count(*) AS event_count, count(*) FILTER (is_new) AS appended
FROM (SELECT feed_day, event_type, false AS is_new FROM (SELECT DISTINCT * FROM actions)
      UNION ALL
      SELECT feed_day, event_type, true
      FROM fetched ANTI JOIN actions USING (block_number, log_index))
GROUP BY feed_day, event_type
