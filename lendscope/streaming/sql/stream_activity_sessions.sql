SELECT user_address, min(moment) AS session_start, max(moment) AS session_end,
       count(*) AS event_count, count(*) FILTER (event_type = 'borrow') AS borrows
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
                    OVER (PARTITION BY user_address ORDER BY moment) AS session_no
      FROM (SELECT *, moment - lag(moment) OVER (PARTITION BY user_address ORDER BY moment) AS pause
            FROM (SELECT DISTINCT *, make_timestamp(epoch_us(block_time)) AS moment FROM credited)))
GROUP BY user_address, session_no
