SELECT day, category, count(*) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM (SELECT day, count(feed_day) AS event_count
      FROM ranked
      LEFT JOIN credited ON credited.user_address = ranked.user_address
                        AND feed_day BETWEEN day - 186 AND day
      GROUP BY day, ranked.user_address)
JOIN activity_bands ON event_count >= low AND event_count < high
GROUP BY day, category
