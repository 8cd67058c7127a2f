SELECT user_address, count(*) AS count, max(feed_day) AS last_day
FROM credited
GROUP BY user_address
