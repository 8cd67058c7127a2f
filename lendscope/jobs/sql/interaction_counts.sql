SELECT user_address, count(*) AS count
FROM credited
WHERE feed_day BETWEEN DATE '2025-03-01' - 186 AND '2025-03-01'
GROUP BY user_address
