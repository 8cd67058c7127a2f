SELECT day, n AS accounts,
       sum((n + 1 - 2 * place) * deposit_usd) / (n * total) AS gini,
       sum(deposit_usd) FILTER (place <= ceil(n / 100)) / total AS top_percent_share,
       sum(deposit_usd) FILTER (place <= ceil(n / 10)) / total AS top_tenth_share,
       min(place) FILTER (held_so_far > total / 2) AS half_holders
FROM (SELECT day, deposit_usd, row_number() OVER from_top AS place,
             sum(deposit_usd) OVER from_top AS held_so_far
      FROM ranked
      WINDOW from_top AS (PARTITION BY day ORDER BY deposit_usd DESC, user_address))
JOIN (SELECT day, count(*) AS n, sum(deposit_usd) AS total FROM ranked GROUP BY day) USING (day)
GROUP BY day, n, total
