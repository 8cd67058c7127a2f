SELECT month_start,
       row_number() OVER (PARTITION BY month_start
           ORDER BY beneficiaries DESC, supplies + borrows DESC, sender)::INT AS place,
       sender, beneficiaries, supplies, borrows
FROM (SELECT date_trunc('month', feed_day)::DATE AS month_start, user_address AS sender,
             count(DISTINCT on_behalf_of) AS beneficiaries,
             count(*) FILTER (event_type = 'supply') AS supplies,
             count(*) FILTER (event_type = 'borrow') AS borrows
      FROM delegations GROUP BY ALL)
QUALIFY place <= 20
