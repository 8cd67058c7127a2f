SELECT day, unnest(range(11))::INT AS tenth, unnest(cuts) AS cut_usd, accounts
FROM (SELECT day, count(*) AS accounts,
             quantile_cont(deposit_usd, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]) AS cuts
      FROM ranked GROUP BY day)
