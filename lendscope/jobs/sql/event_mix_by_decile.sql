SELECT decile, count(*) AS accounts, count(*) FILTER (event_count = 0) AS idle_accounts,
       sum(supplies)::BIGINT AS supplies, sum(borrows)::BIGINT AS borrows,
       sum(withdrawals)::BIGINT AS withdrawals, sum(repayments)::BIGINT AS repayments,
       median(event_count) AS median_events
FROM (SELECT decile, count(event_type) AS event_count,
             count(*) FILTER (event_type = 'supply') AS supplies,
             count(*) FILTER (event_type = 'borrow') AS borrows,
             count(*) FILTER (event_type = 'withdraw') AS withdrawals,
             count(*) FILTER (event_type = 'repay') AS repayments
      FROM ranked
      LEFT JOIN (FROM credited WHERE feed_day BETWEEN '2024-08-27' AND '2025-03-01')
          USING (user_address)
      WHERE day = '2025-03-01'
      GROUP BY decile, user_address)
GROUP BY decile
