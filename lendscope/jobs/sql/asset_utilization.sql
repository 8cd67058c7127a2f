SELECT day, underlying_asset, symbol,
       coalesce(sum(held.deposit_usd), 0) AS deposit_usd,
       coalesce(sum(held.debt_usd), 0) AS debt_usd,
       count(*) FILTER (held.deposit_usd > 0) AS depositors,
       count(*) FILTER (held.debt_usd > 0) AS borrowers,
       sum(held.debt_usd) / nullif(sum(held.deposit_usd), 0) AS utilization,
       max(held.deposit_usd) / nullif(sum(held.deposit_usd), 0) AS top_depositor_share
FROM (SELECT snapshot_day AS day, underlying_asset FROM reserves)
LEFT JOIN symbols USING (underlying_asset)
LEFT JOIN holdings AS held USING (day, underlying_asset)
GROUP BY day, underlying_asset, symbol
