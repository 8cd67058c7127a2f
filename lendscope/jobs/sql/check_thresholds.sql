SELECT day, sum(position_rows)::BIGINT AS positions,
       coalesce(sum(position_rows) FILTER (lacks_threshold), 0)::BIGINT AS missing,
       min(underlying_asset) FILTER (lacks_threshold) AS first_asset,
       missing = 0 AS passed
FROM (SELECT *, emode = 0 AND threshold IS NULL AS lacks_threshold FROM weighted_holdings)
GROUP BY day
