SELECT month_start, underlying_asset, sum(earned) AS earned_usd, sum(owed) AS owed_usd,
       sum(owed - earned) AS margin_usd
FROM nightly_interest
GROUP BY month_start, underlying_asset
