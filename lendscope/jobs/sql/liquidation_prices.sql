SELECT user_address, underlying_asset,
       ((total.debt_usd - held.debt_usd) - (total.weighted_usd - held.weighted_usd))
           / nullif(held.weighted_usd - held.debt_usd, 0) AS multiplier,
       multiplier * price_usd AS liquidation_price
FROM weighted_holdings AS held JOIN health AS total USING (day, user_address)
WHERE day = '2025-03-01' AND total.deposit_usd > 100 AND total.debt_usd > 0 AND health_factor > 1
  AND multiplier BETWEEN 0.01 AND 100
