SELECT day, row_number() OVER (PARTITION BY day ORDER BY debt_usd DESC, user_address)::INT AS place,
       user_address, deposit_usd, debt_usd, health_factor, main_collateral
FROM health
JOIN (SELECT day, user_address,
             first(underlying_asset ORDER BY deposit_usd DESC, underlying_asset) AS main_collateral
      FROM holdings GROUP BY ALL) USING (day, user_address)
WHERE deposit_usd > 100 AND health_factor < 1.25
QUALIFY place <= 100
