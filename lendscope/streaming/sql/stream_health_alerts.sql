SELECT later.day, later.user_address, earlier.health_factor AS previous_factor,
       later.health_factor, later.debt_usd
FROM health AS later
JOIN health AS earlier ON earlier.user_address = later.user_address AND earlier.day = later.day - 1
WHERE earlier.deposit_usd > 100 AND later.deposit_usd > 100
  AND earlier.health_factor >= 1 AND later.health_factor < 1
