SELECT day, user_address, emode, deposit_usd, debt_usd, weighted_usd, health_factor
FROM health
