SELECT user_address, underlying_asset, min(day) AS valid_from,
       last(next_day ORDER BY day) AS valid_to,
       decimals, scaled_atoken_balance, scaled_variable_debt
FROM (SELECT *, day_no - row_number() OVER (
                    PARTITION BY user_address, underlying_asset, decimals,
                                 scaled_atoken_balance, scaled_variable_debt
                    ORDER BY day) AS run
      FROM (SELECT DISTINCT * FROM balances) JOIN snapshot_days ON day = snapshot_day)
GROUP BY user_address, underlying_asset, decimals, scaled_atoken_balance, scaled_variable_debt, run
