SELECT snapshot_day AS day, underlying_asset, count(*) AS positions,
       sum(coalesce(deposit, '0')::BIGNUM)::VARCHAR AS scaled_deposits,
       sum(coalesce(debt, '0')::BIGNUM)::VARCHAR AS scaled_debts,
       count(*) FILTER (deposit IS NULL) + count(*) FILTER (debt IS NULL) AS bad_amounts
FROM (SELECT DISTINCT *,
             if(scaled_atoken_balance SIMILAR TO '[0-9]+', scaled_atoken_balance, NULL) AS deposit,
             if(scaled_variable_debt SIMILAR TO '[0-9]+', scaled_variable_debt, NULL) AS debt
      FROM balances)
GROUP BY snapshot_day, underlying_asset
