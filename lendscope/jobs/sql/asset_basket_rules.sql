WITH borrowers AS (
    SELECT day, user_address FROM account_totals WHERE day = '2025-03-01' AND debt_usd > 100
),
held AS (FROM holdings JOIN borrowers USING (day, user_address) WHERE deposit_usd > 0),
left_sides AS (
    SELECT *, count(*) OVER (PARTITION BY collateral) AS holders
    FROM (SELECT user_address, underlying_asset AS collateral FROM held
          UNION ALL
          SELECT user_address, one.underlying_asset || '+' || other.underlying_asset
          FROM held AS one JOIN held AS other USING (user_address)
          WHERE one.underlying_asset < other.underlying_asset)
),
right_sides AS (
    SELECT user_address, underlying_asset AS debt_asset,
           count(*) OVER (PARTITION BY underlying_asset) AS debtors
    FROM holdings JOIN borrowers USING (day, user_address) WHERE debt_usd > 0
)
SELECT collateral, debt_asset, count(*) AS accounts, count(*) / holders AS confidence,
       count(*) / holders / (debtors / (SELECT count(*) FROM borrowers)) AS lift
FROM left_sides JOIN right_sides USING (user_address)
GROUP BY collateral, debt_asset, holders, debtors
HAVING count(*) >= 2 AND count(*) >= (SELECT count(*) / 1000 FROM borrowers)
