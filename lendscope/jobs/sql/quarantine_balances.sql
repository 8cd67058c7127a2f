SELECT snapshot_day, user_address, underlying_asset,
       CASE WHEN (scaled_atoken_balance SIMILAR TO '[0-9]+'
                  AND scaled_variable_debt SIMILAR TO '[0-9]+')
                 IS NOT TRUE THEN 'bad_amount'
            WHEN liquidity_index IS NULL THEN 'no_reserve'
            WHEN NOT (liquidity_index SIMILAR TO '[0-9]+'
                      AND variable_borrow_index SIMILAR TO '[0-9]+')
                 THEN 'bad_index'
            WHEN price_usd IS NULL OR isnan(price_usd) THEN 'no_price'
            WHEN copies > 1 THEN 'repeated' END AS reason,
       copies
FROM (SELECT *, count(*) AS copies FROM balances GROUP BY ALL)
LEFT JOIN reserves USING (snapshot_day, underlying_asset)
WHERE reason IS NOT NULL
