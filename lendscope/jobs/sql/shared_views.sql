-- Views that the jobs' statements share. DuckDB evaluates only those that a statement uses.
WITH
valued AS (
    SELECT snapshot_day AS day, user_address, underlying_asset, price_usd,
           liquidation_threshold * 1e-4 AS threshold,
           CASE WHEN scaled_atoken_balance SIMILAR TO '[0-9]+'
                     AND liquidity_index SIMILAR TO '[0-9]+'
                     AND NOT isnan(price_usd)
                THEN scaled_atoken_balance::DOUBLE / pow(10, decimals)
                     * liquidity_index::DOUBLE * 1e-27 * price_usd END AS deposit_usd,
           CASE WHEN scaled_variable_debt SIMILAR TO '[0-9]+'
                     AND variable_borrow_index SIMILAR TO '[0-9]+'
                     AND NOT isnan(price_usd)
                THEN scaled_variable_debt::DOUBLE / pow(10, decimals)
                     * variable_borrow_index::DOUBLE * 1e-27 * price_usd END AS debt_usd
    FROM balances LEFT JOIN reserves USING (snapshot_day, underlying_asset)
),
holdings AS (
    SELECT day, user_address, underlying_asset, price_usd, threshold, count(*) AS position_rows,
           coalesce(sum(deposit_usd), 0) AS deposit_usd, coalesce(sum(debt_usd), 0) AS debt_usd
    FROM valued GROUP BY ALL
),
account_totals AS (
    SELECT day, user_address, sum(deposit_usd) AS deposit_usd, sum(debt_usd) AS debt_usd,
           sum(position_rows)::BIGINT AS position_rows
    FROM holdings GROUP BY ALL
),
known_modes AS (
    SELECT day, user_address, emode
    FROM (SELECT DISTINCT snapshot_day AS day, user_address FROM balances)
    JOIN emodes ON active_user_address = user_address AND file_day <= day
    QUALIFY row_number() OVER (PARTITION BY day, user_address
        ORDER BY snapshot_block DESC, file_day DESC, emode DESC NULLS LAST) = 1
),
weighted_holdings AS (
    SELECT *, coalesce(if(emode = 0, threshold, 0.95::DOUBLE) * deposit_usd, 0) AS weighted_usd
    FROM holdings LEFT JOIN known_modes USING (day, user_address)
),
health AS (
    SELECT *, if(debt_usd = 0, 1e6, weighted_usd / debt_usd) AS health_factor,
           (1 + len([edge FOR edge IN [1, 1.25, 1.5, 2, 3, 4, 5, 100]
                     IF if(debt_usd = 0, 1e6, weighted_usd / debt_usd) >= edge]))::INT AS band,
           ['[0, 1[', '[1, 1.25[', '[1.25, 1.50[', '[1.50, 2.00[', '[2.00, 3.00[', '[3.00, 4.00[',
            '[4.00, 5.00[', '[5.00, 100[', '[100, +inf['][band] AS category
    FROM account_totals
    JOIN (SELECT day, user_address, emode, sum(weighted_usd) AS weighted_usd
          FROM weighted_holdings GROUP BY ALL) USING (day, user_address)
),
size_bands AS (
    SELECT day, side,
           CASE WHEN usd < 1e3 THEN 'less than 1000'
                WHEN usd < 1e4 THEN 'between 1000 and 10000'
                WHEN usd < 1e5 THEN 'between 10000 and 100000'
                WHEN usd < 1e6 THEN 'between 100000 and 1e6'
                ELSE 'more than 1e6' END AS category,
           count(*) AS count
    FROM (SELECT day, unnest(['deposit', 'debt']) AS side, unnest([deposit_usd, debt_usd]) AS usd
          FROM account_totals WHERE deposit_usd > 100)
    GROUP BY ALL
),
ranked AS (
    SELECT *,
           least(10, 1 + 10 * (count(*) OVER up_to - 1)
                         // nullif(count(*) OVER whole - 1, 0))::INT AS decile,
           least(10, 1 + 10 * (sum(position_rows) OVER up_to - 1)
                         // nullif(sum(position_rows) OVER whole - 1, 0))::INT AS row_decile
    FROM account_totals WHERE deposit_usd > 100
    WINDOW whole AS (PARTITION BY day), up_to AS (PARTITION BY day ORDER BY deposit_usd)
),
pieces AS (
    SELECT day, user_address,
           held.underlying_asset AS collateral_asset, owed.underlying_asset AS debt_asset,
           held.deposit_usd / total.deposit_usd AS collateral_share,
           owed.debt_usd * collateral_share AS piece_usd
    FROM account_totals AS total
    JOIN holdings AS held USING (day, user_address)
    JOIN holdings AS owed USING (day, user_address)
    WHERE total.debt_usd > 100 AND held.deposit_usd > 0 AND owed.debt_usd > 0
),
asset_pairs AS (
    SELECT snapshot_day AS day,
           held.underlying_asset AS collateral_asset, owed.underlying_asset AS debt_asset,
           held.symbol AS symbolFrom, owed.symbol AS symbolTo
    FROM (FROM reserves LEFT JOIN symbols USING (underlying_asset)) AS held
    JOIN (FROM reserves LEFT JOIN symbols USING (underlying_asset)) AS owed USING (snapshot_day)
),
snapshot_days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS day_no,
           lead(day) OVER (ORDER BY day) AS next_day
    FROM (SELECT DISTINCT snapshot_day AS day FROM balances)
),
token_balances AS (
    SELECT DISTINCT snapshot_day AS day, user_address, underlying_asset,
           if(scaled_atoken_balance SIMILAR TO '[0-9]+', scaled_atoken_balance, NULL)::DOUBLE
               / pow(10, decimals) AS deposit,
           if(scaled_variable_debt SIMILAR TO '[0-9]+', scaled_variable_debt, NULL)::DOUBLE
               / pow(10, decimals) AS debt
    FROM balances
),
reserve_terms AS (
    SELECT snapshot_day AS day, underlying_asset, if(isnan(price_usd), NULL, price_usd) AS price,
           if(liquidity_index SIMILAR TO '[0-9]+', liquidity_index, NULL)::BIGNUM AS earning,
           if(variable_borrow_index SIMILAR TO '[0-9]+', variable_borrow_index, NULL)::BIGNUM
               AS owing
    FROM reserves
),
nightly_interest AS (
    SELECT user_address, underlying_asset, day, date_trunc('month', day)::DATE AS month_start,
           coalesce(deposit * (later.earning - earlier.earning)::DOUBLE * 1e-27 * later.price, 0)
               AS earned,
           coalesce(debt * (later.owing - earlier.owing)::DOUBLE * 1e-27 * later.price, 0) AS owed
    FROM token_balances
    LEFT JOIN reserve_terms AS earlier USING (day, underlying_asset)
    LEFT JOIN (SELECT * REPLACE (day - 1 AS day) FROM reserve_terms) AS later
        USING (day, underlying_asset)
),
credited AS (
    SELECT * FROM (
        SELECT * EXCLUDE (user_address, on_behalf_of),
               CASE WHEN event_type IN ('supply', 'borrow') THEN on_behalf_of
                    WHEN event_type IN ('withdraw', 'repay') THEN user_address END AS user_address
        FROM actions)
    WHERE user_address IS NOT NULL
),
activity_bands AS (
    FROM (VALUES (0, 6, '< 1/month'), (6, 183 / 7, '1/month to 1/week'),
                 (183 / 7, 183, '1/week to 1/day'), (183, 915, '1/day to 5/day'),
                 (915, 'inf'::DOUBLE, '> 5/day')) AS bands(low, high, category)
),
delegations AS (
    SELECT DISTINCT * FROM actions
    WHERE event_type IN ('supply', 'borrow') AND user_address <> on_behalf_of
),
links AS (
    SELECT user_address AS here, on_behalf_of AS there FROM delegations
    UNION SELECT on_behalf_of, user_address FROM delegations
),
page_records AS (
    SELECT * EXCLUDE (body, items), try_strptime(date_param, '%Y-%b-%d')::DATE AS day,
           (generate_subscripts(items, 1) - 1)::INT AS record_no, unnest(items) AS record
    FROM (SELECT *, if(json_valid(body), body, '[]') -> '$[*]' AS items
          FROM (SELECT 'balances' AS feed, * FROM balance_responses
                UNION ALL BY NAME SELECT 'reserves' AS feed, * FROM reserve_responses
                UNION ALL BY NAME SELECT 'events' AS feed, * FROM event_responses))
    WHERE day IS NOT NULL AND len([item FOR item IN items IF json_type(item) <> 'OBJECT']) = 0
),
csv_cells AS (
    SELECT feed, object_key, cell_no,
           try_cast(regexp_extract(object_key, 'users_balances_snapshot_date=([0-9-]{10})', 1)
                    AS DATE) AS file_day,
           coalesce(count_if(cell LIKE '%' || chr(10)) OVER (PARTITION BY feed, object_key
               ORDER BY cell_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS line_no,
           nullif(if(cell LIKE '"%', replace(cell[2:-3], '""', '"'), cell[:-2]), '') AS text
    FROM (SELECT feed, object_key, unnest(cells) AS cell, generate_subscripts(cells, 1) AS cell_no
          FROM (SELECT *, regexp_extract_all(
                       replace(ltrim(body, chr(65279)), chr(13) || chr(10), chr(10)) || chr(10),
                       '("([^"]|"")*"|[^,\n]*)[,\n]') AS cells
                FROM (SELECT 'emodes' AS feed, * FROM emode_files
                      UNION ALL SELECT 'symbols', * FROM symbol_files)))
),
csv_lines AS (
    SELECT feed, object_key, file_day, line_no, list(text ORDER BY cell_no) AS fields,
           first_value(fields) OVER (PARTITION BY feed, object_key ORDER BY line_no) AS header
    FROM csv_cells GROUP BY feed, object_key, file_day, line_no
    QUALIFY line_no > 0
)
