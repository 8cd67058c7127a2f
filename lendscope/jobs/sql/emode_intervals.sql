WITH winners AS (
    SELECT active_user_address AS user_address, filing.file_day AS valid_from, emode
    FROM (SELECT DISTINCT active_user_address, file_day FROM emodes) AS filing
    JOIN emodes AS known USING (active_user_address)
    WHERE known.file_day <= filing.file_day
    QUALIFY row_number() OVER (PARTITION BY active_user_address, filing.file_day
        ORDER BY snapshot_block DESC, known.file_day DESC, emode DESC NULLS LAST) = 1
),
switches AS (
    FROM winners
    QUALIFY [emode] IS DISTINCT FROM
            lag([emode]) OVER (PARTITION BY user_address ORDER BY valid_from)
)
SELECT user_address, valid_from,
       lead(valid_from) OVER (PARTITION BY user_address ORDER BY valid_from) AS valid_to, emode
FROM switches
