WITH known AS (FROM {{emode_intervals}} WHERE emode IS NOT NULL)
SELECT later.valid_from AS day, earlier.emode AS from_emode, later.emode AS to_emode,
       count(*) AS accounts
FROM known AS later
ASOF JOIN known AS earlier
    ON earlier.user_address = later.user_address AND later.valid_from > earlier.valid_from
GROUP BY ALL
HAVING earlier.emode <> later.emode
