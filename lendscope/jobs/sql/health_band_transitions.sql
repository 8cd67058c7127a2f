SELECT later.day, earlier.band AS from_band, later.band AS to_band, count(*) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY later.day, earlier.band) AS share
FROM health AS later
JOIN health AS earlier ON earlier.user_address = later.user_address AND earlier.day = later.day - 1
WHERE earlier.deposit_usd > 100 AND later.deposit_usd > 100
GROUP BY later.day, earlier.band, later.band
