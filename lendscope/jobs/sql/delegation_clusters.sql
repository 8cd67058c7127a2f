WITH RECURSIVE labels(user_address, cluster_id) USING KEY (user_address) AS (
    SELECT DISTINCT here, here FROM links
    UNION ALL
    SELECT there, min(labels.cluster_id)
    FROM labels
    JOIN links ON here = labels.user_address
    JOIN recurring.labels AS settled ON settled.user_address = there
    WHERE labels.cluster_id < settled.cluster_id
    GROUP BY there
)
SELECT user_address, cluster_id, count(*) OVER members AS cluster_size,
       coalesce(sum(deposit_usd) OVER members, 0) AS cluster_deposit_usd,
       coalesce(sum(debt_usd) OVER members, 0) AS cluster_debt_usd
FROM labels LEFT JOIN (FROM account_totals WHERE day = '2025-03-01') USING (user_address)
WINDOW members AS (PARTITION BY cluster_id)
