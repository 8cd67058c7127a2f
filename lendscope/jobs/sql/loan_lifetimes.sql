WITH flows AS (
    SELECT DISTINCT block_number, log_index, user_address, underlying_asset, event_type, block_time,
           if(event_type = 'borrow', ltrim(amount, '0'), '0')::BIGNUM AS lent,
           if(event_type = 'repay', ltrim(amount, '0'), '0')::BIGNUM AS repaid
    FROM credited
    WHERE event_type IN ('borrow', 'repay') AND amount SIMILAR TO '0*[1-9][0-9]*'
),
totals AS (
    SELECT *, sum(lent) OVER so_far AS lent_to, sum(repaid) OVER so_far AS offered
    FROM flows
    WINDOW so_far AS (PARTITION BY user_address, underlying_asset ORDER BY block_number, log_index)
),
used AS (
    SELECT *, offered - max(if(offered > lent_to, offered - lent_to, '0'::BIGNUM)) OVER (
               PARTITION BY user_address, underlying_asset ORDER BY block_number, log_index
           ) AS paid_to
    FROM totals
),
payments AS (
    SELECT user_address, underlying_asset, block_time AS paid_at, paid_to,
           lag(paid_to, 1, '0'::BIGNUM) OVER (
               PARTITION BY user_address, underlying_asset ORDER BY block_number, log_index
           ) AS paid_from
    FROM used QUALIFY paid_from < paid_to
)
SELECT block_number, log_index, loan.user_address, loan.underlying_asset, block_time AS opened_at,
       max(paid_at) FILTER (paid_to >= lent_to) AS closed_at, count(paid_to) AS repayments,
       if(closed_at IS NULL, coalesce(lent_to - max(paid_to), lent)::VARCHAR, '0') AS outstanding
FROM totals AS loan
LEFT JOIN payments
    ON payments.user_address = loan.user_address
    AND payments.underlying_asset = loan.underlying_asset
    AND paid_from < lent_to AND paid_to + lent > lent_to
WHERE event_type = 'borrow'
GROUP BY block_number, log_index, loan.user_address, loan.underlying_asset, block_time, lent, lent_to
