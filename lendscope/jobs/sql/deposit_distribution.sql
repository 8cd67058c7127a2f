SELECT category AS deposit_category, count, day
FROM size_bands
WHERE side = 'deposit' AND day BETWEEN '2023-01-27' AND '2025-03-01'
