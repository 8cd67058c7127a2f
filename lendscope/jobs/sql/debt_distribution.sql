SELECT category AS debt_category, count, day
FROM size_bands
WHERE side = 'debt' AND day BETWEEN '2023-01-27' AND '2025-03-01'
