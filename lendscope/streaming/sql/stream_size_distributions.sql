SELECT day, side, category, count
FROM size_bands
