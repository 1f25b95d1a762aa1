SELECT summary, value, rank, count, round_even(10000 * count / all_rows, 0) / 100 AS percentage
FROM frequencies
