SELECT *, 100 * count / sum(count) OVER () AS violation_percentage FROM listed_types
