SELECT ['tier', 'day', 'month', 'all'][bit_count(grouping(month_start, end_day, charge)) + 1] AS grain,
    month_start, end_day, charge, count(*) AS rental_count, count(DISTINCT uid) AS accounts,
    sum(minutes)::BIGINT AS minutes, sum(charge)::BIGINT AS revenue
FROM (SELECT *, date_trunc('month', end_time)::DATE AS month_start, end_time::DATE AS end_day FROM billable)
GROUP BY ROLLUP (month_start, end_day, charge) HAVING count(*) > 0
