SELECT uid, month_start, rental_count, charged,
    (money - sum(charged) OVER (PARTITION BY uid ORDER BY month_start))::DECIMAL(18, 2) AS money_after
FROM accounts JOIN (
    SELECT uid, date_trunc('month', end_time)::DATE AS month_start, count(*) AS rental_count, sum(charge)::BIGINT AS charged
    FROM billable GROUP BY ALL
) USING (uid)
