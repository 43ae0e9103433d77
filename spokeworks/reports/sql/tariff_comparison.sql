WITH bills AS (
    SELECT uid, sum(charge) AS as_now, unnest(['current', 'graded', 'simple']) AS tariff, unnest([
        sum(charge),
        sum(CASE WHEN minutes <= 15 THEN 0 WHEN minutes <= 30 THEN 1 WHEN minutes <= 45 THEN 2
            WHEN minutes <= 60 THEN 3 WHEN minutes <= 120 THEN 5 ELSE 8 END),
        sum(CASE WHEN minutes <= 45 THEN 1 ELSE 3 END)]) AS bill
    FROM billable GROUP BY uid
)
SELECT tariff, coalesce(sum(bill), 0)::BIGINT AS revenue, count(uid) FILTER (bill > as_now) AS pay_more,
    count(uid) FILTER (bill = as_now) AS pay_same, count(uid) FILTER (bill < as_now) AS pay_less
FROM (SELECT unnest(['current', 'graded', 'simple']) AS tariff) LEFT JOIN bills USING (tariff) GROUP BY tariff
