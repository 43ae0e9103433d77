WITH active AS (
    SELECT uid, date_trunc('week', start_ts)::DATE AS monday, min(monday) OVER (PARTITION BY uid) AS cohort_week
    FROM reports WHERE uid IS NOT NULL AND start_ts IS NOT NULL
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since, count(DISTINCT uid) AS riders,
    count(DISTINCT uid) / max(members) AS retained
FROM active JOIN (SELECT cohort_week, count(DISTINCT uid) AS members FROM active GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, weeks_since
