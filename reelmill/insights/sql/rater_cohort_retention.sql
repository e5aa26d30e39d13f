WITH active AS (
    SELECT DISTINCT userId, month, min(month) OVER (PARTITION BY userId) AS cohort
    FROM history WHERE userId IS NOT NULL AND seconds IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT userId) AS cohort_size FROM active GROUP BY cohort)
SELECT
    cohort,
    date_diff('month', cohort, month)::INT AS months_since,
    count(*) AS active_users,
    cohort_size,
    count(*) / cohort_size AS retention
FROM active JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
