WITH daily AS (SELECT CAST(adddttm AS DATE) AS d, count(*) AS n FROM caseinfo GROUP BY 1),
days AS (
    SELECT CAST(d AS DATE) AS d
    FROM range((SELECT min(d) FROM daily), (SELECT max(d) FROM daily) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT days.d, coalesce(daily.n, 0) AS new_cases,
       (SELECT coalesce(sum(n), 0) FROM daily x WHERE x.d BETWEEN days.d - 6 AND days.d) AS cases_7d,
       (SELECT coalesce(sum(n), 0) FROM daily x WHERE x.d BETWEEN days.d - 27 AND days.d) AS cases_28d
FROM days LEFT JOIN daily ON daily.d = days.d
