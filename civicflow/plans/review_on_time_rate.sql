SELECT dept, CAST(year(compdttm) AS INTEGER) AS cal_yr, CAST(month(compdttm) AS INTEGER) AS month,
       count(*) AS completed, count(*) FILTER (WHERE compdttm <= suspdt) AS on_time,
       CAST(count(*) FILTER (WHERE compdttm <= suspdt) AS DOUBLE) / count(*) AS on_time_rate
FROM bldgreview WHERE compdttm IS NOT NULL AND suspdt IS NOT NULL
GROUP BY 1, 2, 3
