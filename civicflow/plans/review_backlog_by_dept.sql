SELECT dept, count(*) AS open_reviews,
       count(*) FILTER (WHERE suspdt < TIMESTAMP '{as_of}') AS overdue_reviews,
       min(suspdt) AS oldest_due
FROM bldgreview
WHERE compdttm IS NULL AND suspdt IS NOT NULL AND upper(rtrim(relevantreview)) = 'Y'
GROUP BY dept
