WITH r AS (
    SELECT upper(rtrim(assignto)) AS reviewer,
           count(*) FILTER (WHERE compdttm IS NULL) AS open_reviews,
           count(*) FILTER (WHERE compdttm IS NULL AND suspdt < TIMESTAMP '{as_of}') AS overdue_reviews,
           count(*) FILTER (WHERE compdttm IS NOT NULL) AS completed_reviews
    FROM bldgreview WHERE assignto IS NOT NULL GROUP BY 1
)
SELECT r.reviewer, s.fullname, r.open_reviews, r.overdue_reviews, r.completed_reviews
FROM r LEFT JOIN staff s ON upper(rtrim(s.empid)) = r.reviewer
