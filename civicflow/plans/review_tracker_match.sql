WITH RECURSIVE tasks AS (
  SELECT reviewtaskkey, apbldgkey, upper(rtrim(dept, ' ')) AS dept, suspdt FROM reviewtask
), reviews AS (
  SELECT row_number() OVER () AS n, apbldgkey, upper(rtrim(dept, ' ')) AS dept, apbldgreviewtypekey, suspdt
  FROM (SELECT DISTINCT * FROM bldgreview)
), ranked AS (
  SELECT reviewtaskkey, n, row_number() OVER (
           PARTITION BY apbldgkey, dept
           ORDER BY abs(epoch_us(t.suspdt) - epoch_us(r.suspdt)), reviewtaskkey, r.suspdt, apbldgreviewtypekey, n) AS place,
         apbldgkey, dept
  FROM tasks t JOIN reviews r USING (apbldgkey, dept) WHERE t.suspdt IS NOT NULL AND r.suspdt IS NOT NULL
), walk AS (
  SELECT apbldgkey, dept, place, [reviewtaskkey] AS used_tasks, [n] AS used_reviews, reviewtaskkey, n, true AS kept
  FROM ranked WHERE place = 1
  UNION ALL
  SELECT r.apbldgkey, r.dept, r.place,
         CASE WHEN free THEN list_append(w.used_tasks, r.reviewtaskkey) ELSE w.used_tasks END,
         CASE WHEN free THEN list_append(w.used_reviews, r.n) ELSE w.used_reviews END,
         r.reviewtaskkey, r.n, free
  FROM (
    SELECT r.*, NOT list_contains(w.used_tasks, r.reviewtaskkey) AND NOT list_contains(w.used_reviews, r.n) AS free
    FROM walk w JOIN ranked r ON r.apbldgkey = w.apbldgkey AND r.dept = w.dept AND r.place = w.place + 1
  ) r JOIN walk w ON r.apbldgkey = w.apbldgkey AND r.dept = w.dept AND r.place = w.place + 1
), matched AS (SELECT reviewtaskkey, n FROM walk WHERE kept)
SELECT CASE WHEN t.reviewtaskkey IS NULL THEN 'review_only' WHEN r.n IS NULL THEN 'task_only' ELSE 'matched' END AS status,
       coalesce(t.apbldgkey, r.apbldgkey) AS apbldgkey, coalesce(t.dept, r.dept) AS dept, t.reviewtaskkey,
       t.suspdt AS task_due, r.apbldgreviewtypekey, r.suspdt AS review_due
FROM tasks t LEFT JOIN matched m USING (reviewtaskkey) FULL JOIN reviews r ON r.n = m.n
