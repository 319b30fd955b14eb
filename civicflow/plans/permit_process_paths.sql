WITH entries AS (
  SELECT a.apbldgkey, substr(a.apno, 1, 3) AS appl_type, upper(rtrim(l.code, ' ')) AS state, l.statusdttm
  FROM bldgstatuslog l JOIN bldgappl a USING (apbldgkey) WHERE l.statusdttm IS NOT NULL
), states AS (
  SELECT apbldgkey, appl_type, state, min(statusdttm) AS entered FROM entries GROUP BY ALL
), paths AS (
  SELECT apbldgkey, appl_type, string_agg(state, ' > ' ORDER BY entered, state) AS path FROM states GROUP BY ALL
), spans AS (
  SELECT apbldgkey, date_diff('day', min(statusdttm)::DATE, max(statusdttm)::DATE) AS days FROM entries GROUP BY ALL
)
SELECT appl_type, path, count(*) AS permits,
       CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days
FROM paths JOIN spans USING (apbldgkey) GROUP BY ALL
