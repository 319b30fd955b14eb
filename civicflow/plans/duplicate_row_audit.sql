-- Rows, distinct rows and repeats of every operational table.
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows FROM (
    SELECT 'caseinfo' AS table_name, (SELECT count(*) FROM caseinfo) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM caseinfo)) AS distinct_rows
    UNION ALL SELECT 'caseinsp' AS table_name, (SELECT count(*) FROM caseinsp) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM caseinsp)) AS distinct_rows
    UNION ALL SELECT 'casehearing' AS table_name, (SELECT count(*) FROM casehearing) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM casehearing)) AS distinct_rows
    UNION ALL SELECT 'caselog' AS table_name, (SELECT count(*) FROM caselog) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM caselog)) AS distinct_rows
    UNION ALL SELECT 'casefailed' AS table_name, (SELECT count(*) FROM casefailed) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM casefailed)) AS distinct_rows
    UNION ALL SELECT 'bldgappl' AS table_name, (SELECT count(*) FROM bldgappl) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM bldgappl)) AS distinct_rows
    UNION ALL SELECT 'bldgstatuslog' AS table_name, (SELECT count(*) FROM bldgstatuslog) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM bldgstatuslog)) AS distinct_rows
    UNION ALL SELECT 'bldgreview' AS table_name, (SELECT count(*) FROM bldgreview) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM bldgreview)) AS distinct_rows
    UNION ALL SELECT 'bldgcond' AS table_name, (SELECT count(*) FROM bldgcond) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM bldgcond)) AS distinct_rows
    UNION ALL SELECT 'tlattach' AS table_name, (SELECT count(*) FROM tlattach) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM tlattach)) AS distinct_rows
    UNION ALL SELECT 'staff' AS table_name, (SELECT count(*) FROM staff) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM staff)) AS distinct_rows
    UNION ALL SELECT 'census_payloads' AS table_name, (SELECT count(*) FROM census_payloads) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM census_payloads)) AS distinct_rows
)
