SELECT apbldgkey, apno, substr(apno, 1, 3) AS appl_type,
       CASE WHEN upper(substr(apno, 1, 3)) = 'DEM' THEN 'Demolition' ELSE worktype END AS worktype,
       CASE WHEN upper(rtrim(planrevtypecd)) = 'C' THEN 'COMMERCIAL'
            WHEN upper(rtrim(planrevtypecd)) = 'R1' THEN 'RESIDENTIAL 1/2'
            WHEN upper(rtrim(planrevtypecd)) = 'R3' THEN 'RESIDENTIAL 3 OR MORE'
            ELSE planrevtypecd END AS review_type
FROM bldgappl
