SELECT empid, upper(rtrim(empid)) AS empid_key,
       CASE WHEN expdate IS NULL AND fullname IS NOT NULL AND rtrim(fullname) <> '' THEN fullname ELSE '' END AS active_name,
       fullname AS any_name
FROM staff
