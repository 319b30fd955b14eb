SELECT apcasekey, phrase, count(*) AS matching_rows
FROM caselog, (VALUES ('water heater'), ('mold')) p(phrase)
WHERE comments IS NOT NULL AND strpos(lower(comments), lower(phrase)) > 0
GROUP BY 1, 2
