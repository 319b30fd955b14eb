SELECT licenseno, regexp_extract(licenseno, '^[^0-9]*', 0) AS license_type, count(DISTINCT apkey) AS licences
FROM tlattach WHERE licenseno IS NOT NULL GROUP BY licenseno
