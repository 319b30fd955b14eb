-- Cases expanded to distinct failed codes with their violation group.
SELECT c.apcasekey, k.failedcode, k.codesection,
       CASE WHEN k.codesection IS NULL THEN 'OTHER'
            WHEN strpos(k.codesection, '.') > 0 THEN substr(k.codesection, 1, strpos(k.codesection, '.') - 1)
            ELSE k.codesection END AS code_viol_grp
FROM caseinfo c
LEFT JOIN (SELECT DISTINCT casekey, failedcode, codesection FROM casefailed) k ON k.casekey = c.apcasekey
