WITH parcel AS (
  SELECT addrkey, max(prclid) AS prclid FROM (SELECT addrkey, prclid FROM bldgappl UNION ALL SELECT addrkey, NULL FROM caseinfo)
  GROUP BY addrkey
), cases AS (
  SELECT c.*, prclid,
         apcasekey NOT IN (SELECT casekey FROM caseoutcome WHERE closedttm < TIMESTAMP '{as_of}') AS is_open,
         apcasekey IN (SELECT casekey FROM casehearing
           WHERE upper(rtrim(name, ' ')) = 'CODE ENFORCEMENT BOARD HEARING' AND upper(rtrim(result, ' ')) <> 'ICBH') AS is_heard
  FROM caseinfo c JOIN parcel USING (addrkey)
), parcels AS (SELECT prclid FROM parcelroll UNION SELECT prclid FROM parcel)
SELECT p.prclid,
  (SELECT max(total_mkt) FROM parcelroll r WHERE r.prclid IS NOT DISTINCT FROM p.prclid AND NOT isnan(total_mkt)) AS market_value,
  (SELECT count(*) FROM parcel a WHERE a.prclid IS NOT DISTINCT FROM p.prclid) AS addresses,
  (SELECT count(*) FROM bldgappl b JOIN parcel a USING (addrkey) WHERE a.prclid IS NOT DISTINCT FROM p.prclid) AS permits,
  (SELECT count(*) FROM cases c WHERE c.prclid IS NOT DISTINCT FROM p.prclid) AS cases,
  (SELECT count(*) FROM cases c WHERE is_open AND c.prclid IS NOT DISTINCT FROM p.prclid) AS open_cases,
  (SELECT count(DISTINCT failedcode) FROM cases c JOIN casefailed ON casekey = apcasekey
    WHERE c.prclid IS NOT DISTINCT FROM p.prclid) AS failed_codes,
  (SELECT count(*) FROM cases c WHERE is_heard AND c.prclid IS NOT DISTINCT FROM p.prclid) AS hearing_cases,
  (SELECT max(adddttm) FROM cases c WHERE c.prclid IS NOT DISTINCT FROM p.prclid) AS last_case
FROM parcels p
