-- Population per state and county, each block group from its latest accepted response.
WITH p AS (SELECT DISTINCT payload_id, status_code, body FROM census_payloads),
parsed AS (
    SELECT payload_id, status_code,
           CASE WHEN json_valid(body) AND json_structure(body) IN ('[["VARCHAR"]]', '[["NULL"]]')
                THEN CAST(json_transform(body, '[["VARCHAR"]]') AS VARCHAR[][]) END AS tbl
    FROM p
),
accepted AS (
    SELECT payload_id, tbl AS t FROM parsed
    WHERE status_code = 200 AND len(tbl) >= 1 AND len(list_filter(tbl, lambda x: x IS NULL)) = 0
      AND list_has_all(tbl[1], ['NAME', 'GEO_ID', 'B01001_001E', 'B01001_002E', 'B01001_026E',
                                'state', 'county', 'tract', 'block group'])
      AND (len(tbl) = 1 OR (list_min(list_transform(tbl[2:], lambda r: len(r))) = len(tbl[1])
                            AND list_max(list_transform(tbl[2:], lambda r: len(r))) = len(tbl[1])))
),
flat AS (
    SELECT payload_id, t[1] AS header, unnest(t[2:]) AS r, unnest(range(1, len(t))) AS pos FROM accepted
),
named AS (
    SELECT payload_id, pos,
           r[list_position(header, 'GEO_ID')] AS geo, r[list_position(header, 'state')] AS state,
           r[list_position(header, 'county')] AS county, r[list_position(header, 'B01001_001E')] AS tot,
           r[list_position(header, 'B01001_002E')] AS male, r[list_position(header, 'B01001_026E')] AS female
    FROM flat
),
latest AS (
    SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY geo ORDER BY payload_id DESC, pos DESC) = 1
)
SELECT state, county, count(DISTINCT geo) AS block_groups,
       coalesce(sum(CASE WHEN regexp_full_match(tot, '[0-9]+') THEN CAST(tot AS BIGINT) END), 0) AS total_pop,
       coalesce(sum(CASE WHEN regexp_full_match(male, '[0-9]+') THEN CAST(male AS BIGINT) END), 0) AS male_pop,
       coalesce(sum(CASE WHEN regexp_full_match(female, '[0-9]+') THEN CAST(female AS BIGINT) END), 0) AS female_pop,
       CAST(sum((CASE WHEN coalesce(regexp_full_match(tot, '[0-9]+'), false) THEN 0 ELSE 1 END)
              + (CASE WHEN coalesce(regexp_full_match(male, '[0-9]+'), false) THEN 0 ELSE 1 END)
              + (CASE WHEN coalesce(regexp_full_match(female, '[0-9]+'), false) THEN 0 ELSE 1 END)) AS BIGINT) AS skipped_values
FROM latest GROUP BY state, county
