-- Address groups linked through shared parcel ids, by transitive closure.
WITH RECURSIVE
links AS (SELECT DISTINCT addrkey, prclid FROM bldgappl WHERE prclid IS NOT NULL),
addrs AS (SELECT addrkey FROM caseinfo UNION SELECT addrkey FROM bldgappl),
pairs AS (SELECT DISTINCT a.addrkey AS a, b.addrkey AS b FROM links a JOIN links b ON a.prclid = b.prclid),
reach(a, b) AS (
    SELECT addrkey, addrkey FROM addrs
    UNION
    SELECT r.a, p.b FROM reach r JOIN pairs p ON p.a = r.b
),
grp AS (SELECT a AS addrkey, min(b) AS group_addrkey FROM reach GROUP BY a),
sizes AS (SELECT group_addrkey, count(*) AS group_addresses FROM grp GROUP BY group_addrkey),
parcels AS (
    SELECT g.group_addrkey, count(DISTINCT l.prclid) AS group_parcels
    FROM grp g JOIN links l ON l.addrkey = g.addrkey GROUP BY g.group_addrkey
)
SELECT g.addrkey, g.group_addrkey, s.group_addresses, coalesce(p.group_parcels, 0) AS group_parcels
FROM grp g JOIN sizes s USING (group_addrkey) LEFT JOIN parcels p USING (group_addrkey)
