SELECT addrkey, max(prclid) AS prclid FROM bldgappl GROUP BY addrkey
