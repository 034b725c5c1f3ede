SELECT CASE grouping(borough, zone_name) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'total' END AS rollup_level,
       borough, zone_name, count(*) AS trips, CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(tip_amount AS DECIMAL(18, 2))) AS DOUBLE) AS tips
FROM yellow_trips LEFT JOIN taxi_zones ON pulocationid = locationid
GROUP BY ROLLUP (borough, zone_name)
