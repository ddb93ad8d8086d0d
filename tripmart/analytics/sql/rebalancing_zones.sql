WITH RECURSIVE traffic AS (
    SELECT unnest([origin, destination]) AS a, unnest([destination, origin]) AS b, trips
    FROM route_counts WHERE origin <> destination
), partners AS (
    SELECT DISTINCT ON (a) a, b FROM traffic GROUP BY a, b ORDER BY a, sum(trips) DESC, b
), links AS (
    SELECT a, b FROM partners UNION SELECT b, a FROM partners
), reached(station_id, other) AS (
    SELECT DISTINCT station_id, station_id FROM trip_ends
    UNION
    SELECT station_id, b FROM reached JOIN links ON a = other
)
SELECT station_id, b AS partner_station_id, min(other) AS zone_id, count(*) AS zone_stations_cnt
FROM reached LEFT JOIN partners ON a = station_id
GROUP BY ALL
