-- Areas of touching dense cells, by transitive closure.
WITH RECURSIVE dense AS (
    SELECT floor(8 * lat)::INTEGER AS y, floor(8 * lng)::INTEGER AS x, count(*) AS n, sum(lat) AS lats, sum(lng) AS lngs
    FROM map_points WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 GROUP BY y, x HAVING n >= 3
),
touching AS (
    SELECT [a.y, a.x] AS cell, [b.y, b.x] AS beside
    FROM dense a JOIN dense b ON b.y BETWEEN a.y - 1 AND a.y + 1 AND b.x BETWEEN a.x - 1 AND a.x + 1
),
linked AS (
    SELECT cell, beside AS other FROM touching
    UNION
    SELECT l.cell, t.beside FROM linked l JOIN touching t ON l.other = t.cell
),
areas AS (
    SELECT cell, min(other) AS area FROM linked GROUP BY cell
)
SELECT area[1] AS cell_lat, area[2] AS cell_lng, count(*) AS cells, sum(n)::BIGINT AS points,
       sum(lats) / sum(n) AS lat, sum(lngs) / sum(n) AS lng
FROM dense JOIN areas ON cell = [y, x] GROUP BY area
