-- Markers per region and language, with their share of the region.
SELECT region_name, language, count(*) AS markers,
       count(*) / sum(count(*)) OVER (PARTITION BY region_name) AS region_share
FROM map_points JOIN region_boxes ON lat_low <= lat AND lat < lat_high AND lng_low <= lng AND lng < lng_high
WHERE language IS NOT NULL GROUP BY region_name, language
