-- zip_centroids: see the query of the same name in strata.plans.
, p AS (
    SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM geolocation_raw
    WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL AND NOT isnan(geolocation_lat)
      AND NOT isnan(geolocation_lng) AND geolocation_lat BETWEEN -33.8 AND 5.3
      AND geolocation_lng BETWEEN -74.0 AND -34.8)
SELECT geolocation_zip_code_prefix, COUNT(*) AS points, AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng
FROM p GROUP BY 1
