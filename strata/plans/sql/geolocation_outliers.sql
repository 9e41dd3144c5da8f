-- geolocation_outliers: see the query of the same name in strata.plans.
SELECT * FROM geolocation_raw
WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL AND NOT isnan(geolocation_lat)
  AND NOT isnan(geolocation_lng)
  AND NOT (geolocation_lat BETWEEN -33.8 AND 5.3 AND geolocation_lng BETWEEN -74.0 AND -34.8)
