, rz AS (SELECT geolocation_zip_code_prefix AS zip, COUNT(*) AS raw_rows,
                COUNT(*) FILTER (WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
                                 AND NOT (geolocation_lat BETWEEN -35 AND 6 AND geolocation_lng BETWEEN -75 AND -30)) AS raw_outside
         FROM geolocation GROUP BY 1),
bad AS (
    SELECT 'customer' AS entity, CustomerId AS entity_id, CustomerZipCodePrefix AS zip,
           CustomerLatitude AS latitude, CustomerLongitude AS longitude FROM dim_customer
    WHERE CustomerLatitude IS NOT NULL AND CustomerLongitude IS NOT NULL
      AND NOT (CustomerLatitude BETWEEN -35 AND 6 AND CustomerLongitude BETWEEN -75 AND -30)
    UNION ALL
    SELECT 'seller', SellerId, SellerZipCodePrefix, SellerLatitude, SellerLongitude FROM dim_seller
    WHERE SellerLatitude IS NOT NULL AND SellerLongitude IS NOT NULL
      AND NOT (SellerLatitude BETWEEN -35 AND 6 AND SellerLongitude BETWEEN -75 AND -30)
)
SELECT b.entity, b.entity_id, b.zip, b.latitude, b.longitude, COALESCE(rz.raw_rows, 0) AS raw_rows,
       COALESCE(rz.raw_outside, 0) AS raw_outside,
       CASE WHEN -b.latitude BETWEEN -35 AND 6 AND b.longitude BETWEEN -75 AND -30 THEN 1 ELSE 0 END AS sign_flip_fixes
FROM bad b LEFT JOIN rz ON b.zip = rz.zip
