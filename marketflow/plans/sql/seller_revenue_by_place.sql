SELECT SellerState, SellerCity, CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue, COUNT(*) AS sellers,
       SUM(items) AS items, AVG(lat) AS latitude, AVG(lng) AS longitude
FROM (SELECT SellerState, SellerCity, SellerKey, SUM(Price) AS revenue, COUNT(*) AS items,
             ANY_VALUE(SellerLatitude) AS lat, ANY_VALUE(SellerLongitude) AS lng
      FROM star GROUP BY ALL) s
GROUP BY SellerState, SellerCity
