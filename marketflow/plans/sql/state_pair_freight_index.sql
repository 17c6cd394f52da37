, r AS (
    SELECT upper(SellerState) AS seller_state, upper(CustomerState) AS customer_state,
           date_trunc('month', Date)::DATE AS month, CAST(FreightValue AS DOUBLE) AS freight,
           CAST(ProductWeightG AS DOUBLE) / 1000.0 AS kg,
           2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin(radians(CustomerLatitude - SellerLatitude) / 2), 2)
               + cos(radians(SellerLatitude)) * cos(radians(CustomerLatitude))
                 * pow(sin(radians(CustomerLongitude - SellerLongitude) / 2), 2)))) AS km
    FROM star s JOIN dim_product p USING (ProductKey)
),
m AS (
    SELECT seller_state, customer_state, month, COUNT(*) AS items, SUM(freight) AS freight,
           SUM(freight) FILTER (WHERE kg > 0) AS fw, SUM(kg) FILTER (WHERE kg > 0) AS weight_kg,
           SUM(freight) FILTER (WHERE km IS NOT NULL) AS fl, SUM(km) FILTER (WHERE km IS NOT NULL) AS distance_km
    FROM r GROUP BY 1, 2, 3
),
k AS (
    SELECT *, fw / NULLIF(weight_kg, 0) AS freight_per_kg, fl / NULLIF(distance_km / 100.0, 0) AS freight_per_100km
    FROM m
)
SELECT seller_state, customer_state, month, items, freight, weight_kg, freight_per_kg, distance_km,
       freight_per_100km,
       freight_per_kg / NULLIF(first(freight_per_kg IGNORE NULLS) OVER (
           PARTITION BY seller_state, customer_state ORDER BY month
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS freight_per_kg_index
FROM k
