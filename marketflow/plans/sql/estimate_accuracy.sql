SELECT BucketSortOrder, ANY_VALUE(EstimateAccuracyBucket) AS EstimateAccuracyBucket,
       COUNT(DeliveryDays) AS delivered_items, COUNT(*) AS items,
       AVG(EstimateAccuracyDays) AS bucket_avg_days,
       (SELECT AVG(EstimateAccuracyDays) FROM fact) AS overall_avg_days
FROM fact WHERE BucketSortOrder IS NOT NULL GROUP BY BucketSortOrder
