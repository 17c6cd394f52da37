SELECT g.IsDelivered, g.IsLateDelivery,
       (SELECT COUNT(*) FROM fact f WHERE f.IsDelivered = g.IsDelivered AND f.IsLateDelivery = 1) AS late_num,
       (SELECT COUNT(*) FROM fact f WHERE f.IsLateDelivery = g.IsLateDelivery AND f.IsDelivered = 1) AS delivered_den,
       CAST(NULLIF((SELECT COUNT(*) FROM fact f WHERE f.IsDelivered = g.IsDelivered AND f.IsLateDelivery = 1), 0) AS DOUBLE)
         / NULLIF((SELECT COUNT(*) FROM fact f WHERE f.IsLateDelivery = g.IsLateDelivery AND f.IsDelivered = 1), 0) AS late_rate,
       NULLIF(g.delivered_items, 0) AS delivered_items,
       NULLIF((SELECT COUNT(*) FROM fact f WHERE f.IsLateDelivery = g.IsLateDelivery AND f.IsDelivered = 1), 0) AS total_delivered
FROM (SELECT IsDelivered, IsLateDelivery, COUNT(DeliveryDays) AS delivered_items FROM fact GROUP BY ALL) g
