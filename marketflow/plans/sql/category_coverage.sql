SELECT p.product_category_name, COUNT(*) AS products, ANY_VALUE(t.product_category_name_english) AS english,
       CASE WHEN ANY_VALUE(t.product_category_name_english) IS NOT NULL THEN 1 ELSE 0 END AS translated
FROM s_products p LEFT JOIN s_translation t ON p.product_category_name = t.product_category_name
GROUP BY 1
