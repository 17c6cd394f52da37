SELECT * FROM s_products
