SELECT * FROM s_sellers
