SELECT * FROM s_reviews
