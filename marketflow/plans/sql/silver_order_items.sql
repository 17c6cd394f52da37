SELECT * FROM s_order_items
