, visits AS (
    SELECT c.customer_unique_id, o.order_purchase_timestamp AS t, o.order_id, c.customer_zip_code_prefix AS zip,
           trim(lower(replace(translate(c.customer_city,
                'áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ',
                'aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN'), '-', ' ')), ' ') AS city,
           trim(upper(c.customer_state), ' ') AS state
    FROM s_orders o JOIN s_customers c USING (customer_id) WHERE o.order_purchase_timestamp IS NOT NULL
), numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_unique_id ORDER BY t, order_id)
            - ROW_NUMBER() OVER (PARTITION BY customer_unique_id, zip, city, state ORDER BY t, order_id) AS island
    FROM visits
), stays AS (
    SELECT customer_unique_id, zip, city, state, MIN((t, order_id)) AS first_order, COUNT(*) AS orders
    FROM numbered GROUP BY customer_unique_id, zip, city, state, island
), periods AS (
    SELECT *, ROW_NUMBER() OVER person AS version, LEAD(first_order[1]) OVER person AS valid_to
    FROM stays WINDOW person AS (PARTITION BY customer_unique_id ORDER BY first_order)
)
SELECT customer_unique_id, CAST(version AS INTEGER) AS version, zip, city, state, first_order[1] AS valid_from, valid_to,
       CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END AS is_current, orders
FROM periods
