SELECT entry_id AS item_id, entry_name AS item_name, category,
       count(order_id) AS order_lines,
       CAST(ifnull(sum(quantity), 0) AS BIGINT) AS units,
       CAST(ifnull(sum(price_charged), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(units * rate - revenue AS DECIMAL(20,2)) AS below_list,
       CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS category_rank
FROM master_list LEFT JOIN order_item i ON i.item_id = entry_id
WHERE kind = 'menu_item'
GROUP BY entry_id, entry_name, category, rate
