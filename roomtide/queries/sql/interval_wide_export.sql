WITH cells AS (
    SELECT hotel_id, token, stay_date, decision_date, count(*)::INT AS competitors,
        arg_min(comp_price, competitor_id) FILTER (comp_price IS NOT NULL) AS price
    FROM interval_long_panel
    JOIN (SELECT * FROM competitor_map SEMI JOIN competitor_price_interval USING (competitor_id))
        USING (hotel_id)
    LEFT JOIN competitor_price_interval USING (competitor_id, stay_date, decision_date)
    GROUP BY ALL
)
SELECT hotel_id, 'comp_rate_' || token AS column_name,
    (row_number() OVER (PARTITION BY hotel_id ORDER BY token))::INT AS column_no,
    competitors, count(*) AS line_count, count(price) AS priced_lines, sum(price) AS price_sum
FROM cells
GROUP BY hotel_id, token, competitors
