WITH cells AS (
    SELECT hotel_id, token, stay_date, lead_time, count(*)::INT AS competitors,
        arg_min(comp_price_raw, competitor_id) FILTER (comp_price_raw IS NOT NULL) AS price
    FROM competitor_price_features
    GROUP BY ALL
)
SELECT hotel_id, 'comp_price_raw__' || token AS column_name,
    (row_number() OVER (PARTITION BY hotel_id ORDER BY token))::INT AS column_no,
    competitors, count(*) AS line_count, count(price) AS priced_lines, sum(price) AS price_sum
FROM cells
GROUP BY hotel_id, token, competitors
