WITH datasets AS (
    SELECT * FROM (
        SELECT *, 'full_input' AS dataset_used FROM model_input_load
        UNION ALL
        SELECT *, 'model_ready' FROM model_input_load WHERE own_price_selected IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY hotel_id, dataset_used) >= 168
), quotes AS (
    SELECT hotel_id, dataset_used, line_id, unnest(comp_prices, recursive := true) FROM datasets
), grid AS (
    SELECT hotel_id, dataset_used, token, price
    FROM datasets
    JOIN (SELECT DISTINCT hotel_id, dataset_used, token FROM quotes) USING (hotel_id, dataset_used)
    LEFT JOIN quotes USING (hotel_id, dataset_used, line_id, token)
), candidates AS (
    SELECT hotel_id, dataset_used, feature, feature = 'own_price_selected_missing' AS is_flag, value
    FROM (
        SELECT hotel_id, dataset_used, dba::DOUBLE AS dba, dba / 7 AS dba_norm_7,
            comp_count_available, ln(own_price_selected) AS log_own_price_selected,
            (own_price_selected IS NULL)::INT AS own_price_selected_missing,
            sin(2 * pi() * week(stay_date) / 53) AS sin_woy,
            cos(2 * pi() * week(stay_date) / 53) AS cos_woy,
            sin(2 * pi() * month(stay_date) / 12) AS sin_month,
            cos(2 * pi() * month(stay_date) / 12) AS cos_month,
            sin(2 * pi() * (isodow(stay_date) - 1) / 7) AS sin_dow,
            cos(2 * pi() * (isodow(stay_date) - 1) / 7) AS cos_dow
        FROM datasets
    ) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (hotel_id, dataset_used))))
    UNION ALL
    SELECT hotel_id, dataset_used, 'log_comp_price_raw__' || token, false, ln(price) FROM grid
    UNION ALL
    SELECT hotel_id, dataset_used, 'comp_price_raw__' || token || '_missing', true, (price IS NULL)::INT
    FROM grid
)
SELECT hotel_id, dataset_used, feature, is_flag, count(value) AS filled_rows
FROM candidates
GROUP BY ALL
HAVING max(value) - min(value) > 1e-9
