SELECT hotel_id, competitor_id, 'comp_price_raw__' || token AS competitor_col,
    coalesce(priced, 0) AS available_rows,
    panel_rows - available_rows AS missing_rows,
    100 * missing_rows / panel_rows AS missing_pct,
    CASE WHEN available_rows = 0 THEN 'no_valid_quote_in_window_or_mapping_gap'
        WHEN missing_rows = 0 THEN 'full_coverage'
        ELSE 'intermittent_quote_gaps' END AS coverage_reason
FROM competitor_map
JOIN (SELECT hotel_id, count(*) AS panel_rows FROM inventory_scaffold GROUP BY ALL) USING (hotel_id)
LEFT JOIN (
    SELECT hotel_id, competitor_id, count(comp_price_raw) AS priced
    FROM competitor_price_features GROUP BY ALL
) USING (hotel_id, competitor_id)
