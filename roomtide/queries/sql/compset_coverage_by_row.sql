SELECT hotel_id, stay_date, decision_date,
    coalesce(priced, 0)::INT AS comp_count_available,
    coalesce(listed, 0)::INT AS expected_comp_count,
    expected_comp_count - comp_count_available AS missing_comp_count,
    comp_count_available / listed AS comp_coverage_ratio
FROM inventory_scaffold
LEFT JOIN (
    SELECT hotel_id, stay_date, lead_time, count(comp_price_raw) AS priced
    FROM competitor_price_features GROUP BY ALL
) USING (hotel_id, stay_date, lead_time)
LEFT JOIN (SELECT hotel_id, count(*) AS listed FROM competitor_map GROUP BY ALL) USING (hotel_id)
