SELECT hotel_id, s.lead_time,
    count(*) FILTER (i.own_price IS NOT NULL AND a.own_price IS NOT NULL) AS both_rows,
    count(*) FILTER (i.own_price IS NOT NULL AND a.own_price IS NULL) AS interval_only_rows,
    count(*) FILTER (i.own_price IS NULL AND a.own_price IS NOT NULL) AS asof_only_rows,
    count(*) FILTER (i.own_price IS NULL AND a.own_price IS NULL) AS neither_rows,
    count(*) FILTER (i.own_price <> a.own_price) AS differing_rows,
    avg(abs(i.own_price - a.own_price)) AS mean_abs_gap,
    max(abs(i.own_price - a.own_price)) AS max_abs_gap
FROM inventory_scaffold s
LEFT JOIN own_price_interval i USING (hotel_id, stay_date, decision_date)
LEFT JOIN own_price_asof a USING (hotel_id, stay_date, decision_date)
GROUP BY ALL
