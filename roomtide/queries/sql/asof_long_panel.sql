WITH prices AS (
    SELECT hotel_id, stay_date, lead_time,
        max(clipped_price) FILTER (kind = 'own') AS own_price_selected,
        count(*) FILTER (kind = 'competitor') AS competitors
    FROM price_outlier_clip
    GROUP BY ALL
)
SELECT s.*,
    coalesce(gross_bookings, 0) AS gross_bookings,
    coalesce(gross_rooms_pickup, 0) AS gross_rooms_pickup,
    coalesce(net_bookings, 0) AS net_bookings,
    coalesce(net_rooms_pickup, 0) AS net_rooms_pickup,
    own_price_selected,
    coalesce(competitors, 0)::INT AS comp_count_available,
    if(count(own_price_selected) OVER hotel > 0, 'bar', 'avg') AS own_price_selected_type,
    if(count(own_price_selected) OVER hotel > 0,
        'bar_min_roomtype_intraday_avg', 'tie_break_smoother_avg') AS own_price_selection_reason
FROM inventory_scaffold s
LEFT JOIN demand_gross_net_daily USING (hotel_id, stay_date, lead_time)
LEFT JOIN prices USING (hotel_id, stay_date, lead_time)
WINDOW hotel AS (PARTITION BY hotel_id)
