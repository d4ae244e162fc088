WITH cells AS (
    SELECT hotel_id, stay_date,
        coalesce(p.gross_bookings, 0) AS gross,
        coalesce(p.net_bookings, 0) AS net,
        coalesce(u.gross_bookings, 0) AS uncancelled
    FROM demand_gross_net_daily p
    FULL JOIN (
        SELECT * FROM demand_uncancelled_daily
        WHERE lead_time <= 7 AND stay_date BETWEEN '2025-07-01' AND '2026-02-28'
    ) u USING (hotel_id, stay_date, decision_date)
)
SELECT hotel_id, date_trunc('month', stay_date)::DATE AS stay_month,
    count(*) AS cells,
    sum(gross)::BIGINT AS paid_gross_bookings,
    sum(net)::BIGINT AS paid_net_bookings,
    sum(uncancelled)::BIGINT AS uncancelled_bookings,
    count(*) FILTER (net <> uncancelled) AS differing_cells,
    sum(gross - net) / nullif(sum(gross), 0) AS lost_share
FROM cells
GROUP BY ALL
