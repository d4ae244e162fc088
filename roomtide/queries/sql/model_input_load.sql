WITH cells AS (
    SELECT line_id, hotel_id, own_price_selected_type,
        try_cast(regexp_extract(
            COLUMNS('^(stay_date|decision_date)$'), '^ *(\d{4}-\d{2}-\d{2}) *$', 1
        ) AS DATE) AS '\1',
        try_cast(regexp_extract(
            COLUMNS('^(dba|own_price_selected|target_.*)$'),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
        ) AS DOUBLE) AS '\1'
    FROM model_input
), quotes AS (
    SELECT line_id, token, min(price) AS price
    FROM (
        SELECT line_id, cell.token,
            try_cast(regexp_extract(
                cell.price, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
            ) AS DOUBLE) AS price
        FROM (SELECT line_id, unnest(comp_prices) AS cell FROM model_input)
    )
    WHERE token IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY ALL
), lists AS (
    SELECT line_id, list({'token': token, 'price': price} ORDER BY token) AS priced
    FROM quotes
    GROUP BY ALL
)
SELECT line_id, hotel_id, stay_date, decision_date,
    CASE WHEN dba IN (0, 1, 2, 3, 4, 5, 6, 7) THEN dba::INT END AS dba,
    CASE WHEN isfinite(own_price_selected) AND own_price_selected > 0
        THEN own_price_selected END AS own_price_selected,
    own_price_selected_type,
    coalesce(priced, []) AS comp_prices,
    coalesce(len(priced), 0)::INT AS comp_count_available,
    target_gross_rooms_pickup,
    CASE WHEN isfinite(target_gross_bookings) AND target_gross_bookings >= 0
        THEN target_gross_bookings END AS target_gross_bookings
FROM cells LEFT JOIN lists USING (line_id)
WHERE hotel_id IS NOT NULL AND stay_date BETWEEN '2025-07-01' AND '2026-02-28'
    AND isfinite(target_gross_rooms_pickup) AND target_gross_rooms_pickup >= 0
