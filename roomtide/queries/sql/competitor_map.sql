WITH entries AS (
    SELECT hotel_id, unnest(json_extract(settings, '$.competitors[*]')) AS entry
    FROM (
        SELECT hotel_id, CASE WHEN json_valid(hotel_settings) THEN hotel_settings END AS settings
        FROM active_hotels
    )
), named AS (
    SELECT DISTINCT hotel_id, CASE
        WHEN json_type(entry, '$.hotel_id') = 'VARCHAR' AND (entry ->> '$.hotel_id') <> ''
          OR json_type(entry, '$.hotel_id') LIKE '%BIGINT' AND (entry ->> '$.hotel_id') <> '0'
            THEN entry ->> '$.hotel_id'
        WHEN json_type(entry, '$.name') = 'VARCHAR' AND (entry ->> '$.name') <> ''
          OR json_type(entry, '$.name') LIKE '%BIGINT' AND (entry ->> '$.name') <> '0'
            THEN entry ->> '$.name'
        END AS competitor_id
    FROM entries
)
SELECT hotel_id, competitor_id,
    coalesce(
        nullif(lower(trim(regexp_replace(competitor_id, '[^A-Za-z0-9]+', '_', 'g'), '_')), ''),
        'unknown'
    ) AS token
FROM named
WHERE competitor_id IS NOT NULL
