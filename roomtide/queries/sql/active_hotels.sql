SELECT global_id AS hotel_id, hotel_settings FROM hotels WHERE lower(status) = 'active'
