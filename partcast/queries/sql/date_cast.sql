SELECT * EXCLUDE (booking_text), loaded_at::DATE AS load_date,
    (load_date - process_date)::INT AS delay_days
FROM movements
