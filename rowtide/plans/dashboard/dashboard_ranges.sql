-- The ranges at 2025-04-30 12:00:00, and the periods before them.
SELECT range_key, start::TIMESTAMP AS start, previous_start::TIMESTAMP AS previous_start
FROM (VALUES
    ('today', '2025-04-30 00:00:00', '2025-04-29 00:00:00'),
    ('7d', '2025-04-23 12:00:00', '2025-04-16 12:00:00'),
    ('30d', '2025-03-31 12:00:00', '2025-03-01 12:00:00'),
    ('all', '1970-01-01 00:00:00', '1970-01-01 00:00:00')
) AS ranges(range_key, start, previous_start)
