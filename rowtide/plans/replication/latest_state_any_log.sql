SELECT DISTINCT ON (user_id, event_type) user_id, event_type, event_id, ts, value, props
FROM events
ORDER BY ts DESC, event_id DESC, value DESC, props DESC
