-- with: feed_events
SELECT f.*,
       (SELECT count(*)::INT FROM json_each(payload) WHERE NOT starts_with(key, '__'))
           AS data_members,
       (SELECT coalesce(json_group_object(key, value), '{}')::VARCHAR FROM json_each(payload)
        WHERE NOT starts_with(key, '__')) AS data
FROM feed_events f
