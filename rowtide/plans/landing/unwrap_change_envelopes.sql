-- with: opened_envelopes
SELECT topic, msg_partition, msg_offset, kind, op, id, ts_ms, source_ts_ms, source_lsn,
       len(json_keys(image))::INT AS image_members,
       (image::VARCHAR)[:-2] || if(image_members > 0, ',', '') || (json_object(
           '__op', op,
           '__ts_ms', envelope -> 'ts_ms',
           '__source_ts_ms', envelope -> '$.source.ts_ms',
           '__source_lsn', envelope -> '$.source.lsn',
           '__deleted', (op = 'd')::VARCHAR
       )::VARCHAR)[2:] AS flat_value
FROM opened_envelopes
