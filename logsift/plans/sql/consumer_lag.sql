-- Latest commit per group and partition against one past the partition's largest offset.
WITH ranked AS (
    SELECT group_id, topic, partition, committed_offset,
           row_number() OVER (PARTITION BY group_id, topic, partition
                              ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets
), ends AS (
    SELECT topic, partition, max("offset") + 1 AS end_offset FROM wire_records GROUP BY topic, partition
)
SELECT r.group_id, r.topic, r.partition, r.committed_offset AS committed, e.end_offset,
       e.end_offset - r.committed_offset AS lag
FROM ranked r LEFT JOIN ends e USING (topic, partition)
WHERE r.rn = 1
