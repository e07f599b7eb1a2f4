-- Records, bytes and offset range per topic partition and arrival hour, copies counted once.
WITH distinct_records AS (SELECT DISTINCT * FROM wire_records)
SELECT topic, partition, date_trunc('hour', "timestamp") AS hour,
       count(*) AS records,
       sum(coalesce(octet_length(value), 0)) AS bytes,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM distinct_records
GROUP BY topic, partition, date_trunc('hour', "timestamp")
