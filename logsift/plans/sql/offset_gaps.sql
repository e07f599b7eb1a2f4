-- Missing offsets between consecutive distinct offsets of each topic partition.
WITH present AS (
    SELECT DISTINCT topic, partition, "offset" FROM wire_records
), paired AS (
    SELECT topic, partition, "offset" AS b,
           lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS a
    FROM present
)
SELECT topic, partition, a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing
FROM paired
WHERE a IS NOT NULL AND b > a + 1
