-- Record identities that occur more than once, with their number of copies.
SELECT topic, partition, "offset", count(*) AS copies
FROM wire_records
GROUP BY topic, partition, "offset"
HAVING count(*) > 1
