-- Each distinct receipt row once with its number of copies.
SELECT *, count(*) AS copies FROM receipts GROUP BY ALL
