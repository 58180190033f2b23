-- Each distinct receipt row once.
SELECT DISTINCT * FROM receipts
