-- Each distinct movement row once with its number of copies.
SELECT *, count(*) AS copies FROM movements GROUP BY ALL
