SELECT status, count(*) AS n_rows, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM first_statuses
GROUP BY status
