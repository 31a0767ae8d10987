SELECT ano, count(*) AS landed_rows, count(*) AS added_rows
FROM accepted_deliveries
GROUP BY ano
