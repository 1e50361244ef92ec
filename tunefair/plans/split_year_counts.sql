WITH {catalog_chain}
SELECT split, Year, count(*) AS "rows" FROM split GROUP BY split, Year
