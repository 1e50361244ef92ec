WITH {catalog_chain}
SELECT * FROM split
