WITH {catalog_chain}
SELECT * FROM tracks
