WITH {catalog_chain}
SELECT * FROM catalog
