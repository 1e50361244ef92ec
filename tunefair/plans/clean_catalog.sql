WITH {catalog_chain}
SELECT * FROM prepared
