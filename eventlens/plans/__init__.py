"""Named jobs over the shop's event tables; each takes (spark, tables_root) and returns a DataFrame."""
