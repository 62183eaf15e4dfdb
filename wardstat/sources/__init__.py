"""Reading and writing clinical tables: Parquet warehouse, CSV extracts and
the cleaning steps applied while loading them."""
