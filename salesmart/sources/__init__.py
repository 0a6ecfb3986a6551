"""Reading and writing data outside the warehouse: Parquet folders, CSV, CSV lines and JDBC."""
