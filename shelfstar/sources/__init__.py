"""Reading and writing delimited files, warehouse tables and databases."""
