"""Input tables: declared schemas, the Parquet reader and the readers of the registries' text releases."""
