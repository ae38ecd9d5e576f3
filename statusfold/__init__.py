"""Species status consolidation on Spark: national checklists and regional status tables."""
