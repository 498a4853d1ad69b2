"""I/O for raw source files, partitioned tables, the catalog and temporary storage."""
