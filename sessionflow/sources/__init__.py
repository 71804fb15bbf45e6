"""Reading and writing: deliveries with lineage, layer tables, scratch space, generated batches."""
