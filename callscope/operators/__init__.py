"""DataFrame -> DataFrame building blocks.  None of them reads or writes storage."""
