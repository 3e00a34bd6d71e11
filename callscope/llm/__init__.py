"""Training-data operators: tokenizing, de-duplication, search, classification, packing and placement."""
