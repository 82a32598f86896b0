"""The live ball feed: parsing with a declared payload schema, live tables, and streaming jobs."""
