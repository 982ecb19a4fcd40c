"""Operators that turn raw web text into training data: extraction, quality, deduplication,
secret scans, token counts, mixing, packing and vector search. Each module holds one operator
over DataFrames; `queries` applies them to whole tables."""
