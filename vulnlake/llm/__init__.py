"""Operators that turn raw documents, pages, vectors and conversations into
training data: language identification, near-duplicate joins, source mixing,
sequence packing, archives, URL filters, chat formatting and vector search."""
