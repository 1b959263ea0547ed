"""Operators that turn crawled pages and documents into training data for language models.

Each operator is a module of DataFrame functions. ``queries`` applies them to a folder of tables,
and ``tasks`` holds the array code that they run on executors. Nothing else in the library depends
on this package.

Unless documented otherwise, null text is treated as empty, texts are processed in full, duplicate
rows each get their own result, and empty input produces empty output. Operators that add columns
overwrite existing columns of the same name and pass all others through.
"""
