"""Text corpus preparation for language model training: cleaning, filtering, mixing and output.

Each operator lives in its own module and works on DataFrames. ``ratewise.llm.jobs`` applies them to
a directory of tables. Nothing else in the library depends on this package.
"""
