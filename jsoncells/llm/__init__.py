"""Text preprocessing for language model training: filtering, deduplication, scanning, mixing and packing.

Operators take DataFrames and read only their documented columns, so other input columns never
collide with internal ones. Operators that filter or rewrite a table preserve its columns.
Nothing else in the library depends on this package.
"""
