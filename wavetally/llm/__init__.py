"""Text preprocessing operators for language model training. See this package's ``README.md`` for the list.

Nothing else in the library depends on this subpackage. Unless documented otherwise, each operator preserves
all input rows and columns, and its output columns overwrite input columns of the same name.
"""
