"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators read only the columns they name, so extra columns cannot
cause name collisions. Null texts are treated as empty, texts are never truncated, duplicate rows
are treated as separate documents, and empty input produces empty output.
"""
