"""Text preprocessing operators for LLM training data. The rest of the library does not use them.

Input documents have an integer ``doc_id`` column and a ``text`` column. Null text is treated as
empty, text is never truncated, and empty input produces empty output. Operators that return their
input rows preserve all other columns, but an output column overwrites one with the same name.
"""
