"""Rows with missing parts, for tables of (doc_id, text)."""

ODD = [(1, None), (2, ""), (3, " \n\t"), (None, "a lone row without an id"), (4, "x"), (4, "x")]
