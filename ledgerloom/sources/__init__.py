"""Table readers, sheet parsers and keyed writers."""
