"""DataFrame -> DataFrame operators.  Each works on batch input; the stateless
ones (parsing, validation, decoding) work unchanged on streaming input too."""
