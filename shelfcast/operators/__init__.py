"""DataFrame operators of the planning chain, one module per stage."""
