"""DataFrame -> DataFrame operators.  They know nothing about where their inputs come from."""
