"""Jobs that connect operators to their inputs and to stored tables."""
