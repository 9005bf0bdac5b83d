"""Statistics over any DataFrame, for the whole table or per group."""
