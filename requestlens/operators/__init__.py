"""DataFrame-to-DataFrame operators that the query plans compose."""
