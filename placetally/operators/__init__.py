"""DataFrame operators; each works unchanged on a table or a stream where Spark allows it."""
