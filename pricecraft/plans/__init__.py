"""Job plans and the named queries over a folder of tables."""
