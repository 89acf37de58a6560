"""Readers and writers: source tables, the warehouse store, JDBC and published documents."""
