"""Writers: the keyed document store, the audit table, the topic."""
