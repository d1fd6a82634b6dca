"""Readers: Parquet tables, landed JSON files, the sensors topic, JDBC."""
