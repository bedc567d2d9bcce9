"""Readers: topic records (broker or stored), text, CSV and JDBC tables."""
