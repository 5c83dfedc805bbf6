"""Readers that turn raw tables and lines into typed DataFrames, plus text and JDBC sinks."""
