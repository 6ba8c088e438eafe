"""Parquet tables on any Hadoop file system, written so that interrupted jobs are safe to rerun."""
