"""Readers, writers and explicit schemas for the tables that the jobs use."""
