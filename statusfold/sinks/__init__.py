"""Outputs: European-style CSV text and named dataset layers."""
