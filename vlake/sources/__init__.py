"""Readers for stored repository tables and landed control files."""
