"""Reusable DataFrame steps: sessions, flattening, detail validation and history writes."""
