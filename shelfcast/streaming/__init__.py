"""Incremental and streaming upkeep of clean lines, monthly demand and the panel."""
