"""Batch jobs that maintain the store. Each can be interrupted at any point and safely rerun."""
